"""Writers for the file formats that downstream systems consume."""
