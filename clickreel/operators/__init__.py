"""Transformations of page views, titles and ratings, and their shared utilities."""
