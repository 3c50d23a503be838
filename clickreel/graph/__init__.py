"""Queries over the graph of users, films, actors and directors, represented as DataFrames."""
