"""Clickstream analytics, film recommendations and film-graph queries on Apache Spark."""

__version__ = "0.1.0"
