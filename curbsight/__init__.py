"""Spark jobs for computing the street viewpoints from which each home is visible."""

__version__ = "0.1.0"
