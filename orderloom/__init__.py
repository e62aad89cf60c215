"""Spark jobs that load shop orders from files into tables via a keyed message log."""

__version__ = "0.1.0"
