"""Transformations and batch jobs. They take DataFrames and tables, never paths."""
