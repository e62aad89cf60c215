"""End-to-end jobs over a data directory. Each plan is a function of ``(spark, data_dir)``.

A data directory contains Parquet exports named ``<table>.parquet`` (see ``workspace``). A plan runs
one job on them to completion, using its own tables and checkpoints, and returns the result.
Each ``*_sql`` module provides DuckDB reference queries for the corresponding plan module.
"""
