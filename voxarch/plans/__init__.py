"""Predefined reports over the archive tables, each a function of ``(spark, data_dir)``.

Each ``*_SQL`` constant is a plain DuckDB reference query for the function above it and is not designed
to scale. It documents the expected behaviour, and the tests compare the function's output against it.
"""
