"""Batch jobs.

Every job takes a Spark session and a directory of input tables, and returns its result as a DataFrame. Jobs that write
files also take an output directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Modules ending in ``_sql`` are plain DuckDB SQL reference implementations that the tests compare the jobs against.
"""
