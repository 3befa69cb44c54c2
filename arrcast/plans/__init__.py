"""Predefined queries. Each takes a SparkSession and a directory of Parquet sources and returns a DataFrame.

Queries that wrap a job run it against a temporary warehouse; use `arrcast.jobs` or the CLI to
persist its output. The `sql` directory holds reference implementations in plain SQL, which the
tests compare with the Spark results.
"""
