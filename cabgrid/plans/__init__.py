"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that write files or tables use a new directory under `spark.checkpoint.dir`. To choose the
output location, call the underlying job directly or use the CLI.
"""
