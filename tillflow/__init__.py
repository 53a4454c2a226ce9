"""Purchase-feed ingestion, IP geolocation and reporting on PySpark.

Transformations are plain functions from DataFrames to DataFrames. Functions named ``run_*`` apply a
transformation to a directory of Parquet tables and are exposed as command-line jobs.
"""
