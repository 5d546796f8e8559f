"""Whole jobs over a folder of tables (``<folder>/<table>.parquet``).

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that also write (refreshes, exports, ingestion) take an output folder and
default to a fresh folder under the session's checkpoint root. An SQL statement
for a job, where its result can be stated in SQL, sits beside it as a
constant ending in ``_SQL`` and runs on DuckDB over the same tables.
"""
