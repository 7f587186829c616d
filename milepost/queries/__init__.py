"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the Parquet tables ``accidents``, ``accident_feed`` and
``accident_lines``. Queries that write use a unique path in the shared directory and return the
written data.

Where a query has a SQL equivalent, it is defined next to the query as a constant ending in
``_SQL``. These statements target DuckDB, hard-code their own constants, and provide the expected
results for the tests.
"""
