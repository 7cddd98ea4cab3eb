"""Batch jobs. Each takes a SparkSession and an input path, and returns its result as a DataFrame.

Jobs that write data also take ``output``, a directory that ``loanrisk.sources.store.Store`` can read.
It defaults to a new directory under the session's ``spark.checkpoint.dir``.

The ``*_sql`` modules provide equivalent DuckDB queries as independent reference implementations for tests.
"""
