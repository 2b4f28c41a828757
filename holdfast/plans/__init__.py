"""Runnable jobs that read a directory of extracts, apply operators and persist results as needed.

Most jobs are called as ``job(spark, source)``, where ``source`` is the directory of Parquet
extracts, and return a DataFrame. Jobs that write output also take a ``warehouse`` directory;
if it is omitted, they use a temporary warehouse that lasts as long as the Spark application.
Jobs that only read stored tables take the warehouse instead of the source.

Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module. The jobs
never run that SQL; the tests use it to verify their results.
"""
