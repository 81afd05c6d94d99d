"""Batch jobs. Each job has a DataFrame-to-DataFrame core and a runner taking
``(spark, tables_dir)`` that reads the named Parquet tables under ``tables_dir``.

Constants ending in ``_SQL`` state, in DuckDB SQL over views named after the
tables, what the neighbouring job returns; the tests compare the two.
"""
