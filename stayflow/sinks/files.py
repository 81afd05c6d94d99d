"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_archive(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; null fields are left out of each object (an all-null row is ``{}``).

    The default mode fails when ``path`` exists, so an archive is never mixed with another.
    """
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet dataset, replacing earlier output at ``path`` by default."""
    df.write.mode(mode).parquet(path)
