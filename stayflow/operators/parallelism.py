"""Spreading CPU-heavy row work over all cores when the input arrives in too few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's default parallelism when the input
    has fewer partitions than that (a small file, one row group); otherwise, as
    on large inputs, return the DataFrame unchanged. Streams are left alone."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
