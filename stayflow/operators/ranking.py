"""Counting and ranking groups.

All rankings break ties on count by the group key, ascending with nulls first,
so results are deterministic. Top-k plans as a per-partition top-k followed by
a merge of at most k rows per partition (``TakeOrderedAndProject``); rank
filters plan as ``WindowGroupLimit``, which trims each partition before the
shuffle, so a hot group never ships more than k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key; a null key part is a value of its own. Partial counts run map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def key_order(keys: list[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def top_k(counts: DataFrame, k: int, keys: list[str], value: str = "count") -> DataFrame:
    """The k groups with the largest ``value``, ties broken by key ascending, nulls first."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return counts.orderBy(F.col(value).desc(), *key_order(keys)).limit(k)


def global_max(counts: DataFrame, value: str = "count") -> DataFrame:
    """One row holding the largest ``value``; null on empty input."""
    return counts.agg(F.max(value).alias(f"max_{value}"))


def rank_by(value: str, partition: list[str] | None = None) -> Column:
    """Competition rank (1 + number of strictly larger values) within ``partition``."""
    w = Window.orderBy(F.col(value).desc())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return F.rank().over(w)


def top_with_ties(counts: DataFrame, k: int = 1, value: str = "count", rank_col: str | None = None) -> DataFrame:
    """Every group whose competition rank on ``value`` is at most k (all ties kept)."""
    ranked = counts.withColumn("_rank", rank_by(value))
    kept = ranked.where(F.col("_rank") <= k)
    if rank_col:
        return kept.withColumnRenamed("_rank", rank_col)
    return kept.drop("_rank")


def top_k_per_group(
    counts: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def competition_rank(counts: DataFrame, partition: list[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Add the competition rank of ``value`` within ``partition`` to every row.

    Ranks come from a histogram of values per partition (one row per distinct
    value) joined back on (partition, value), so no single task has to sort all
    the groups of a partition; only the small histogram is windowed.
    """
    hist = counts.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *partition, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return counts.join(ranks, on=[*partition, value], how="inner")
