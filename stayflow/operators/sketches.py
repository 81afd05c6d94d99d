"""Bounded-memory summaries: heavy hitters with mergeable Misra-Gries counters.

Each task folds its rows into at most ``capacity`` counters; the per-task
summaries (never more than ``capacity`` rows each) are merged by key and
reduced again to ``capacity`` counters. Every estimate undercounts its key by
at most N / (capacity + 1), where N is the number of rows, and any key holding
more than that share is guaranteed a counter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Task-side functions of this module travel by value, so executors need not
# have the package importable.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: dict, capacity: int) -> dict:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest from all."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: c - cut for k, c in counts.items() if c > cut}


def _summarise(keys: list[str], capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            grouped = pdf.groupby(keys, dropna=False, sort=False).size()
            for key, n in grouped.items():
                k = key if isinstance(key, tuple) else (key,)
                k = tuple(None if pd.isna(x) else int(x) for x in k)
                counts[k] = counts.get(k, 0) + int(n)
            counts = _reduce(counts, capacity)
        rows = [(*k, c, False) for k, c in counts.items()]
        rows.append((*([None] * len(keys)), total, True))
        yield pd.DataFrame(rows, columns=[*keys, "_count", "_is_total"])

    return run


def misra_gries(df: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Heavy-hitter counters over integer ``keys`` in one pass.

    Returns (keys..., est_count, rows): at most ``capacity`` counters, each a
    lower bound of its key's exact count short by at most rows / (capacity + 1),
    with ``rows`` the number of input rows. Every intermediate is bounded by
    ``capacity`` rows per task.
    """
    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    schema += ", _count long, _is_total boolean"
    partial = df.select(*keys).mapInPandas(_summarise(keys, capacity), schema)
    merged = partial.groupBy(*keys, "_is_total").agg(F.sum("_count").alias("_count"))
    # The total row sorts first, then the capacity + 1 largest counters.
    top = merged.orderBy(F.col("_is_total").desc(), F.col("_count").desc(), *keys).limit(capacity + 2)
    everything = Window.partitionBy()
    counters = F.count(F.when(~F.col("_is_total"), 1)).over(everything)
    smallest = F.min(F.when(~F.col("_is_total"), F.col("_count"))).over(everything)
    rows = F.max(F.when(F.col("_is_total"), F.col("_count"))).over(everything)
    cut = F.when(counters > capacity, smallest).otherwise(F.lit(0))
    est = F.col("_count") - cut
    return (
        top.select(*keys, "_is_total", est.alias("est_count"), rows.alias("rows"))
        .where(~F.col("_is_total") & (F.col("est_count") > 0))
        .drop("_is_total")
    )
