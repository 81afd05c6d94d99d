"""Joining a large table with a small, aggregated one.

Adaptive execution converts a join to a broadcast only after both sides have
been shuffled; when one side is an aggregate known to be small (one row per
stratum, per file, per block), materialising it first and checking its size
lets the large side be joined in place, with no shuffle of its rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from stayflow.workspace import work_root

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's size limit for broadcast tables in bytes; negative where broadcasts are off."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", value).groups()
    return int(number) * _UNITS[unit]


def _row_bytes(df: DataFrame) -> Column:
    """Roughly what a row takes in memory: eight bytes a column, and the contents of those that vary."""
    fixed = (NumericType, BooleanType, DatetimeType)
    varying = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, fixed)]
    sizes = [F.coalesce(F.octet_length(c.cast("string")), F.lit(0)) for c in varying]
    return sum(sizes, F.lit(16 + 8 * len(df.columns)))


def small_side(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder; mark it for broadcast when it is
    within the session's broadcast limit, else leave it to a shuffle join."""
    work_root(df.sparkSession)  # fails clearly when no shared checkpoint folder is set
    stored = df.checkpoint(eager=True)
    size = stored.agg(F.sum(_row_bytes(stored))).first()[0] or 0
    return F.broadcast(stored) if size <= broadcast_limit(df.sparkSession) else stored
