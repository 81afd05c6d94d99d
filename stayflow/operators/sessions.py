"""Sessionization: split each user's events at gaps longer than a threshold.

Rows are first sessionized within (user, UTC day) windows, which spreads even a
user holding a third of the log over many tasks; the per-day session summaries
(far fewer than rows) are then stitched across day boundaries with a second,
small window per user. The result equals a single pass over each user's rows in
time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.time import utc_date


def _gap_groups(df: DataFrame, part: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Number consecutive intervals (ordered by start) into groups split by gaps > gap_seconds."""
    w = Window.partitionBy(*part).orderBy(F.col(start), F.col(end))
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(
        prev_end.isNull() | (F.unix_seconds(F.col(start)) - F.unix_seconds(prev_end) > gap_seconds), 1
    ).otherwise(0)
    return df.withColumn("_new", new).withColumn(
        "_group", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def sessionize(
    events: DataFrame,
    user: str,
    ts: str,
    gap_seconds: int,
    measures: dict[str, Column],
) -> DataFrame:
    """One row per session: user, session_start, session_end and the sum of each measure.

    ``measures`` maps an output name to a per-row numeric expression (use
    ``F.lit(1)`` to count rows). Rows with equal times stay in one session.
    """
    rows = events.select(
        F.col(user).alias("_user"),
        F.col(ts).alias("_ts"),
        utc_date(F.col(ts)).alias("_day"),
        *[e.alias(n) for n, e in measures.items()],
    )
    # Stage 1: sessions within each (user, day); rows are the intervals [ts, ts].
    day_groups = _gap_groups(rows, ["_user", "_day"], "_ts", "_ts", gap_seconds)
    pieces = day_groups.groupBy("_user", "_day", "_group").agg(
        F.min("_ts").alias("_start"),
        F.max("_ts").alias("_end"),
        *[F.sum(n).alias(n) for n in measures],
    )
    # Stage 2: stitch the per-day pieces of each user across day boundaries.
    stitched = _gap_groups(pieces.drop("_group"), ["_user"], "_start", "_end", gap_seconds)
    return stitched.groupBy("_user", "_group").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        *[F.sum(n).cast("long").alias(n) for n in measures],
    ).select(F.col("_user").alias(user), "session_start", "session_end", *measures)
