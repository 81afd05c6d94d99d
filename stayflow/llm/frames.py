"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.workspace import work_root


def fold_of(key: str | Column, folds: int) -> Column:
    """Assign a row to one of ``folds`` groups by the CRC-32 of its key as text; a null key counts as ''."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds))


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder once, and read it from there afterwards."""
    work_root(df.sparkSession)  # fails clearly when no shared folder is set
    return df.checkpoint(eager=True)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows of at most ``rows`` keys, drawn by a hash of ``key``: the same on every run. Null keys are never drawn.

    A first filter by hash leaves little more than ``rows`` keys to order, however large the table is; the rows
    themselves stay where they are.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    total = keys.count()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30))
    near = keys.where(draw < int((1 << 30) * min(1.0, 1.3 * rows / max(total, 1) + 1e-6)))
    drawn = near.distinct().orderBy(draw, key).limit(rows)
    return df.join(F.broadcast(drawn), key, "left_semi")
