"""Running aggregates along an ordered position, decomposed so that one huge
ordered partition (a topic partition, say) is spread over many tasks.

The position range of each partition is cut into fixed-size blocks. Each block
is summarised on its own; a small window over the block summaries gives the
carry-in from all earlier blocks, and a window inside each block finishes the
job. Exact, and no task holds more than one block of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame,
    partition: list[str],
    position: str,
    value: str,
    out: str,
    block_size: int = 1 << 20,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same partition with a smaller ``position``."""
    blocked = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_size)))
    block = Window.partitionBy(*partition, "_block")
    # Both windows share one shuffle by (partition, block); the block summary is
    # taken from the same shuffled rows (it keeps the block's last position too,
    # so both branches shuffle the same columns and the exchange is reused).
    with_local = blocked.select(
        "*",
        F.max(value).over(block.orderBy(position).rowsBetween(Window.unboundedPreceding, -1)).alias("_local"),
        F.max(value).over(block).alias("_block_max"),
    )
    summary = with_local.groupBy(*partition, "_block").agg(
        F.max("_block_max").alias("_block_max"), F.max(position).alias("_last")
    )
    earlier_blocks = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*partition, "_block", F.max("_block_max").over(earlier_blocks).alias("_carry"))
    joined = with_local.join(carry, on=[*partition, "_block"], how="left")
    return joined.withColumn(out, F.greatest("_carry", "_local")).drop("_block", "_carry", "_local", "_block_max")
