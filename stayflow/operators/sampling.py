"""Exact-size stratified sampling without replacement.

Every row draws a key from its contents, the seed and, among equal rows, its number;
a stratum's sample is its q rows with the smallest keys. So the sample doesn't depend
on how the input is split, and equal rows are drawn one by one. All ranking is done on
hashes: the key range of each stratum is cut into buckets of about ``rows_per_bucket``
rows, whose sizes tell which of them reach into the quota, and only those are ranked,
each by itself. No task ever sorts more than one bucket, however large a stratum is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.operators.joins import small_side
from stayflow.workspace import new_work_dir

#: The numbers of equal rows are listed in runs of so many.
RUN = 10_000


def stratified_sample(
    df: DataFrame,
    stratum: str,
    quota: "callable",
    seed: int,
    rows_per_bucket: int = 100_000,
) -> DataFrame:
    """Draw exactly ``quota(n)`` rows from each stratum of ``n`` rows.

    ``quota`` maps the stratum size column to the number of rows to draw. A null
    stratum is a stratum of its own. The same seed on the same rows draws the
    same rows, in whatever order and files they come.
    """
    cols = df.columns
    # Spark's hashes pass over nulls, so where they stand is hashed too.
    contents = [*cols, F.struct(*(F.col(c).isNull() for c in cols))]
    hashes = F.struct(*(F.xxhash64(F.lit(seed), F.lit(half), *contents).alias(f"h{half}") for half in (0, 1)))
    keyed = df.withColumn("_row", hashes)
    path = new_work_dir(df.sparkSession, "sample")
    keyed.groupBy(F.col(stratum).alias("_s"), "_row").agg(F.count("*").alias("_copies")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)

    size = F.sum("_copies")
    sizes = small_side(rows.groupBy(F.col("_s").alias("_stratum")).agg(
        quota(size).cast("long").alias("_q"), F.ceil(size / F.lit(rows_per_bucket)).cast("long").alias("_b")
    ))
    runs = rows.withColumn("_from", F.explode(F.sequence(F.lit(1), "_copies", F.lit(RUN))))
    single = F.explode(F.sequence("_from", F.least(F.col("_from") + RUN - 1, "_copies")))
    drawn = runs.select("_s", "_row", single.alias("_number")).withColumn("_u", F.xxhash64("_row", "_number") / F.lit(2.0**64) + 0.5)
    tagged = drawn.join(sizes, F.col("_s").eqNullSafe(F.col("_stratum"))).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * F.col("_b")), F.col("_b") - 1)
    )
    # How many rows of the stratum lie in earlier buckets tells which ones reach into the quota.
    buckets = tagged.groupBy("_s", "_bucket").agg(F.count("*").alias("_in"), F.first("_q").alias("_q"))
    earlier = Window.partitionBy("_s").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_in").over(earlier), F.lit(0))).where(F.col("_before") < F.col("_q"))
    reaching = small_side(buckets.select(F.col("_s").alias("_bs"), F.col("_bucket").alias("_bb"), "_before"))
    candidates = tagged.join(reaching, F.col("_s").eqNullSafe(F.col("_bs")) & (F.col("_bucket") == F.col("_bb")))
    in_bucket = Window.partitionBy("_s", "_bucket").orderBy("_u", "_row", "_number")
    kept = candidates.withColumn("_r", F.row_number().over(in_bucket)).where(F.col("_before") + F.col("_r") <= F.col("_q"))

    times = small_side(kept.groupBy("_row").agg(F.count("*").cast("int").alias("_times")))
    once = keyed.join(times, "_row").dropDuplicates(["_row"])
    return once.withColumn("_time", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*cols)


def one_percent_with_floor(fraction: float = 0.01, floor: int = 10):
    """Quota max(ceil(fraction * n), min(n, floor))."""

    def quota(n: Column) -> Column:
        return F.greatest(F.ceil(n * F.lit(fraction)), F.least(n, F.lit(floor)))

    return quota
