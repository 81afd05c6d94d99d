"""Bounded-memory estimates and samples of the search log, for reports where an
exact distinct count or order statistic per group would cost too much state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators.sampling import one_percent_with_floor, stratified_sample
from stayflow.operators.sketches import misra_gries
from stayflow.schema import HOTEL_KEY
from stayflow.sources.tables import read_searches

# log2 of the HLL sketch's register count (4,096 registers, about 1.6% standard
# error); small sets are kept as exact coupon lists until they outgrow them.
DISTINCT_LG_K = 12
# Rank accuracy of the quantile sketches: rank error at most 1 / 1,000.
QUANTILE_ACCURACY = 1000
# Misra-Gries counters: estimates short by at most N / 1,001.
HEAVY_HITTER_CAPACITY = 1000


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K):
    """Estimated distinct non-null values of ``col`` from a bounded HLL sketch (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def approx_distinct_users_per_hotel(searches: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact rows and estimated distinct users per hotel, with a bounded sketch per group."""
    return searches.groupBy(*HOTEL_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct("user_id", lg_k).alias("approx_users"),
    )


def approx_distance_quantiles_by_country(searches: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of distance per hotel country, each an observed value."""
    d = F.col("orig_destination_distance")
    rows = searches.where(F.col("hotel_country").isNotNull() & d.isNotNull())
    agg = rows.groupBy("hotel_country").agg(
        F.count(F.lit(1)).alias("rows_with_distance"),
        F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "hotel_country", "rows_with_distance",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_hotels(searches: DataFrame, share: float = 0.01, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Hotels holding at least ``share`` of all rows, with estimated counts, in one pass.

    Counters undercount by at most N / (capacity + 1); the report threshold sits
    midway between share / 2 and share minus that error, so every hotel at or
    above ``share`` is reported and none below ``share / 2`` is.
    """
    counters = misra_gries(searches, HOTEL_KEY, capacity)
    threshold = F.col("rows") * F.lit(0.5 * (share / 2 + share - 1.0 / (capacity + 1)))
    return counters.where(F.col("est_count") >= threshold).select(*HOTEL_KEY, "est_count")


def sample_searches_by_country(searches: DataFrame, fraction: float = 0.01, floor: int = 10, seed: int = 42) -> DataFrame:
    """Exactly max(ceil(fraction n), min(n, floor)) rows of each hotel country of n rows."""
    return stratified_sample(searches, "hotel_country", one_percent_with_floor(fraction, floor), seed)


def approx_distinct_users_per_hotel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_users_per_hotel(read_searches(spark, tables_dir))


def approx_distance_quantiles_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distance_quantiles_by_country(read_searches(spark, tables_dir))


def approx_heavy_hitter_hotels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_hitter_hotels(read_searches(spark, tables_dir))


def sample_searches_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_searches_by_country(read_searches(spark, tables_dir))
