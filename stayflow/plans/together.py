"""Hotels that the same users book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.schema import HOTEL_KEY
from stayflow.sources.tables import read_searches

#: The hotels of a user are paired in tasks of about so many hotels each.
HOTELS_PER_TASK = 500


def hotels_booked_together(searches: DataFrame, k: int = 5) -> DataFrame:
    """For each hotel, the ``k`` others that most of its bookers also booked, ties by key; rank 1 is the first.

    Pairs of a user's hotels are counted as they arise, so only sums are shuffled. A user with very many hotels is
    split: each part of the hotels is paired with all of them in a task of its own.
    """
    known = F.col("user_id").isNotNull()
    for part in HOTEL_KEY:
        known = known & F.col(part).isNotNull()
    hotel = F.struct(*HOTEL_KEY)
    booked = searches.where((F.col("is_booking") == 1) & known).select("user_id", hotel.alias("hotel")).distinct()
    parts = F.ceil(F.count("*").over(Window.partitionBy("user_id")) / HOTELS_PER_TASK)
    booked = booked.withColumn("parts", parts)
    one = booked.select("user_id", F.pmod(F.xxhash64("hotel"), "parts").alias("part"), F.col("hotel").alias("one"))
    other = booked.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("hotel").alias("other"))
    pairs = one.join(other, ["user_id", "part"]).where(F.col("one") < F.col("other"))
    common = pairs.groupBy("one", "other").agg(F.count("*").alias("common_users"))
    both = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
    ranked = common.select(both.alias("pair"), "common_users").select("pair.*", "common_users")
    best = Window.partitionBy("one").orderBy(F.desc("common_users"), "other")
    ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    others = [F.col("other")[part].alias(part.replace("hotel_", "other_")) for part in HOTEL_KEY]
    return ranked.select("one.*", "rank", *others, "common_users")


def hotels_booked_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hotel, the five others that most of its bookers also booked."""
    return hotels_booked_together(read_searches(spark, tables_dir))


HOTELS_BOOKED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, hotel_continent AS c, hotel_country AS n, hotel_market AS m FROM hotel_searches
           WHERE is_booking = 1 AND user_id IS NOT NULL AND hotel_continent IS NOT NULL AND hotel_country IS NOT NULL
             AND hotel_market IS NOT NULL),
p AS (SELECT a.c, a.n, a.m, o.c AS oc, o.n AS "on", o.m AS om, count(*) AS common_users
      FROM b a JOIN b o ON a.user_id = o.user_id AND (a.c, a.n, a.m) <> (o.c, o.n, o.m) GROUP BY ALL)
SELECT c, n, m, row_number() OVER (PARTITION BY c, n, m ORDER BY common_users DESC, oc, "on", om) AS rank, oc, "on", om, common_users
FROM p QUALIFY rank <= 5
"""
