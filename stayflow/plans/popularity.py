"""Popularity rankings of hotels and countries over the search log.

A hotel is ``(hotel_continent, hotel_country, hotel_market)``; popularity is a
number of logged rows (searches and bookings alike, repeated rows each time).
Every ranking is one scan, a partial/final hash aggregate and a bounded top-k,
so a hot hotel holding a third of the log costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators.ranking import group_count, key_order, top_k, top_k_per_group, top_with_ties
from stayflow.schema import HOTEL_KEY
from stayflow.sources.tables import read_searches


def is_domestic(df: DataFrame):
    """User country equals hotel country; a null on either side never matches."""
    return df["user_location_country"] == df["hotel_country"]


# ---- the four project rankings -------------------------------------------------

def top_hotels_for_couples(searches: DataFrame, k: int = 3) -> DataFrame:
    """Top k hotels by rows with exactly two adults (children and bookings not tested)."""
    couples = searches.where(F.col("srch_adults_cnt") == 2)
    return top_k(group_count(couples, HOTEL_KEY), k, HOTEL_KEY)


def domestic_country_counts(searches: DataFrame) -> DataFrame:
    """Domestic rows per user country; searches and bookings both count (is_booking is not tested)."""
    return group_count(searches.where(is_domestic(searches)), ["user_location_country"])


def top_domestic_countries_with_ties(searches: DataFrame) -> DataFrame:
    """Every user country sharing the largest domestic count."""
    return top_with_ties(domestic_country_counts(searches), 1)


def top_domestic_country(searches: DataFrame) -> DataFrame:
    """The one country with the most domestic rows; the smallest id wins a tie."""
    return top_k(domestic_country_counts(searches), 1, ["user_location_country"])


def top_hotels_families_not_booked(searches: DataFrame, k: int = 3) -> DataFrame:
    """Top k hotels by rows with children that are not bookings, judged row by row."""
    rows = searches.where((F.col("srch_children_cnt") > 0) & (F.col("is_booking") == 0))
    return top_k(group_count(rows, HOTEL_KEY), k, HOTEL_KEY)


# ---- full tables and variants -----------------------------------------------------

def hotel_search_counts(searches: DataFrame) -> DataFrame:
    """Rows per hotel, for every hotel present."""
    return group_count(searches, HOTEL_KEY)


def top_booked_hotels(searches: DataFrame, k: int = 10) -> DataFrame:
    """Top k hotels by booking rows."""
    counts = group_count(searches.where(F.col("is_booking") == 1), HOTEL_KEY, "bookings")
    return top_k(counts, k, HOTEL_KEY, value="bookings")


def top_hotels_for_couples_with_ties(searches: DataFrame, k: int = 3) -> DataFrame:
    """Couples ranking keeping every hotel tied at the cut-off, with its competition rank."""
    counts = group_count(searches.where(F.col("srch_adults_cnt") == 2), HOTEL_KEY)
    return top_with_ties(counts, k, rank_col="rank").select(*HOTEL_KEY, "count", F.col("rank").cast("int"))


def top_hotels_per_country(searches: DataFrame, k: int = 3) -> DataFrame:
    """The k most searched hotels of each hotel country."""
    counts = group_count(searches.where(F.col("hotel_country").isNotNull()), HOTEL_KEY)
    order = [F.col("count").desc(), *key_order(["hotel_continent", "hotel_market"])]
    ranked = top_k_per_group(counts, ["hotel_country"], order, k)
    return ranked.select("hotel_country", F.col("rank").cast("int"), "hotel_continent", "hotel_market", "count")


def domestic_share_by_user_country(searches: DataFrame) -> DataFrame:
    """Per user country, how many searches target the user's own country."""
    known = searches.where(F.col("user_location_country").isNotNull() & F.col("hotel_country").isNotNull())
    agg = known.groupBy("user_location_country").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(is_domestic(known), 1)).alias("domestic"),
    )
    return agg.withColumn("domestic_share", F.col("domestic") / F.col("searches"))


def booking_rate_by_hotel(searches: DataFrame) -> DataFrame:
    """Share of rows that are bookings per hotel, over rows with a known is_booking."""
    known = searches.where(F.col("is_booking").isNotNull())
    agg = known.groupBy(*HOTEL_KEY).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("is_booking") == 1, 1)).alias("bookings"),
    )
    return agg.withColumn("booking_rate", F.col("bookings") / F.col("searches"))


def top_destinations_per_user_country(searches: DataFrame, k: int = 5) -> DataFrame:
    """The k destinations each user country searches most."""
    rows = searches.where(F.col("user_location_country").isNotNull() & F.col("srch_destination_id").isNotNull())
    counts = group_count(rows, ["user_location_country", "srch_destination_id"], "searches")
    ranked = top_k_per_group(
        counts, ["user_location_country"], [F.col("searches").desc(), F.col("srch_destination_id").asc()], k
    )
    return ranked.select("user_location_country", F.col("rank").cast("int"), "srch_destination_id", "searches")


def popular_clusters_per_destination(searches: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent hotel clusters of each searched destination."""
    rows = searches.where(F.col("srch_destination_id").isNotNull() & F.col("hotel_cluster").isNotNull())
    counts = group_count(rows, ["srch_destination_id", "hotel_cluster"], "searches")
    ranked = top_k_per_group(
        counts, ["srch_destination_id"], [F.col("searches").desc(), F.col("hotel_cluster").asc()], k
    )
    return ranked.select("srch_destination_id", F.col("rank").cast("int"), "hotel_cluster", "searches")


def distance_stats_by_hotel_country(searches: DataFrame) -> DataFrame:
    """User-to-hotel distance summarised per hotel country."""
    d = F.col("orig_destination_distance")
    return searches.groupBy("hotel_country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("rows_with_distance"),
        F.avg(d).alias("avg_distance"),
        F.min(d).alias("min_distance"),
        F.max(d).alias("max_distance"),
    )


def mobile_share_by_site(searches: DataFrame) -> DataFrame:
    """Share of searches made on mobile devices per storefront."""
    known = searches.where(F.col("is_mobile").isNotNull())
    agg = known.groupBy("site_name").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("is_mobile") == 1, 1)).alias("mobile"),
    )
    return agg.withColumn("mobile_share", F.col("mobile") / F.col("searches"))


# ---- runners over a folder of tables ----------------------------------------------

def top_hotels_for_couples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_hotels_for_couples(read_searches(spark, tables_dir))


def top_domestic_countries_with_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_domestic_countries_with_ties(read_searches(spark, tables_dir))


def top_domestic_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_domestic_country(read_searches(spark, tables_dir))


def top_hotels_families_not_booked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_hotels_families_not_booked(read_searches(spark, tables_dir))


def hotel_search_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotel_search_counts(read_searches(spark, tables_dir))


def domestic_country_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domestic_country_counts(read_searches(spark, tables_dir))


def top_booked_hotels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_booked_hotels(read_searches(spark, tables_dir))


def top_hotels_for_couples_with_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_hotels_for_couples_with_ties(read_searches(spark, tables_dir))


def top_hotels_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_hotels_per_country(read_searches(spark, tables_dir))


def domestic_share_by_user_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domestic_share_by_user_country(read_searches(spark, tables_dir))


def booking_rate_by_hotel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_rate_by_hotel(read_searches(spark, tables_dir))


def top_destinations_per_user_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_destinations_per_user_country(read_searches(spark, tables_dir))


def popular_clusters_per_destination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_clusters_per_destination(read_searches(spark, tables_dir))


def distance_stats_by_hotel_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_stats_by_hotel_country(read_searches(spark, tables_dir))


def mobile_share_by_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mobile_share_by_site(read_searches(spark, tables_dir))


# ---- reference SQL (DuckDB, views named after the tables) ---------------------------

_HOTEL_ORDER = "hotel_continent ASC NULLS FIRST, hotel_country ASC NULLS FIRST, hotel_market ASC NULLS FIRST"

TOP_HOTELS_FOR_COUPLES_SQL = f"""
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
FROM hotel_searches WHERE srch_adults_cnt = 2
GROUP BY ALL ORDER BY count DESC, {_HOTEL_ORDER} LIMIT 3
"""

DOMESTIC_COUNTRY_COUNTS_SQL = """
SELECT user_location_country, count(*) AS count
FROM hotel_searches WHERE user_location_country = hotel_country
GROUP BY user_location_country
"""

TOP_DOMESTIC_COUNTRIES_WITH_TIES_SQL = f"""
WITH c AS ({DOMESTIC_COUNTRY_COUNTS_SQL})
SELECT * FROM c WHERE count = (SELECT max(count) FROM c)
"""

TOP_DOMESTIC_COUNTRY_SQL = f"""
WITH c AS ({DOMESTIC_COUNTRY_COUNTS_SQL})
SELECT * FROM c ORDER BY count DESC, user_location_country ASC NULLS FIRST LIMIT 1
"""

TOP_HOTELS_FAMILIES_NOT_BOOKED_SQL = f"""
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
FROM hotel_searches WHERE srch_children_cnt > 0 AND is_booking = 0
GROUP BY ALL ORDER BY count DESC, {_HOTEL_ORDER} LIMIT 3
"""

HOTEL_SEARCH_COUNTS_SQL = """
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
FROM hotel_searches GROUP BY ALL
"""

TOP_BOOKED_HOTELS_SQL = f"""
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS bookings
FROM hotel_searches WHERE is_booking = 1
GROUP BY ALL ORDER BY bookings DESC, {_HOTEL_ORDER} LIMIT 10
"""

TOP_HOTELS_FOR_COUPLES_WITH_TIES_SQL = """
WITH c AS (
  SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
  FROM hotel_searches WHERE srch_adults_cnt = 2 GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TOP_HOTELS_PER_COUNTRY_SQL = """
WITH c AS (
  SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
  FROM hotel_searches WHERE hotel_country IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hotel_country ORDER BY count DESC,
      hotel_continent ASC NULLS FIRST, hotel_market ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
SELECT hotel_country, rank, hotel_continent, hotel_market, count FROM r WHERE rank <= 3
"""

DOMESTIC_SHARE_BY_USER_COUNTRY_SQL = """
SELECT user_location_country, count(*) AS searches,
       count(*) FILTER (WHERE user_location_country = hotel_country) AS domestic,
       (count(*) FILTER (WHERE user_location_country = hotel_country))::DOUBLE / count(*) AS domestic_share
FROM hotel_searches
WHERE user_location_country IS NOT NULL AND hotel_country IS NOT NULL
GROUP BY user_location_country
"""

BOOKING_RATE_BY_HOTEL_SQL = """
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS searches,
       count(*) FILTER (WHERE is_booking = 1) AS bookings,
       (count(*) FILTER (WHERE is_booking = 1))::DOUBLE / count(*) AS booking_rate
FROM hotel_searches WHERE is_booking IS NOT NULL GROUP BY ALL
"""

TOP_DESTINATIONS_PER_USER_COUNTRY_SQL = """
WITH c AS (
  SELECT user_location_country, srch_destination_id, count(*) AS searches FROM hotel_searches
  WHERE user_location_country IS NOT NULL AND srch_destination_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_location_country
      ORDER BY searches DESC, srch_destination_id) AS INTEGER) AS rank FROM c)
SELECT user_location_country, rank, srch_destination_id, searches FROM r WHERE rank <= 5
"""

POPULAR_CLUSTERS_PER_DESTINATION_SQL = """
WITH c AS (
  SELECT srch_destination_id, hotel_cluster, count(*) AS searches FROM hotel_searches
  WHERE srch_destination_id IS NOT NULL AND hotel_cluster IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY srch_destination_id
      ORDER BY searches DESC, hotel_cluster) AS INTEGER) AS rank FROM c)
SELECT srch_destination_id, rank, hotel_cluster, searches FROM r WHERE rank <= 5
"""

DISTANCE_STATS_BY_HOTEL_COUNTRY_SQL = """
SELECT hotel_country, count(*) AS rows, count(orig_destination_distance) AS rows_with_distance,
       avg(orig_destination_distance) AS avg_distance, min(orig_destination_distance) AS min_distance,
       max(orig_destination_distance) AS max_distance
FROM hotel_searches GROUP BY hotel_country
"""

MOBILE_SHARE_BY_SITE_SQL = """
SELECT site_name, count(*) AS searches, count(*) FILTER (WHERE is_mobile = 1) AS mobile,
       (count(*) FILTER (WHERE is_mobile = 1))::DOUBLE / count(*) AS mobile_share
FROM hotel_searches WHERE is_mobile IS NOT NULL GROUP BY site_name
"""
