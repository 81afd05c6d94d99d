"""Traffic over time: daily and monthly volumes, stays, lead times, users and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.functions.time import utc_date, utc_month
from stayflow.operators.ranking import competition_rank, group_count, top_k
from stayflow.operators.sessions import sessionize
from stayflow.schema import HOTEL_KEY
from stayflow.sources.tables import read_searches


def _booked():
    """1 for a booking row, null otherwise; counts bookings under ``count``."""
    return F.when(F.col("is_booking") == 1, 1)


def hotel_popularity_by_month(searches: DataFrame) -> DataFrame:
    """Searches and bookings of every hotel in every UTC calendar month."""
    rows = searches.where(F.col("date_time").isNotNull()).withColumn("month", utc_month(F.col("date_time")))
    return rows.groupBy("month", *HOTEL_KEY).agg(
        F.count(F.lit(1)).alias("searches"), F.count(_booked()).alias("bookings")
    )


def daily_search_volume(searches: DataFrame) -> DataFrame:
    """Searches, bookings and distinct active users per UTC day."""
    rows = searches.where(F.col("date_time").isNotNull()).withColumn("day", utc_date(F.col("date_time")))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(_booked()).alias("bookings"),
        F.count_distinct("user_id").alias("users"),
    )


def hotel_rank_by_month(searches: DataFrame, k: int = 10) -> DataFrame:
    """Each month's top hotels (competition rank <= k) with their rank the month before."""
    rows = searches.where(F.col("date_time").isNotNull()).withColumn("month", utc_month(F.col("date_time")))
    counts = group_count(rows, ["month", *HOTEL_KEY], "searches")
    ranked = competition_rank(counts, ["month"], "searches")
    top = ranked.where(F.col("rank") <= k)
    previous = ranked.select(
        F.add_months(F.col("month"), 1).alias("month"),
        *[F.col(c).alias(f"_p_{c}") for c in HOTEL_KEY],
        F.col("rank").alias("prev_rank"),
    )
    cond = [top["month"] == previous["month"]] + [
        top[c].eqNullSafe(previous[f"_p_{c}"]) for c in HOTEL_KEY
    ]
    joined = top.join(previous, cond, "left")
    return joined.select(top["month"], *[top[c] for c in HOTEL_KEY], "searches", "rank", "prev_rank")


def stay_length_distribution(searches: DataFrame) -> DataFrame:
    """Searches and bookings per requested length of stay in nights (inconsistent rows kept)."""
    rows = searches.where(F.col("srch_ci").isNotNull() & F.col("srch_co").isNotNull())
    rows = rows.withColumn("nights", F.datediff("srch_co", "srch_ci"))
    return rows.groupBy("nights").agg(F.count(F.lit(1)).alias("searches"), F.count(_booked()).alias("bookings"))


def booking_lead_time_by_channel(searches: DataFrame) -> DataFrame:
    """Days from booking (UTC date) to check-in, per marketing channel."""
    rows = searches.where(
        (F.col("is_booking") == 1) & F.col("date_time").isNotNull() & F.col("srch_ci").isNotNull()
    ).withColumn("lead_days", F.datediff(F.col("srch_ci"), utc_date(F.col("date_time"))))
    return rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
    )


def searches_per_user_stats(searches: DataFrame) -> DataFrame:
    """Per user: searches, bookings, distinct complete hotel keys, first and last activity."""
    rows = searches.where(F.col("user_id").isNotNull())
    complete = F.col("hotel_continent").isNotNull() & F.col("hotel_country").isNotNull() & F.col(
        "hotel_market"
    ).isNotNull()
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(_booked()).alias("bookings"),
        F.count_distinct(F.when(complete, F.struct(*HOTEL_KEY))).alias("hotels"),
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"),
    )


def _with_known_user_and_hotel(searches: DataFrame) -> DataFrame:
    cond = F.col("user_id").isNotNull()
    for c in HOTEL_KEY:
        cond = cond & F.col(c).isNotNull()
    return searches.where(cond)


def families_interested_never_booked(searches: DataFrame, k: int = 3) -> DataFrame:
    """Top k hotels by family searches from users who never booked that hotel.

    One scan counts both per user and hotel, so a busy pair ships one row per task.
    """
    pairs = _with_known_user_and_hotel(searches).groupBy("user_id", *HOTEL_KEY).agg(
        F.count_if((F.col("srch_children_cnt") > 0) & (F.col("is_booking") == 0)).alias("_interested"),
        F.count(_booked()).alias("_booked"),
    )
    never = pairs.where((F.col("_booked") == 0) & (F.col("_interested") > 0))
    return top_k(never.groupBy(*HOTEL_KEY).agg(F.sum("_interested").alias("count")), k, HOTEL_KEY)


def searches_before_first_booking(searches: DataFrame) -> DataFrame:
    """For each booked (user, hotel): first booking time and searches strictly before it."""
    rows = _with_known_user_and_hotel(searches).where(F.col("date_time").isNotNull())
    pair = ["user_id", *HOTEL_KEY]
    # One row per pair and instant first, so a busy pair ships no more than that.
    instants = rows.groupBy(*pair, "date_time").agg(
        F.count_if(F.col("is_booking") == 0).alias("_searches"), F.count(_booked()).alias("_bookings")
    )
    first = F.min(F.when(F.col("_bookings") > 0, F.col("date_time"))).over(Window.partitionBy(*pair))
    booked = instants.withColumn("first_booking_at", first).where(F.col("first_booking_at").isNotNull())
    before = F.when(F.col("date_time") < F.col("first_booking_at"), F.col("_searches")).otherwise(0)
    return booked.groupBy(*pair, "first_booking_at").agg(F.sum(before).alias("searches_before"))


def user_search_sessions(searches: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's searches grouped into sessions split by gaps longer than ``gap_seconds``."""
    rows = searches.where(F.col("user_id").isNotNull() & F.col("date_time").isNotNull())
    return sessionize(
        rows,
        "user_id",
        "date_time",
        gap_seconds,
        {"searches": F.lit(1), "bookings": F.when(F.col("is_booking") == 1, 1).otherwise(0)},
    )


def hotel_popularity_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotel_popularity_by_month(read_searches(spark, tables_dir))


def daily_search_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_search_volume(read_searches(spark, tables_dir))


def hotel_rank_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotel_rank_by_month(read_searches(spark, tables_dir))


def stay_length_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stay_length_distribution(read_searches(spark, tables_dir))


def booking_lead_time_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_lead_time_by_channel(read_searches(spark, tables_dir))


def searches_per_user_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches_per_user_stats(read_searches(spark, tables_dir))


def families_interested_never_booked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return families_interested_never_booked(read_searches(spark, tables_dir))


def searches_before_first_booking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches_before_first_booking(read_searches(spark, tables_dir))


def user_search_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_search_sessions(read_searches(spark, tables_dir))


_MONTH = "CAST(date_trunc('month', timezone('UTC', date_time)) AS DATE)"
_DAY = "CAST(timezone('UTC', date_time) AS DATE)"
_HOTEL_ORDER = "hotel_continent ASC NULLS FIRST, hotel_country ASC NULLS FIRST, hotel_market ASC NULLS FIRST"

HOTEL_POPULARITY_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS month, hotel_continent, hotel_country, hotel_market,
       count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM hotel_searches WHERE date_time IS NOT NULL GROUP BY ALL
"""

DAILY_SEARCH_VOLUME_SQL = f"""
SELECT {_DAY} AS day, count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings,
       count(DISTINCT user_id) AS users
FROM hotel_searches WHERE date_time IS NOT NULL GROUP BY ALL
"""

HOTEL_RANK_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT {_MONTH} AS month, hotel_continent, hotel_country, hotel_market, count(*) AS searches
  FROM hotel_searches WHERE date_time IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY searches DESC) AS INTEGER) AS rank FROM c)
SELECT cur.month, cur.hotel_continent, cur.hotel_country, cur.hotel_market, cur.searches, cur.rank,
       prev.rank AS prev_rank
FROM r cur LEFT JOIN r prev
  ON prev.month = cur.month - INTERVAL 1 MONTH
 AND prev.hotel_continent IS NOT DISTINCT FROM cur.hotel_continent
 AND prev.hotel_country IS NOT DISTINCT FROM cur.hotel_country
 AND prev.hotel_market IS NOT DISTINCT FROM cur.hotel_market
WHERE cur.rank <= 10
"""

STAY_LENGTH_DISTRIBUTION_SQL = """
SELECT CAST(srch_co - srch_ci AS INTEGER) AS nights, count(*) AS searches,
       count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM hotel_searches WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL GROUP BY ALL
"""

BOOKING_LEAD_TIME_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) AS bookings, avg(srch_ci - {_DAY}) AS avg_lead_days,
       CAST(min(srch_ci - {_DAY}) AS INTEGER) AS min_lead_days,
       CAST(max(srch_ci - {_DAY}) AS INTEGER) AS max_lead_days
FROM hotel_searches
WHERE is_booking = 1 AND date_time IS NOT NULL AND srch_ci IS NOT NULL GROUP BY channel
"""

SEARCHES_PER_USER_STATS_SQL = """
SELECT user_id, count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings,
       count(DISTINCT CASE WHEN hotel_continent IS NOT NULL AND hotel_country IS NOT NULL
             AND hotel_market IS NOT NULL THEN (hotel_continent, hotel_country, hotel_market) END) AS hotels,
       min(date_time) AS first_seen, max(date_time) AS last_seen
FROM hotel_searches WHERE user_id IS NOT NULL GROUP BY user_id
"""

_KNOWN = ("user_id IS NOT NULL AND hotel_continent IS NOT NULL AND hotel_country IS NOT NULL"
          " AND hotel_market IS NOT NULL")

FAMILIES_INTERESTED_NEVER_BOOKED_SQL = f"""
WITH k AS (SELECT * FROM hotel_searches WHERE {_KNOWN}),
b AS (SELECT DISTINCT user_id, hotel_continent, hotel_country, hotel_market FROM k WHERE is_booking = 1)
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
FROM k WHERE srch_children_cnt > 0 AND is_booking = 0
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = k.user_id AND b.hotel_continent = k.hotel_continent
                  AND b.hotel_country = k.hotel_country AND b.hotel_market = k.hotel_market)
GROUP BY ALL ORDER BY count DESC, {_HOTEL_ORDER} LIMIT 3
"""

SEARCHES_BEFORE_FIRST_BOOKING_SQL = f"""
WITH k AS (SELECT * FROM hotel_searches WHERE {_KNOWN} AND date_time IS NOT NULL),
f AS (SELECT user_id, hotel_continent, hotel_country, hotel_market, min(date_time) AS first_booking_at
      FROM k WHERE is_booking = 1 GROUP BY ALL)
SELECT f.user_id, f.hotel_continent, f.hotel_country, f.hotel_market, f.first_booking_at,
       (SELECT count(*) FROM k WHERE k.user_id = f.user_id AND k.hotel_continent = f.hotel_continent
          AND k.hotel_country = f.hotel_country AND k.hotel_market = f.hotel_market
          AND k.is_booking = 0 AND k.date_time < f.first_booking_at) AS searches_before
FROM f
"""

USER_SEARCH_SESSIONS_SQL = """
WITH r AS (SELECT user_id, date_time, is_booking FROM hotel_searches
           WHERE user_id IS NOT NULL AND date_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(date_time) OVER w IS NULL
                      OR epoch(date_time) - epoch(lag(date_time) OVER w) > 1800 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY date_time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY date_time, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM s GROUP BY user_id, sid
"""
