"""What searches lead to: booked nights, users who come back, and channels that earn bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.functions.time import utc_month
from stayflow.schema import HOTEL_KEY
from stayflow.sources.tables import read_searches


def booked_room_nights(searches: DataFrame) -> DataFrame:
    """Stays and rooms booked in every hotel on every night, the day of departure not included.

    Equal stays are added up before they are spread over their nights.
    """
    booked = searches.where((F.col("is_booking") == 1) & (F.col("srch_ci") < F.col("srch_co")) & F.col("srch_rm_cnt").isNotNull())
    stays = booked.groupBy(*HOTEL_KEY, "srch_ci", "srch_co").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(F.col("srch_rm_cnt").cast("long")).alias("rooms")
    )
    nights = F.explode(F.sequence("srch_ci", F.date_sub("srch_co", 1))).alias("night")
    return stays.select(*HOTEL_KEY, nights, "stays", "rooms").groupBy(*HOTEL_KEY, "night").agg(
        F.sum("stays").alias("stays"), F.sum("rooms").alias("rooms")
    )


def user_retention_by_month(searches: DataFrame) -> DataFrame:
    """Share of the users first seen in a UTC month who are active again so many months later."""
    seen = searches.where(F.col("user_id").isNotNull() & F.col("date_time").isNotNull())
    active = seen.select("user_id", utc_month(F.col("date_time")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    cohorts = active.withColumn("cohort_month", first).groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_users", size).select(
        "cohort_month", "months_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def booking_credit_by_channel(searches: DataFrame) -> DataFrame:
    """Bookings credited to the channels of the user's first and last earlier search for the hotel.

    Of searches at one time the smallest channel counts, null last. A booking without an earlier
    search is credited to its own channel.
    """
    pair = ["user_id", *HOTEL_KEY]
    known = searches.dropna(subset=[*pair, "date_time"])
    events = known.groupBy(*pair, "date_time", "channel").agg(
        F.count_if(F.col("is_booking") == 0).alias("searches"), F.count_if(F.col("is_booking") == 1).alias("bookings")
    )
    channel = F.col("channel").cast("int")
    touched = F.col("searches") > 0
    earlier = Window.partitionBy(*pair).orderBy(F.unix_micros("date_time")).rangeBetween(Window.unboundedPreceding, -1)
    first = F.min(F.when(touched, F.struct("date_time", channel.isNull().alias("none"), channel.alias("channel")))).over(earlier)
    last = F.max(F.when(touched, F.struct("date_time", channel.isNotNull().alias("some"), (-channel).alias("channel")))).over(earlier)
    booked = events.withColumn("first", first).withColumn("last", last).where("bookings > 0")
    credited = lambda touch, found: F.when(F.col(touch).isNull(), channel).otherwise(found)
    none = F.lit(0).cast("long")
    credits = F.array(
        F.struct(credited("first", F.col("first.channel")).alias("channel"), F.col("bookings").alias("first"), none.alias("last")),
        F.struct(credited("last", -F.col("last.channel")).alias("channel"), none.alias("first"), F.col("bookings").alias("last")),
    )
    return booked.select(F.inline(credits)).groupBy("channel").agg(
        F.sum("first").alias("first_touch_bookings"), F.sum("last").alias("last_touch_bookings")
    )


def booked_room_nights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booked_room_nights(read_searches(spark, tables_dir))


def user_retention_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention_by_month(read_searches(spark, tables_dir))


def booking_credit_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_credit_by_channel(read_searches(spark, tables_dir))


BOOKED_ROOM_NIGHTS_SQL = """
WITH n AS (
  SELECT hotel_continent, hotel_country, hotel_market, srch_rm_cnt,
         unnest(generate_series(srch_ci, srch_co - 1, INTERVAL 1 DAY)) AS night
  FROM hotel_searches WHERE is_booking = 1 AND srch_ci < srch_co AND srch_rm_cnt IS NOT NULL)
SELECT hotel_continent, hotel_country, hotel_market, CAST(night AS DATE) AS night,
       count(*) AS stays, CAST(sum(srch_rm_cnt) AS BIGINT) AS rooms
FROM n GROUP BY ALL
"""

USER_RETENTION_BY_MONTH_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', date_time)) AS DATE) AS month
  FROM hotel_searches WHERE user_id IS NOT NULL AND date_time IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM a JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""

BOOKING_CREDIT_BY_CHANNEL_SQL = """
WITH k AS (
  SELECT row_number() OVER () AS id, * FROM hotel_searches
  WHERE user_id IS NOT NULL AND date_time IS NOT NULL AND hotel_continent IS NOT NULL
    AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL),
t AS (
  SELECT b.id, b.channel AS own, s.id AS touch, s.channel,
         row_number() OVER (PARTITION BY b.id ORDER BY s.date_time, s.channel NULLS LAST) AS from_first,
         row_number() OVER (PARTITION BY b.id ORDER BY s.date_time DESC, s.channel NULLS LAST) AS from_last
  FROM k b LEFT JOIN k s
    ON s.is_booking = 0 AND s.user_id = b.user_id AND s.hotel_continent = b.hotel_continent
   AND s.hotel_country = b.hotel_country AND s.hotel_market = b.hotel_market AND s.date_time < b.date_time
  WHERE b.is_booking = 1),
c AS (SELECT CASE WHEN touch IS NULL THEN own ELSE channel END AS channel, from_first, from_last FROM t)
SELECT CAST(channel AS INTEGER) AS channel, count(*) FILTER (WHERE from_first = 1) AS first_touch_bookings,
       count(*) FILTER (WHERE from_last = 1) AS last_touch_bookings
FROM c WHERE from_first = 1 OR from_last = 1 GROUP BY ALL
"""
