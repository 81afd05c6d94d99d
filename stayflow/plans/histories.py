"""What users did before each search, and the trips that their searches were for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.functions.time import utc_date
from stayflow.operators.joins import small_side
from stayflow.schema import HOTEL_KEY
from stayflow.sources.tables import read_searches
from stayflow.workspace import new_work_dir


def _before(moments: DataFrame, keys: list[str], totals: dict[str, tuple[Callable[..., Column], str]]) -> DataFrame:
    """Add what ``totals`` (a function and its column) give over the strictly earlier moments with the same ``keys``.

    ``moments`` has one row for each ``date_time`` of a key. Days are summed first and run through by themselves, so
    that a task never holds more than a day, or one row a day, of even the most active user.
    """
    moments = moments.withColumn("_day", utc_date(F.col("date_time")))
    days = moments.groupBy(*keys, "_day").agg(*[total(column).alias(f"_{name}") for name, (total, column) in totals.items()])
    by_day = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_day", *[total(f"_{name}").over(by_day).alias(f"_{name}") for name, (total, _) in totals.items()])
    by_time = Window.partitionBy(*keys, "_day").orderBy("date_time").rowsBetween(Window.unboundedPreceding, -1)
    today = moments.select("*", *[total(column).over(by_time).alias(name) for name, (total, column) in totals.items()])
    joined = today.join(days, [*keys, "_day"])
    for name, (total, _) in totals.items():
        if total is F.sum:
            joined = joined.withColumn(name, F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0)))
        else:
            joined = joined.withColumn(name, F.coalesce(name, f"_{name}"))
    return joined.drop("_day", *[f"_{name}" for name in totals])


FEATURES = ["history_rows", "history_bookings", "last_at", "hotel_rows", "hotels_seen"]

#: A hotel's key in two numbers that are never null, so that hotels with null parts are grouped and joined like all others.
PACKED_HOTEL = ["_area", "_rest"]


def _packed_hotel() -> list[Column]:
    """Country and market side by side, then the continent with a bit for each part that is null."""
    part = lambda name: F.coalesce(F.col(name).cast("long"), F.lit(0))
    continent, country, market = HOTEL_KEY
    nulls = [F.when(F.col(name).isNull(), 256 << i).otherwise(0) for i, name in enumerate(HOTEL_KEY)]
    area = F.shiftleft(part(country), 32).bitwiseOR(part(market).bitwiseAND(F.lit(0xFFFFFFFF)))
    return [area.alias("_area"), (part(continent).bitwiseAND(F.lit(255)) + nulls[0] + nulls[1] + nulls[2]).cast("int").alias("_rest")]


def _day_by_day(rows: DataFrame) -> DataFrame:
    """The features of ``search_history_features`` for users with so many rows that one task should not hold them all."""
    columns = rows.columns
    rows = rows.select("*", *_packed_hotel())
    visits = rows.groupBy("user_id", *PACKED_HOTEL, "date_time").agg(
        F.count("*").alias("n"), F.count_if(F.col("is_booking") == 1).alias("booked")
    )
    visits = _before(visits, ["user_id", *PACKED_HOTEL], {"hotel_rows": (F.sum, "n")})
    moments = visits.groupBy("user_id", "date_time").agg(
        F.sum("n").alias("n"), F.sum("booked").alias("booked"), F.count_if(F.col("hotel_rows") == 0).alias("new_hotels")
    )
    moments = _before(moments, ["user_id"], {
        "history_rows": (F.sum, "n"), "history_bookings": (F.sum, "booked"),
        "last_at": (F.max, "date_time"), "hotels_seen": (F.sum, "new_hotels"),
    }).drop("n", "booked", "new_hotels")
    features = visits.drop("n", "booked").join(moments, ["user_id", "date_time"])
    return rows.join(features, ["user_id", "date_time", *PACKED_HOTEL]).select(*columns, *FEATURES)


def _user_by_user(rows: DataFrame, tasks: int) -> DataFrame:
    """The features of ``search_history_features`` for users whose rows fit in one task: all come from a single shuffle.

    A task sorts its rows by hotel, then by time, so ``tasks`` should leave each of them few enough to hold twice.
    """
    by_hotel = Window.partitionBy("user_id", *HOTEL_KEY).orderBy("_at")
    earlier = Window.partitionBy("user_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    visits = rows.repartition(tasks, "user_id").withColumn("_at", F.unix_micros("date_time")).select(
        "*", (F.rank().over(by_hotel) - 1).cast("long").alias("hotel_rows"), (F.row_number().over(by_hotel) == 1).alias("_new_hotel")
    )
    return visits.select(
        *rows.columns, F.count("*").over(earlier).alias("history_rows"),
        F.count_if(F.col("is_booking") == 1).over(earlier).alias("history_bookings"),
        F.max("date_time").over(earlier).alias("last_at"), "hotel_rows", F.count_if("_new_hotel").over(earlier).alias("hotels_seen"),
    )


def search_history_features(searches: DataFrame, rows_in_task: int = 100_000) -> DataFrame:
    """Every search of a known user and time, with what the user had done strictly before it.

    ``history_rows`` and ``history_bookings`` count the user's earlier rows, ``hotel_rows`` those for the same hotel,
    ``hotels_seen`` their distinct hotels; ``seconds_since_last`` is null without any. A null part of a hotel's key is a
    value of its own. Rows at one time don't count for each other, so features never tell what came later.

    A task gets about ``rows_in_task`` rows, with all rows of each of its users. Only users with more rows than that are
    spread over tasks by day.
    """
    rows = searches.where("user_id IS NOT NULL AND date_time IS NOT NULL")
    known = Observation()
    users = rows.groupBy("user_id").count().observe(known, F.sum("count").alias("rows"))
    busy = small_side(users.where(F.col("count") > rows_in_task).select("user_id"))
    tasks = (known.get["rows"] or 0) // rows_in_task + 1
    found = _user_by_user(rows.join(busy, "user_id", "left_anti"), tasks).unionByName(_day_by_day(rows.join(busy, "user_id", "left_semi")))
    since = F.unix_seconds("date_time") - F.unix_seconds("last_at")
    return found.select(
        *searches.columns, "history_rows", "history_bookings", since.alias("seconds_since_last"), "hotel_rows", "hotels_seen"
    )


def user_trips(searches: DataFrame) -> DataFrame:
    """Searches of one user for one country whose stays share nights, directly or through others, as one trip each.

    Stays that begin on the same day always belong together, so they are merged before the shuffle; what is left to
    put in order for a user and country is at most one row a day.
    """
    known = searches.where(
        "user_id IS NOT NULL AND date_time IS NOT NULL AND hotel_country IS NOT NULL AND srch_co > srch_ci"
    )
    booked_at = F.min(F.when(F.col("is_booking") == 1, F.col("date_time")))
    trip = ["user_id", "hotel_country"]
    starts = known.groupBy(*trip, "srch_ci").agg(
        F.max("srch_co").alias("srch_co"), F.count("*").alias("searches"), F.collect_set("hotel_market").alias("markets"),
        F.min("date_time").alias("planned_from"), booked_at.alias("booked_at"),
    )
    by_day = Window.partitionBy(*trip).orderBy("srch_ci")
    covered = F.max("srch_co").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("begins", covered.isNull() | (F.col("srch_ci") >= covered))
    starts = starts.withColumn("number", F.count_if("begins").over(by_day))
    return starts.groupBy(*trip, "number").agg(
        F.min("srch_ci").alias("first_night"), F.max("srch_co").alias("check_out"), F.sum("searches").alias("searches"),
        F.size(F.array_distinct(F.flatten(F.collect_list("markets")))).cast("long").alias("markets"),
        F.min("planned_from").alias("planned_from"), F.min("booked_at").alias("booked_at"),
    ).drop("number")


def search_history_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the searches with their users' histories as a table, and return it."""
    path = new_work_dir(spark, "search-histories")
    search_history_features(read_searches(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def user_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips that users planned, and whether they were booked."""
    return user_trips(read_searches(spark, tables_dir))


SEARCH_HISTORY_FEATURES_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS id, (hotel_continent, hotel_country, hotel_market)::VARCHAR AS hotel
           FROM hotel_searches WHERE user_id IS NOT NULL AND date_time IS NOT NULL),
f AS (SELECT a.id, count(b.id) AS history_rows, count(*) FILTER (WHERE b.is_booking = 1) AS history_bookings,
             epoch(date_trunc('second', any_value(a.date_time)))::BIGINT - epoch(date_trunc('second', max(b.date_time)))::BIGINT AS since,
             count(*) FILTER (WHERE b.hotel = a.hotel) AS hotel_rows, count(DISTINCT b.hotel) AS hotels_seen
      FROM s a LEFT JOIN s b ON a.user_id = b.user_id AND b.date_time < a.date_time GROUP BY a.id)
SELECT s.* EXCLUDE (id, hotel), history_rows, history_bookings, since AS seconds_since_last, hotel_rows, hotels_seen
FROM s JOIN f USING (id)
"""

USER_TRIPS_SQL = """
WITH s AS (SELECT * FROM hotel_searches WHERE user_id IS NOT NULL AND date_time IS NOT NULL
           AND hotel_country IS NOT NULL AND srch_co > srch_ci),
c AS (SELECT *, max(srch_co) OVER (PARTITION BY user_id, hotel_country ORDER BY srch_ci, srch_co, date_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM s),
t AS (SELECT *, count(*) FILTER (WHERE covered IS NULL OR srch_ci >= covered)
                OVER (PARTITION BY user_id, hotel_country ORDER BY srch_ci) AS trip FROM c)
SELECT user_id, hotel_country, min(srch_ci) AS first_night, max(srch_co) AS check_out, count(*) AS searches,
       count(DISTINCT hotel_market) AS markets, min(date_time) AS planned_from,
       min(date_time) FILTER (WHERE is_booking = 1) AS booked_at
FROM t GROUP BY user_id, hotel_country, trip
"""
