"""Histories of users before each search, and their trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stayflow.plans import histories
from stayflow.sources.tables import read_searches
from tests.oracle import assert_same, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_histories_equal_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(histories.search_history_features_job(spark, tables), tables, histories.SEARCH_HISTORY_FEATURES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_histories_of_busy_users_equal_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = read_searches(spark, tables)
    per_user = rows.where("user_id IS NOT NULL AND date_time IS NOT NULL").groupBy("user_id").count()
    assert 0 < per_user.where("count > 5").count() < per_user.count()
    assert_same(histories.search_history_features(rows, rows_in_task=5), tables, histories.SEARCH_HISTORY_FEATURES_SQL)


def test_searches_get_their_histories_in_one_shuffle(spark, sf001):
    found = histories.search_history_features(read_searches(spark, sf001))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_odd_searches_keep_their_histories(spark):
    # Made-up rows: without user or time, twice the same, without parts of the hotel's key.
    at = lambda minute: dt.datetime(2014, 1, 1, 0, minute)
    rows = [(None, at(0), 1, 1, 1, 1), (1, None, 1, 1, 1, 1), (1, at(1), 1, None, 2, 3), (1, at(1), 1, None, 2, 3),
            (1, at(2), None, None, 2, 3), (1, at(3), 0, None, None, None), (1, at(4), 0, None, None, None), (2, at(4), 0, None, 2, 3)]
    table = spark.createDataFrame(rows, "user_id int, date_time timestamp, is_booking int, hotel_continent int, hotel_country int, hotel_market int")
    for rows_in_task in (1, 100_000):
        found = histories.search_history_features(table, rows_in_task).orderBy("user_id", "date_time").collect()
        assert [tuple(r[-5:]) for r in found] == [
            (0, 0, None, 0, 0), (0, 0, None, 0, 0), (2, 2, 60, 2, 1), (3, 2, 60, 0, 1), (4, 2, 60, 1, 2), (0, 0, None, 0, 0)]
        assert histories.search_history_features(table.where("user_id IS NULL"), rows_in_task).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_trips_equal_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(histories.user_trips_job(spark, tables), tables, histories.USER_TRIPS_SQL)


def searches(spark, rows):
    """Made-up searches of user 1: time in minutes, whether booked, market, first night and check-out as days."""
    day = lambda n: dt.date(2014, 1, 1) + dt.timedelta(n)
    table = [(1, dt.datetime(2014, 1, 1) + dt.timedelta(minutes=t), b, 2, 3, m, day(i), day(o)) for t, b, m, i, o in rows]
    return spark.createDataFrame(table, "user_id int, date_time timestamp, is_booking int, hotel_continent int, "
                                        "hotel_country int, hotel_market int, srch_ci date, srch_co date")


def test_later_rows_change_no_history(spark):
    rows = [(0, 0, 1, 0, 1), (0, 1, 1, 0, 1), (5, 0, None, 0, 1), (5, 0, None, 0, 1), (2000, 0, 1, 0, 1), (2001, 0, None, 0, 1)]
    found = histories.search_history_features(searches(spark, rows)).orderBy("date_time").collect()
    assert [tuple(r[-5:]) for r in found] == [
        (0, 0, None, 0, 0), (0, 0, None, 0, 0), (2, 1, 300, 0, 1), (2, 1, 300, 0, 1), (4, 1, 119700, 2, 2), (5, 1, 60, 2, 2)]
    first = rows_of_spark(histories.search_history_features(searches(spark, rows[:4])))
    assert not first - rows_of_spark(histories.search_history_features(searches(spark, rows)))


def test_trips_chain_stays_that_share_a_night(spark):
    # Nights 0-1 and 2-3 only touch; 5-8 and 8-9 are joined by the stay from 7 to 9.
    rows = [(9, 0, 1, 0, 2), (8, 1, 2, 2, 4), (7, 0, 1, 5, 8), (3, 1, None, 8, 10), (6, 1, 4, 7, 9), (1, 0, 5, 6, 6)]
    found = histories.user_trips(searches(spark, rows)).orderBy("first_night").collect()
    assert [(r.first_night.day - 1, r.check_out.day - 1, r.searches, r.markets, r.planned_from.minute) for r in found] == [
        (0, 2, 1, 1, 9), (2, 4, 1, 1, 8), (5, 10, 3, 2, 3)]
    assert [r.booked_at and r.booked_at.minute for r in found] == [None, 8, 3]
    assert histories.user_trips(searches(spark, rows).where(F.lit(False))).count() == 0


def test_packed_hotels_differ_where_hotels_do(spark):
    parts = [None, 0, 1, -1, 127, -128]
    hotels = [(a, b, c) for a in parts for b in [*parts, 2**31 - 1, -(2**31)] for c in [*parts, 2**31 - 1, -(2**31)]]
    rows = spark.createDataFrame(hotels, "hotel_continent tinyint, hotel_country int, hotel_market int")
    packed = rows.select(*histories._packed_hotel())
    assert packed.distinct().count() == len(hotels)
    assert packed.where("_area IS NULL OR _rest IS NULL").count() == 0
