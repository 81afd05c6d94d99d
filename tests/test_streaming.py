from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayflow.functions.messages import string_schema
from stayflow.plans import popularity as P
from stayflow.plans import topics as TP
from stayflow.plans import traffic as TR
from stayflow.schema import SEARCH_FIELDS
from stayflow.streaming import runs as R
from tests.oracle import norm


def bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def typed(spark, sf001):
    return TP.typed_messages(TP.recorded_topic(sf001).read(spark)).drop("partition", "offset")


def test_json_stream_equals_batch(spark, sf001):
    batch = TP.decode_messages(TP.recorded_topic(sf001).read(spark), string_schema(SEARCH_FIELDS))
    assert bag(R.topic_to_json_stream_job(spark, sf001)) == bag(batch)


def test_running_counts(spark, sf001, typed):
    assert bag(R.stream_hotel_running_counts_job(spark, sf001)) == bag(P.hotel_search_counts(typed))
    assert bag(R.stream_domestic_country_counts_job(spark, sf001)) == bag(P.domestic_country_counts(typed))
    assert bag(R.stream_top_hotels_for_couples_job(spark, sf001)) == bag(P.top_hotels_for_couples(typed))


def test_hourly_counts(spark, sf001, typed):
    rows = typed.where(F.col("date_time").isNotNull())
    hour = F.date_trunc("hour", "date_time")
    want = rows.groupBy(hour.alias("window_start")).agg(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end") if False else F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("is_booking") == 1, 1)).alias("bookings"))
    want = want.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                       "searches", "bookings")
    assert bag(R.stream_hourly_search_counts_job(spark, sf001)) == bag(want)


def test_daily_users(spark, sf001, typed):
    got = {r.day: (r.records, r.approx_users) for r in R.stream_approx_distinct_users_per_day_job(spark, sf001).collect()}
    rows = typed.where(F.col("date_time").isNotNull()).withColumn("day", F.to_date("date_time"))
    exact = {r.day: (r.n, r.u) for r in rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"),
                                                                F.count_distinct("user_id").alias("u")).collect()}
    assert got.keys() == exact.keys()
    for d, (n, u) in exact.items():
        assert got[d][0] == n and abs(got[d][1] - u) <= 0.25 * u


def test_dedup(spark, sf001):
    records = TP.recorded_topic(sf001).read(spark).where(F.col("value").isNotNull())
    want = bag(records.select(F.col("value").cast("string").alias("value")).distinct())
    assert bag(R.stream_dedup_messages_job(spark, sf001)) == want


def test_validated_archive_equals_typed_messages(spark, sf001):
    assert bag(R.stream_validated_archive_job(spark, sf001)) == bag(TP.typed_messages(TP.recorded_topic(sf001).read(spark)))


def test_sessions_equal_batch_sessions(spark, sf001, typed):
    assert bag(R.stream_user_sessions_job(spark, sf001)) == bag(TR.user_search_sessions(typed))


def test_index_stream_documents(spark, sf001):
    got = R.topic_to_index_stream_job(spark, sf001)
    records = TP.recorded_topic(sf001).read(spark)
    assert got.count() == records.count()
    assert dict(got.dtypes)["date_time"] == "timestamp"
