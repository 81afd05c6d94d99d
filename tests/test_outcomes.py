"""Outcomes of searches, and documents with their destinations, over streams of several batches."""

import json

import pytest
from pyspark.sql import functions as F

from stayflow.plans.topic_sql import STREAM_SEARCH_OUTCOMES_SQL
from stayflow.plans.topics import recorded_topic, typed_messages
from stayflow.schema import TOPIC_RECORD_SCHEMA
from stayflow.sinks.index import IndexSink
from stayflow.sources.topic import TopicSource
from stayflow.streaming import run_to_end
from stayflow.streaming.indexing import PLACED_DOCUMENT, start_index_with_destinations
from stayflow.streaming.outcomes import read_search_outcomes, start_search_outcomes
from stayflow.streaming.runs import stream_search_outcomes_job
from tests.oracle import assert_same, rows_of_spark

ONCE_EACH = {"availableNow": True}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_equal_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(stream_search_outcomes_job(spark, tables), tables, STREAM_SEARCH_OUTCOMES_SQL)


def add(spark, folder, name, messages):
    """One file of made-up messages: offset, day of January, whether booked, hotel market."""
    rows = [(None, json.dumps({"user_id": 1, "date_time": f"2014-01-{day:02} 10:00:00", "is_booking": b, "hotel_continent": 1,
                               "hotel_country": 2, "hotel_market": m}).encode(), "t", 0, o, None, 0) for o, day, b, m in messages]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_late_bookings_correct_outcomes_after_a_restart(spark, scratch):
    source = TopicSource(topic="t", recorded_path=f"{scratch}/in/*", options={"maxFilesPerTrigger": "1"})

    def outcomes():
        run_to_end(start_search_outcomes(spark, source, f"{scratch}/out", f"{scratch}/state", trigger=ONCE_EACH))
        return {r.offset: r.booked_at and r.booked_at.day for r in read_search_outcomes(spark, f"{scratch}/out").collect()}

    add(spark, f"{scratch}/in", "a", [(0, 1, 0, 5), (1, 9, 1, 5), (2, 2, 0, 5), (3, 2, 0, 6)])
    assert outcomes() == {0: None, 2: 9, 3: None}
    add(spark, f"{scratch}/in", "b", [(4, 8, 1, 5), (5, 9, 0, 5), (6, 1, 1, 6)])
    assert outcomes() == {0: 8, 2: 8, 3: None, 5: 9}


def test_searches_and_bookings_come_from_one_read(spark, sf0001, scratch, capfd):
    source = recorded_topic(sf0001, minPartitions="3")
    query = start_search_outcomes(spark, source, f"{scratch}/out", f"{scratch}/state", trigger=ONCE_EACH)
    run_to_end(query)
    capfd.readouterr()
    query.explain()
    plan = capfd.readouterr().out
    assert "StreamingSymmetricHashJoin" in plan and plan.count("FileScan") == 1


def test_copies_and_incomplete_records(spark, scratch):
    # Made-up messages: record 0 comes twice, 2 to 4 lack a part of the key, the user or the time.
    whole = {"user_id": "1", "date_time": "2014-01-01 10:00:00", "is_booking": "0", "hotel_continent": "1", "hotel_country": "2", "hotel_market": "3"}
    booked = whole | {"date_time": "2014-01-08 10:00:00", "is_booking": "1"}
    sent = [(0, whole), (0, whole), (1, booked), (2, whole | {"hotel_market": None}), (3, whole | {"user_id": ""}), (4, whole | {"date_time": "soon"})]
    rows = [(None, json.dumps(m).encode(), "t", 0, o, None, 0) for o, m in sent]
    rows += [(None, text, "t", 0, 9, None, 0) for text in (None, b"", b"[]")]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/in")
    source = TopicSource(topic="t", recorded_path=f"{scratch}/in")
    run_to_end(start_search_outcomes(spark, source, f"{scratch}/out", f"{scratch}/state", trigger=ONCE_EACH))
    found = read_search_outcomes(spark, f"{scratch}/out").collect()
    assert [(r.offset, r.searched_at.day, r.booked_at.day) for r in found] == [(0, 1, 8)]


def test_documents_have_their_destination(spark, sf001, scratch):
    typed = typed_messages(recorded_topic(sf001).read(spark))
    some = typed.select("srch_destination_id").dropna().distinct().where("srch_destination_id % 2 = 0")
    lookups = some.select("srch_destination_id", F.lit("Åre ").alias("name"), F.lit(63.4).alias("latitude"), F.lit(None).cast("double").alias("longitude"))
    sink = IndexSink(root=f"{scratch}/indexes")
    for _ in range(2):  # the second run resumes and finds nothing new
        run_to_end(start_index_with_destinations(spark, recorded_topic(sf001), lookups, sink, "places", f"{scratch}/state", trigger=ONCE_EACH))
    found = sink.read(spark, "places", PLACED_DOCUMENT)
    assert rows_of_spark(found.drop("destination_name", "latitude", "longitude")) == rows_of_spark(typed)
    known = F.coalesce(F.col("srch_destination_id") % 2 == 0, F.lit(False))
    assert found.where(known != F.coalesce(F.col("destination_name") == "Åre ", F.lit(False))).count() == 0
    assert 0 < found.where("latitude = 63.4").count() < found.count()
