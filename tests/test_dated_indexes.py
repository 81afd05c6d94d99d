"""Indexes with a date mapping, several topics in one stream, and the latest search of every user."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayflow.functions.messages import string_schema
from stayflow.plans import topic_sql as TS
from stayflow.plans.indexing import reindex, reindex_with_date_mapping_job
from stayflow.schema import SEARCH_FIELDS, TOPIC_RECORD_SCHEMA
from stayflow.sinks.index import IndexSink
from stayflow.sources.topic import TopicSource
from stayflow.streaming import run_to_end
from stayflow.streaming import runs as R
from stayflow.streaming.indexing import document_schema, start_topics_to_indexes
from tests.brute import export_files, split_quoted, strip_cr, typed
from tests.oracle import assert_same, norm

NOW = {"availableNow": True}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(reindex_with_date_mapping_job(spark, tables), tables, TS.REINDEX_WITH_DATE_MAPPING_SQL)
    assert_same(R.index_strict_dates_job(spark, tables), tables, TS.INDEX_STRICT_DATES_SQL)
    assert_same(R.stream_latest_search_per_user_job(spark, tables), tables, TS.STREAM_LATEST_SEARCH_PER_USER_SQL)


def test_sources_that_are_no_objects_are_listed(spark, scratch):
    docs = [("1", "old", '{"date_time":"2014-02-30 00:00:00","x":1.50}'), ("2", "old", "[1]"), ("3", "new", '{"a":1'), ("4", "new", "{}")]
    sink = IndexSink(root=scratch)
    reindex(spark.createDataFrame(docs, "doc_id string, index_name string, source string"), sink, "i", f"{scratch}/left-out")
    assert {r.doc_id for r in spark.read.parquet(f"{scratch}/left-out").collect()} == {"2", "3"}
    found = {r.doc_id: (r.date_time, r.source) for r in sink.read(spark, "i", R.document_schema(string_schema(["date_time", "source"])), "doc_id").collect()}
    assert found == {"1": (None, docs[0][2]), "4": (None, "{}")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports_reach_the_index_of_their_topic(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = Counter()
    for sep, topic, lines in export_files(tables).values():
        header = split_quoted(strip_cr(dict(lines).get(1, "")), sep) if dict(lines).get(1) else []
        for no, line in lines:
            if no > 1 and strip_cr(line):
                values = split_quoted(strip_cr(line), sep)
                record = dict(zip(header, values + [""] * len(header)))
                row = [record.get(f) for f in SEARCH_FIELDS]
                want[topic, typed(row[0], "timestamp"), *row[1:]] += 1
    assert Counter(tuple(norm(x) for x in r) for r in R.exports_to_search_index_job(spark, tables).collect()) == want


def messages(spark, rows):
    """rows: (topic, offset, user, date_time); the messages are made up for the tests."""
    table = spark.createDataFrame(rows, "topic string, offset long, user_id string, date_time string")
    value = F.to_json(F.struct("user_id", "date_time")).cast("binary")
    known = {"value": value, "topic": F.col("topic"), "offset": F.col("offset"), "partition": F.lit(0)}
    return table.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD_SCHEMA))


def test_a_repeated_batch_of_several_topics_adds_nothing_twice(spark, scratch):
    schema, sink = string_schema(["user_id", "date_time"]), IndexSink(root=f"{scratch}/i")
    source = TopicSource(topic=None, recorded_path=f"{scratch}/in")
    messages(spark, [("a", 1, "1", "x"), ("b", 1, "2", "x"), ("b", 2, "3", "x")]).write.parquet(f"{scratch}/in")

    class StopsWithinBatch(IndexSink):
        def write_batch(self, docs, epoch_id, index, **given):
            if index == "b":
                raise RuntimeError("stopped")
            super().write_batch(docs, epoch_id, index, **given)

    with pytest.raises(Exception, match="stopped"):
        run_to_end(start_topics_to_indexes(spark, source, StopsWithinBatch(root=f"{scratch}/i"), f"{scratch}/c", schema, trigger=NOW))
    messages(spark, [("a", 2, "4", "x")]).write.mode("append").parquet(f"{scratch}/in")
    run_to_end(start_topics_to_indexes(spark, source, sink, f"{scratch}/c", schema, trigger=NOW))
    users = {i: sorted(r.user_id for r in sink.read(spark, i, document_schema(schema)).collect()) for i in "ab"}
    assert users == {"a": ["1", "4"], "b": ["2", "3"]}
