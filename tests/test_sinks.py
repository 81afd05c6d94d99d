import datetime as dt

import pytest
from pyspark.sql import types as T

from stayflow.sinks.index import IndexSink, es_options, with_dates_as_text
from stayflow.sinks.topic import PRODUCER_TUNING, TopicSink, kafka_sink_options, publish
from stayflow.sources.topic import TopicSource, kafka_source_options

SCHEMA = T.StructType([T.StructField("a", T.StringType())])


def test_connector_options():
    assert kafka_source_options("h:9092", "t", batch=True) == {
        "kafka.bootstrap.servers": "h:9092", "startingOffsets": "earliest", "subscribe": "t", "endingOffsets": "latest"}
    assert "endingOffsets" not in kafka_source_options("h:9092", "t", batch=False)
    assert kafka_sink_options("h:9092")["kafka.compression.type"] == "snappy"
    assert PRODUCER_TUNING["kafka.linger.ms"] == "500"
    assert es_options("n", 9200, "idx", "doc_id") == {
        "es.nodes": "n", "es.port": "9200", "es.resource": "idx", "es.index.auto.create": "true",
        "es.mapping.id": "doc_id"}
    with pytest.raises(ValueError):
        TopicSource(topic="t")
    with pytest.raises(ValueError):
        IndexSink()


def docs(spark, values, ids=None):
    if ids is None:
        return spark.createDataFrame([(v,) for v in values], SCHEMA)
    return spark.createDataFrame(list(zip(ids, values)), "doc_id string, a string")


def test_index_modes(spark, scratch):
    sink = IndexSink(root=f"{scratch}/idx")
    sink.write_batch(docs(spark, ["old"]), -1, "i")
    sink.write_batch(docs(spark, ["other"]), -1, "j")
    sink.write_batch(docs(spark, ["b0"]), 0, "i", if_exists="replace")
    sink.write_batch(docs(spark, ["b1"]), 1, "i", if_exists="replace")
    sink.write_batch(docs(spark, ["b1"]), 1, "i", if_exists="replace")  # a retried batch
    assert sorted(r.a for r in sink.read(spark, "i", SCHEMA).collect()) == ["b0", "b1"]
    assert [r.a for r in sink.read(spark, "j", SCHEMA).collect()] == ["other"]
    with pytest.raises(RuntimeError):
        sink.write_batch(docs(spark, ["x"]), 0, "j", if_exists="error")


def test_index_upserts_by_id(spark, scratch):
    sink = IndexSink(root=f"{scratch}/idx")
    sink.write_batch(docs(spark, ["v1", "w1"], ids=["1", "2"]), -1, "i", id_column="doc_id")
    sink.write_batch(docs(spark, ["v2"], ids=["1"]), 0, "i", id_column="doc_id")
    sink.write_batch(docs(spark, ["v2"], ids=["1"]), 0, "i", id_column="doc_id")
    got = {r.doc_id: r.a for r in sink.read(spark, "i", SCHEMA, id_column="doc_id").collect()}
    assert got == {"1": "v2", "2": "w1"}


def test_publish_counts_after_write(spark, scratch):
    df = spark.createDataFrame([("x",), ("y",), ("y",)], "value string")
    path = f"{scratch}/topic"
    assert publish(df, TopicSink(recorded_path=path), topic="t") == 3
    back = TopicSource(topic="t", recorded_path=path).read(spark)
    assert sorted(r.value.decode() for r in back.collect()) == ["x", "y", "y"]
    assert back.where("key IS NOT NULL").count() == 0


def test_publish_with_partition_count(spark, scratch):
    df = spark.createDataFrame([(str(i),) for i in range(20)], "value string")
    path = f"{scratch}/topic"
    assert publish(df, TopicSink(recorded_path=path), topic="t", partitions=4) == 20
    assert TopicSource(topic="t", recorded_path=path).read(spark).count() == 20


def test_dates_reach_the_connector_as_iso_text(spark):
    df = spark.sql("SELECT timestamp'2014-03-01 10:20:30Z' AS date_time, 'x' AS a UNION ALL SELECT null, 'y'")
    rows = {r.a: r.date_time for r in with_dates_as_text(df).collect()}
    assert rows["y"] is None and dt.datetime.fromisoformat(rows["x"]) == dt.datetime(2014, 3, 1, 10, 20, 30, tzinfo=dt.timezone.utc)
