"""Streams over a topic split into several files, one file per micro-batch:
results must not depend on micro-batch boundaries."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from stayflow.plans import topics as TP
from stayflow.plans import traffic as TR
from stayflow.schema import TOPIC_RECORD_SCHEMA
from stayflow.sources.topic import TopicSource
from stayflow.streaming import run_to_end
from stayflow.streaming.sessions import read_sessions, start_user_sessions
from tests.oracle import norm

ONCE_EACH = {"availableNow": True}


def bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def split_topic(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{sf001}/topic_records.parquet")
    bounds = [0, 60, 150, 260, 330, 420, 10**9]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        records.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def source(folder):
    return TopicSource(topic="hotel-searches", recorded_path=f"{folder}/part*", options={"maxFilesPerTrigger": "1"})


@pytest.fixture(scope="module")
def typed(spark, sf001):
    return TP.typed_messages(TP.recorded_topic(sf001).read(spark)).drop("partition", "offset")


def test_sessions_across_batches(spark, split_topic, typed, tmp_path):
    run_to_end(start_user_sessions(spark, source(split_topic), str(tmp_path / "s"), str(tmp_path / "sc"),
                                   trigger=ONCE_EACH))
    assert bag(read_sessions(spark, str(tmp_path / "s"))) == bag(TR.user_search_sessions(typed))


def test_late_messages_across_batches(spark, split_topic, sf001, tmp_path):
    from stayflow.streaming.lateness import read_late_messages, start_late_messages
    run_to_end(start_late_messages(spark, source(split_topic), str(tmp_path / "l"), str(tmp_path / "lc"),
                                   trigger=ONCE_EACH))
    want = TP.late_messages_report(TP.recorded_topic(sf001).read(spark))
    assert bag(read_late_messages(spark, str(tmp_path / "l"))) == bag(want)
