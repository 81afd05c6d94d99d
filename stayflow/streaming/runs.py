"""Runners that drive each topic stream over a recorded topic table until it has
consumed every record (``availableNow`` trigger), then read back its output.

Outputs and checkpoints go to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.messages import payload_text, string_schema
from stayflow.plans.publishing import export_messages
from stayflow.plans.topics import recorded_topic
from stayflow.schema import BACKFILL_TOPIC, SEARCH_FIELDS, SEARCH_INDEX, SEARCH_TOPIC
from stayflow.sinks.index import IndexSink
from stayflow.sinks.topic import TopicSink, publish
from stayflow.sources.exports import read_exports
from stayflow.sources.tables import read_table
from stayflow.sources.topic import TopicSource, record_id
from stayflow.streaming import run_to_end
from stayflow.streaming import aggregates as AG
from stayflow.streaming import archive as AR
from stayflow.streaming.indexing import (
    document_schema,
    read_dated_index,
    start_dated_index,
    start_topic_to_index,
    start_topics_to_indexes,
    to_documents,
)
from stayflow.streaming.outcomes import read_search_outcomes, start_search_outcomes
from stayflow.streaming.sessions import read_sessions, start_user_sessions
from stayflow.workspace import new_work_dir

AVAILABLE_NOW = {"availableNow": True}


def topic_stream(spark: SparkSession, tables_dir: str):
    """The recorded search topic as a stream source, each micro-batch spread over all cores."""
    return recorded_topic(tables_dir, minPartitions=str(spark.sparkContext.defaultParallelism))


def search_message_schema() -> T.StructType:
    """The supplied archive schema: the 24 search fields, all strings."""
    return string_schema(SEARCH_FIELDS)


def topic_to_json_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the search topic into a checkpointed JSON archive until caught up; return the archive."""
    base = new_work_dir(spark, "json-stream")
    schema = search_message_schema()
    query = AR.start_json_archive(spark, topic_stream(spark, tables_dir), schema, f"{base}/archive",
                                  f"{base}/checkpoint", AVAILABLE_NOW)
    run_to_end(query)
    return AR.read_json_archive(spark, f"{base}/archive", schema)


def topic_to_index_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover the schema, stream the search topic into the index until caught up; return the index's documents."""
    base = new_work_dir(spark, "index-stream")
    sink = IndexSink(root=f"{base}/indexes")
    source = topic_stream(spark, tables_dir)
    from stayflow.plans.topics import discover_schema
    schema = discover_schema(source.read(spark))
    query = start_topic_to_index(spark, source, sink, SEARCH_INDEX, f"{base}/checkpoint", schema=schema,
                                 trigger=AVAILABLE_NOW)
    run_to_end(query)
    return sink.read(spark, SEARCH_INDEX, document_schema(schema))


def stream_hotel_running_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running message counts per hotel from the topic stream, once caught up."""
    base = new_work_dir(spark, "hotel-counts-stream")
    run_to_end(AG.start_hotel_running_counts(spark, topic_stream(spark, tables_dir), f"{base}/counts",
                                             f"{base}/checkpoint", AVAILABLE_NOW))
    return AG.read_hotel_counts(spark, f"{base}/counts")


def stream_hourly_search_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and bookings per event-time hour from the topic stream, once caught up."""
    base = new_work_dir(spark, "hourly-stream")
    run_to_end(AG.start_hourly_search_counts(spark, topic_stream(spark, tables_dir), f"{base}/hours",
                                             f"{base}/checkpoint", AVAILABLE_NOW))
    return AG.read_hourly_counts(spark, f"{base}/hours")


def stream_domestic_country_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running domestic searches per user country from the topic stream, once caught up."""
    base = new_work_dir(spark, "domestic-stream")
    run_to_end(AG.start_domestic_country_counts(spark, topic_stream(spark, tables_dir), f"{base}/counts",
                                                f"{base}/checkpoint", AVAILABLE_NOW))
    return AG.read_domestic_counts(spark, f"{base}/counts")


def stream_top_hotels_for_couples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The couples ranking refreshed after every micro-batch; the last ranking once caught up."""
    base = new_work_dir(spark, "couples-stream")
    run_to_end(AG.start_top_hotels_for_couples(spark, topic_stream(spark, tables_dir), f"{base}/counts",
                                               f"{base}/ranking", f"{base}/checkpoint", trigger=AVAILABLE_NOW))
    return AG.read_latest_ranking(spark, f"{base}/ranking")


def stream_approx_distinct_users_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and estimated distinct users per event-time day from the topic stream."""
    base = new_work_dir(spark, "daily-users-stream")
    run_to_end(AG.start_approx_distinct_users_per_day(spark, topic_stream(spark, tables_dir), f"{base}/days",
                                                      f"{base}/checkpoint", AVAILABLE_NOW))
    return AG.read_daily_users(spark, f"{base}/days")


def stream_dedup_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload of the topic stream archived once."""
    base = new_work_dir(spark, "dedup-stream")
    run_to_end(AR.start_distinct_payloads(spark, topic_stream(spark, tables_dir), f"{base}/payloads",
                                          f"{base}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema("value string").parquet(f"{base}/payloads")


def stream_validated_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed archive of decodable records beside a quarantine of the others; return the archive."""
    base = new_work_dir(spark, "validated-stream")
    run_to_end(AR.start_validated_archive(spark, topic_stream(spark, tables_dir), f"{base}/archive",
                                          f"{base}/quarantine", f"{base}/checkpoint", AVAILABLE_NOW))
    return AR.read_typed_archive(spark, f"{base}/archive")


def stream_user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions split by thirty-minute gaps, maintained over the topic stream."""
    base = new_work_dir(spark, "sessions-stream")
    run_to_end(start_user_sessions(spark, topic_stream(spark, tables_dir), f"{base}/sessions",
                                   f"{base}/checkpoint", trigger=AVAILABLE_NOW))
    return read_sessions(spark, f"{base}/sessions")


def stream_late_messages_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late messages flagged from the topic stream with one running maximum per partition."""
    from stayflow.streaming.lateness import read_late_messages, start_late_messages

    base = new_work_dir(spark, "late-stream")
    run_to_end(start_late_messages(spark, topic_stream(spark, tables_dir), f"{base}/late", f"{base}/checkpoint",
                                   trigger=AVAILABLE_NOW))
    return read_late_messages(spark, f"{base}/late")


def index_strict_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the search topic, refusing documents with a malformed date; every record as indexed or rejected."""
    base = new_work_dir(spark, "strict-dates")
    sink = IndexSink(root=f"{base}/indexes")
    run_to_end(start_dated_index(spark, topic_stream(spark, tables_dir), sink, SEARCH_INDEX, f"{base}/quarantine",
                                 f"{base}/checkpoint", search_message_schema(), trigger=AVAILABLE_NOW))
    return read_dated_index(spark, sink, SEARCH_INDEX, f"{base}/quarantine")


def stream_latest_search_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's latest search in the topic stream, once caught up."""
    base = new_work_dir(spark, "latest-search-stream")
    run_to_end(AG.start_latest_search_per_user(spark, topic_stream(spark, tables_dir), f"{base}/latest",
                                               f"{base}/checkpoint", AVAILABLE_NOW))
    return AG.read_latest_searches(spark, f"{base}/latest")


def stream_search_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search in the topic stream, with the booking of the same hotel within a week, once caught up."""
    base = new_work_dir(spark, "outcomes-stream")
    run_to_end(start_search_outcomes(spark, topic_stream(spark, tables_dir), f"{base}/outcomes", f"{base}/checkpoint",
                                     trigger=AVAILABLE_NOW))
    return read_search_outcomes(spark, f"{base}/outcomes")


def exports_to_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all exports to their topics, then archive and index every topic; the documents of all indexes."""
    base = new_work_dir(spark, "exports-to-index")
    files, lines = read_exports(spark, tables_dir)
    publish(export_messages(files, lines), TopicSink(recorded_path=f"{base}/topics"))
    tasks = str(spark.sparkContext.defaultParallelism)
    source = TopicSource(topic=None, recorded_path=f"{base}/topics", options={"minPartitions": tasks})
    sink, schema = IndexSink(root=f"{base}/indexes"), search_message_schema()
    archive = AR.start_json_archive(spark, source, schema, f"{base}/archive", f"{base}/archived", AVAILABLE_NOW, by_topic=True)
    run_to_end(start_topics_to_indexes(spark, source, sink, f"{base}/indexed", schema, trigger=AVAILABLE_NOW))
    run_to_end(archive)
    indexes = [r["topic"] for r in files.select("topic").distinct().collect()]
    documents = [sink.read(spark, i, document_schema(schema)).select(F.lit(i).alias("index_name"), "*") for i in sorted(indexes)]
    return reduce(DataFrame.unionByName, documents)


def shared_index_writers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics' streams and a load of stored documents write to one index at the same time; return its documents.

    A document's id names its writer too, so the same record or document id under two writers stays two documents.
    """
    base, index, schema = new_work_dir(spark, "shared-index"), "searches", search_message_schema()
    sink = IndexSink(root=f"{base}/indexes")

    def add(documents: DataFrame, batch: int) -> None:
        named = documents.withColumn("doc_id", F.concat_ws(" ", "writer", "source_id"))
        sink.write_batch(named, batch, index, id_column="doc_id")

    streams = []
    for topic in (SEARCH_TOPIC, BACKFILL_TOPIC):
        records = recorded_topic(tables_dir, topic, minPartitions=str(spark.sparkContext.defaultParallelism)).read_stream(spark)
        named = records.select(F.col("topic").alias("writer"), record_id(records).alias("source_id"), "value")
        documents = to_documents(named, payload_text(F.col("value")), schema, ["writer", "source_id"])
        writer = documents.writeStream.foreachBatch(add).option("checkpointLocation", f"{base}/{topic}")
        streams.append(writer.trigger(**AVAILABLE_NOW).start())
    stored = read_table(spark, tables_dir, "index_documents").select(F.lit("bulk").alias("writer"), F.col("doc_id").alias("source_id"), "source")
    add(to_documents(stored, F.col("source"), schema, ["writer", "source_id"]), -1)
    for stream in streams:
        run_to_end(stream)
    keys = [T.StructField(name, T.StringType()) for name in ("writer", "source_id")]
    return sink.read(spark, index, T.StructType([*keys, *document_schema(schema).fields]))
