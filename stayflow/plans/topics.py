"""Jobs over the message topic: monitoring, schema discovery, decoding,
quarantine of malformed payloads, duplicates and late messages, and the JSON
archive of a topic snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.messages import (
    decode_columns,
    decode_search_columns,
    is_json_object,
    object_keys,
    payload_text,
    string_schema,
)
from stayflow.operators.ordered import max_before
from stayflow.operators.parallelism import spread
from stayflow.schema import HOTEL_KEY, SEARCH_FIELDS, SEARCH_TOPIC
from stayflow.sinks.files import write_json_archive
from stayflow.sources.tables import read_searches, table_path
from stayflow.sources.topic import TopicSource
from stayflow.workspace import new_work_dir, work_root


def recorded_topic(tables_dir: str, topic: str | None = SEARCH_TOPIC, **options: str) -> TopicSource:
    """The recorded topic table ``topic_records`` under ``tables_dir``."""
    return TopicSource(topic=topic, recorded_path=table_path(tables_dir, "topic_records"), options=options)


# ---- monitoring -----------------------------------------------------------------

def topic_offset_ranges(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, first/last offset and first/last broker time."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def message_duplicates_report(records: DataFrame) -> DataFrame:
    """Payloads sent more than once to a topic, with copies and the first (partition, offset)."""
    first = F.min(F.struct("partition", "offset"))
    agg = records.where(F.col("value").isNotNull()).groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("_first")
    )
    return agg.where(F.col("copies") >= 2).select(
        "topic",
        payload_text(F.col("value")).alias("value"),
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


# ---- payload validity and schema --------------------------------------------------

def malformed_reason():
    """'null_value', 'not_json_object', or null for a payload that is one JSON object."""
    text = payload_text(F.col("value"))
    return F.when(F.col("value").isNull(), "null_value").when(~is_json_object(text), "not_json_object")


def malformed_messages(records: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object, with the reason and the payload."""
    tagged = records.withColumn("reason", malformed_reason())
    return tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")


def discovered_fields(records: DataFrame) -> DataFrame:
    """Top-level keys of the first well-formed message, by (partition, offset).

    One row per key: position (1-based), name and type 'string'. Fails with a
    clear error when no record holds one JSON object.
    """
    keys = object_keys(payload_text(F.col("value")))
    first = records.select(keys.alias("keys"), F.struct("partition", "offset").alias("pos")).where(
        F.col("keys").isNotNull()
    ).agg(F.min_by("keys", "pos").alias("keys"))
    checked = first.select(
        F.when(
            F.col("keys").isNull(),
            F.raise_error(F.lit("schema discovery: the topic holds no well-formed JSON object message")),
        ).otherwise(F.col("keys")).alias("keys")
    )
    return checked.select(F.posexplode("keys").alias("pos", "name")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "name", F.lit("string").alias("type")
    )


def discover_schema(records: DataFrame) -> T.StructType:
    """The all-string schema of the first well-formed message (only its key list reaches the driver)."""
    names = [r["name"] for r in discovered_fields(records).orderBy("position").collect()]
    return string_schema(names)


def decode_messages(records: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """One row per record, columns from ``schema``; malformed payloads give all-null rows."""
    return decode_columns(spread(records), payload_text(F.col("value")), schema, keep)


def typed_messages(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Records holding one JSON object, decoded to typed search rows with partition and offset.

    ``fields`` limits decoding to the named search columns.
    """
    return decode_search_columns(spread(records), payload_text(F.col("value")), keep=["partition", "offset"], fields=fields)


def hotel_search_counts_from_topic(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Rows per hotel in the topic's messages and in the search log, and whether both agree; null key parts are values."""
    sent = typed_messages(records, fields=HOTEL_KEY).select(*HOTEL_KEY, F.lit(True).alias("_sent"))
    both = sent.unionByName(searches.select(*HOTEL_KEY, F.lit(False).alias("_sent")))
    counts = both.groupBy(*HOTEL_KEY).agg(F.count_if("_sent").alias("count"), F.count_if(~F.col("_sent")).alias("log_count"))
    return counts.withColumn("agrees", F.col("count") == F.col("log_count"))


def late_messages_report(records: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Records whose event time trails the latest earlier event time of their partition by more than the lag."""
    typed = typed_messages(records, fields=["date_time"]).where(
        F.col("date_time").isNotNull()
    )
    # The running maximum reads its input twice (block summaries and rows); the
    # narrow decoded rows are stored once so payloads are parsed only once.
    work_root(records.sparkSession)
    typed = typed.checkpoint(eager=True)
    with_max = max_before(typed, ["partition"], "offset", "date_time", "max_earlier")
    lag = F.unix_seconds(F.col("max_earlier")) - F.unix_seconds(F.col("date_time"))
    return with_max.where(lag > max_lag_seconds).select(
        "partition", "offset", "date_time", "max_earlier", lag.alias("lag_seconds")
    )


# ---- runners --------------------------------------------------------------------------

def topic_offset_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, offset range and broker-time range of every topic partition."""
    return topic_offset_ranges(recorded_topic(tables_dir, topic=None).read(spark))


def message_duplicates_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once to a topic, with their copies and first position."""
    return message_duplicates_report(recorded_topic(tables_dir, topic=None).read(spark))


def malformed_message_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every record whose payload is not one JSON object, with its reason and payload, to a quarantine; return (topic, partition, offset, reason)."""
    path = new_work_dir(spark, "malformed-messages")
    malformed_messages(recorded_topic(tables_dir, topic=None).read(spark)).write.parquet(path)
    return spark.read.parquet(path).drop("value")


def topic_schema_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of the search topic's first well-formed message, each typed as string."""
    return discovered_fields(recorded_topic(tables_dir).read(spark))


def typed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the search topic into typed search rows, write them as a table and return it."""
    path = new_work_dir(spark, "typed-messages")
    typed = typed_messages(recorded_topic(tables_dir).read(spark))
    typed.write.parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


def hotel_search_counts_from_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity of every hotel in the search topic beside that in the search log."""
    return hotel_search_counts_from_topic(recorded_topic(tables_dir).read(spark), read_searches(spark, tables_dir))


def late_messages_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose event time trails earlier event times of their partition by more than an hour."""
    return late_messages_report(recorded_topic(tables_dir).read(spark))


def topic_to_json_batch(spark: SparkSession, source: TopicSource, schema: T.StructType, path: str) -> DataFrame:
    """Archive a topic snapshot as JSON lines at a new ``path`` (an existing path is an error).

    Null fields are left out of the written objects, so an all-null row is ``{}``.
    Returns the archive read back with ``schema``.
    """
    rows = decode_messages(source.read(spark), schema)
    write_json_archive(rows, path, mode="errorifexists")
    return spark.read.schema(schema).json(path)


def topic_to_json_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive a snapshot of the search topic as JSON lines under the 24-field string schema."""
    return topic_to_json_batch(
        spark, recorded_topic(tables_dir), string_schema(SEARCH_FIELDS), new_work_dir(spark, "json-archive")
    )


# ---- reference SQL -------------------------------------------------------------------

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_records GROUP BY ALL
"""

MESSAGE_DUPLICATES_REPORT_SQL = """
SELECT topic, decode(value) AS value, count(*) AS copies,
       min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM topic_records WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""
