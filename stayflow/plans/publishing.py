"""Publishing search records to the message topic as JSON objects of strings.

Three publishers: delimited exports parsed with quote handling, the same
exports split literally on the separator (byte-for-byte the line-splitting
publisher's messages), and the typed search log. Each is a single map-only
stage: scan, build the JSON text, write; no shuffle beyond the small join of
lines to their file's header.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.delimited import literal_fields, paired_record, quoted_fields
from stayflow.functions.values import search_value_text
from stayflow.operators.parallelism import spread
from stayflow.schema import SEARCH_COLUMNS, SEARCH_TOPIC
from stayflow.sinks.topic import TopicSink, publish
from stayflow.sources.exports import data_lines, lines_with_files, read_exports
from stayflow.sources.tables import read_searches
from stayflow.workspace import new_work_dir

log = logging.getLogger(__name__)


def export_messages(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One message per non-empty data line: header names to the line's unquoted fields.

    A missing field is ``""``; fields beyond the header are dropped; a line
    repeating the header is sent like any other. Columns: topic, value.
    """
    rows = data_lines(files, lines).select(
        "topic",
        quoted_fields(F.col("header"), F.col("sep")).alias("_names"),
        quoted_fields(F.col("text"), F.col("sep")).alias("_values"),
    )
    record = paired_record(F.col("_names"), F.col("_values"), pad=True)
    return rows.select("topic", F.to_json(record).alias("value"))


def literal_export_messages(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One message per line after the header, split literally on the separator.

    Trailing white space is removed first; quotes stay in the values; a short
    line omits the missing names, extra pieces are dropped, and a blank line
    maps the first name to ``""``. Columns: topic, value.
    """
    rows = lines_with_files(files, lines).where(F.col("line_no") > 1).select(
        "topic",
        literal_fields(F.col("header"), F.col("sep")).alias("_names"),
        literal_fields(F.col("line"), F.col("sep")).alias("_values"),
    )
    record = paired_record(F.col("_names"), F.col("_values"), pad=False)
    return rows.select("topic", F.to_json(record).alias("value"))


def search_messages(searches: DataFrame) -> DataFrame:
    """One message per search row: all 24 fields as strings in schema order, null as ``""``."""
    fields = [search_value_text(name, dtype).alias(name) for name, dtype in SEARCH_COLUMNS]
    return spread(searches).select(F.to_json(F.struct(*fields)).alias("value"))


def _published(spark: SparkSession, label: str, messages: DataFrame, topic=None) -> DataFrame:
    path = new_work_dir(spark, label)
    sent = publish(messages, TopicSink(recorded_path=path), topic=topic)
    log.info("published %d messages to %s", sent, path)
    return spark.read.parquet(path).select("topic", F.col("value").cast("string").alias("value"))


def csv_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every data line of the exports, parsed with quoting, as a JSON message to its file's topic."""
    return _published(spark, "published-exports", export_messages(*read_exports(spark, tables_dir)))


def csv_to_topic_literal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every line after the header, split literally on the separator, as a JSON message to its file's topic."""
    return _published(spark, "published-lines", literal_export_messages(*read_exports(spark, tables_dir)))


def searches_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed search log as JSON messages of strings to the search topic."""
    published = _published(spark, "published-searches", search_messages(read_searches(spark, tables_dir)),
                           topic=SEARCH_TOPIC)
    return published.select("value")
