"""The building blocks of the rankings and message jobs, each run on its own over
the tables: row filters, projections, group counts and maxima, payload text,
record encoding and decoding, lenient date mapping, topic snapshots, a Parquet
round trip and the published-message count. Useful to inspect one step of a
larger job on real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.delimited import literal_fields, paired_record
from stayflow.functions.messages import payload_text
from stayflow.operators.ranking import global_max
from stayflow.plans.popularity import domestic_country_counts, is_domestic
from stayflow.plans.publishing import search_messages
from stayflow.plans.topics import decode_messages, discover_schema, recorded_topic
from stayflow.schema import HOTEL_KEY, SEARCH_SCHEMA
from stayflow.sinks.files import write_parquet
from stayflow.sinks.topic import TopicSink, publish
from stayflow.sources.exports import lines_with_files, read_exports
from stayflow.sources.tables import read_searches
from stayflow.streaming.indexing import to_documents
from stayflow.workspace import new_work_dir


def hotel_key_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection: the hotel key parts of every row, in key order."""
    return read_searches(spark, tables_dir).select(*HOTEL_KEY)


def couples_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter on a literal: rows for exactly two adults."""
    return read_searches(spark, tables_dir).where(F.col("srch_adults_cnt") == 2)


def domestic_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter on two columns: rows whose user country equals the hotel country (nulls never match)."""
    searches = read_searches(spark, tables_dir)
    return searches.where(is_domestic(searches))


def families_not_booked_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conjunction: rows with children that are not bookings (a null in either drops the row)."""
    return read_searches(spark, tables_dir).where((F.col("srch_children_cnt") > 0) & (F.col("is_booking") == 0))


def largest_domestic_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global maximum of the domestic counts per country: one row, null when none."""
    return global_max(domestic_country_counts(read_searches(spark, tables_dir)))


def topic_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search topic from its earliest to its latest offset, with the record columns."""
    return recorded_topic(tables_dir).read(spark)


def message_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads read as UTF-8 text; only the value is kept."""
    return recorded_topic(tables_dir).read(spark).select(payload_text(F.col("value")).alias("value"))


def decoded_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages decoded with the schema discovered from the topic, fields flattened to columns."""
    source = recorded_topic(tables_dir)
    return decode_messages(source.read(spark), discover_schema(source.read(spark)))


def lenient_message_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages as documents: date_time mapped to a timestamp, malformed text to null, rows kept."""
    source = recorded_topic(tables_dir)
    records = source.read(spark)
    return to_documents(records, payload_text(F.col("value")), discover_schema(records))


def search_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search rows encoded as JSON objects of strings, keys in schema order."""
    return search_messages(read_searches(spark, tables_dir))


def export_line_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines split literally and paired with their file's header names, as maps."""
    rows = lines_with_files(*read_exports(spark, tables_dir)).where(F.col("line_no") > 1).select(
        "file_id", "line_no",
        literal_fields(F.col("header"), F.col("sep")).alias("_names"),
        literal_fields(F.col("line"), F.col("sep")).alias("_values"),
    )
    return rows.select("file_id", "line_no", paired_record(F.col("_names"), F.col("_values"), pad=False).alias("record"))


def parquet_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search log written as a Parquet dataset and read back."""
    path = new_work_dir(spark, "searches-parquet")
    write_parquet(read_searches(spark, tables_dir), path)
    return spark.read.schema(SEARCH_SCHEMA).parquet(path)


def published_message_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the search log and report how many messages the write sent."""
    sent = publish(search_messages(read_searches(spark, tables_dir)),
                   TopicSink(recorded_path=new_work_dir(spark, "count-published")), topic="hotel-searches")
    return spark.createDataFrame([(sent,)], "messages bigint")


HOTEL_KEY_COLUMNS_SQL = "SELECT hotel_continent, hotel_country, hotel_market FROM hotel_searches"
COUPLES_ROWS_SQL = "SELECT * FROM hotel_searches WHERE srch_adults_cnt = 2"
DOMESTIC_ROWS_SQL = "SELECT * FROM hotel_searches WHERE user_location_country = hotel_country"
FAMILIES_NOT_BOOKED_ROWS_SQL = "SELECT * FROM hotel_searches WHERE srch_children_cnt > 0 AND is_booking = 0"
LARGEST_DOMESTIC_COUNT_SQL = """
SELECT max(count) AS max_count FROM (SELECT count(*) AS count FROM hotel_searches
WHERE user_location_country = hotel_country GROUP BY user_location_country)
"""
TOPIC_SNAPSHOT_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_records
WHERE topic = 'hotel-searches'
"""
PUBLISHED_MESSAGE_COUNT_SQL = "SELECT count(*) AS messages FROM hotel_searches"
SEARCH_LOG_SQL = "SELECT * FROM hotel_searches"
