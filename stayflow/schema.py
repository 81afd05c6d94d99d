"""The search-log schema and the keys the jobs group by."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 fields of a search row, in file order, with their Spark types.
SEARCH_COLUMNS: list[tuple[str, T.DataType]] = [
    ("date_time", T.TimestampType()),
    ("site_name", T.IntegerType()),
    ("posa_continent", T.ByteType()),
    ("user_location_country", T.IntegerType()),
    ("user_location_region", T.IntegerType()),
    ("user_location_city", T.IntegerType()),
    ("orig_destination_distance", T.DoubleType()),
    ("user_id", T.IntegerType()),
    ("is_mobile", T.ByteType()),
    ("is_package", T.ByteType()),
    ("channel", T.IntegerType()),
    ("srch_ci", T.DateType()),
    ("srch_co", T.DateType()),
    ("srch_adults_cnt", T.ByteType()),
    ("srch_children_cnt", T.ByteType()),
    ("srch_rm_cnt", T.IntegerType()),
    ("srch_destination_id", T.IntegerType()),
    ("srch_destination_type_id", T.IntegerType()),
    ("is_booking", T.ByteType()),
    ("cnt", T.IntegerType()),
    ("hotel_continent", T.ByteType()),
    ("hotel_country", T.IntegerType()),
    ("hotel_market", T.IntegerType()),
    ("hotel_cluster", T.IntegerType()),
]

SEARCH_FIELDS: list[str] = [name for name, _ in SEARCH_COLUMNS]

SEARCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SEARCH_COLUMNS])

# A hotel is identified by these three parts; hotel_cluster is not part of it.
HOTEL_KEY: list[str] = ["hotel_continent", "hotel_country", "hotel_market"]

# Columns of a record as a topic reader (Spark's Kafka source) returns it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

SEARCH_TOPIC = "hotel-searches"
BACKFILL_TOPIC = "hotel-searches-backfill"
SEARCH_INDEX = "hotel-searches"
