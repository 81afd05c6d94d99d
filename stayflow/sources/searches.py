"""Typed scans of delimited search files under the fixed 24-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.messages import string_schema
from stayflow.functions.values import typed_search_columns
from stayflow.schema import SEARCH_FIELDS, SEARCH_SCHEMA


def read_search_csv(spark: SparkSession, path: str, sep: str = ",", **options: str) -> DataFrame:
    """Read delimited search files with a header, mapping fields by position.

    Header names are ignored; a bad or overflowing value becomes null, short rows
    are null-padded, extra fields are dropped and blank lines are skipped (the
    reader's permissive mode). Extra reader options pass through.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("mode", "PERMISSIVE")
    reader = reader.option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.schema(SEARCH_SCHEMA).csv(path)


def read_search_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of search exports by the same strict rules as export lines and messages.

    Fields are taken by position and may hold quoted separators and line breaks; a value that isn't wholly valid for
    its column is null. A file is read by one task, since only its beginning tells which quotes are open.
    """
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    text = reader.schema(string_schema(SEARCH_FIELDS)).csv(path)
    return text.select(*typed_search_columns(lambda name, _: F.col(name)))


def read_delimited_strings(spark: SparkSession, path: str, sep: str = ",", **options: str) -> DataFrame:
    """Read a delimited file whose first line names the fields; every value stays text.

    Quote-aware (a quoted field may hold the separator); empty cells become ``""``.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("escape", '"')
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.option("inferSchema", "false").csv(path)
    return df.fillna("")
