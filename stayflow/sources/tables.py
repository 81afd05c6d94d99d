"""Reading named Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.schema import SEARCH_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search log under the fixed 24-column schema."""
    return spark.read.schema(SEARCH_SCHEMA).parquet(table_path(tables_dir, "hotel_searches"))
