"""Checks and clean-ups of the search log before use: exact de-duplication,
a column profile, and a quarantine of rows without a usable stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.schema import SEARCH_FIELDS, SEARCH_SCHEMA
from stayflow.sources.tables import read_searches
from stayflow.workspace import new_work_dir


def dedupe_searches(searches: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal. Copies collapse map-side first."""
    return searches.dropDuplicates()


def search_column_profile(searches: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values, one row per column.

    Rows are unpivoted into narrow (column, value-as-text) pairs; the partial
    aggregate de-duplicates them inside each task, so the shuffle carries at most
    one row per distinct value per column per task.
    """
    names = SEARCH_FIELDS
    # Adding zero turns a negative zero into the positive one that it equals.
    doubles = {f.name for f in SEARCH_SCHEMA.fields if f.dataType.typeName() == "double"}
    entries = ", ".join(f"{i}, CAST(`{c}`{' + 0D' if c in doubles else ''} AS STRING)" for i, c in enumerate(names))
    pairs = searches.selectExpr(f"stack({len(names)}, {entries}) AS (_col, _value)")
    per_value = pairs.groupBy("_col", "_value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("_col").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count("_value").alias("distinct_values"),
    )
    columns = searches.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, names))).alias("_col", "column_name"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return columns.join(F.broadcast(per_column), "_col", "left").select("column_name", *counts)


def stay_date_reason():
    """Why a row has no usable stay, or null when it has one."""
    ci, co = F.col("srch_ci"), F.col("srch_co")
    return F.when(ci.isNull() | co.isNull(), "missing_date").when(co <= ci, "checkout_not_after_checkin")


def split_by_stay_dates(searches: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and quarantined rows (with their reason) in one pass.

    Output folders: ``path/status=clean`` holds the 24 columns of usable rows;
    ``path/status=quarantine`` holds the others with ``reason``. Returns both,
    read back from storage.
    """
    spark = searches.sparkSession
    tagged = searches.withColumn("reason", stay_date_reason()).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    tagged.write.mode("errorifexists").partitionBy("status").parquet(path)
    added = [T.StructField(name, T.StringType(), True) for name in ("reason", "status")]
    stored = spark.read.schema(T.StructType([*SEARCH_SCHEMA.fields, *added])).parquet(path)
    clean = stored.where("status = 'clean'").select(*SEARCH_FIELDS)
    return clean, stored.where("status = 'quarantine'").drop("status")


def dedupe_searches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each distinct search row once as a table and return it."""
    path = new_work_dir(spark, "distinct-searches")
    dedupe_searches(read_searches(spark, tables_dir)).write.parquet(path)
    return spark.read.schema(SEARCH_SCHEMA).parquet(path)


def search_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the search log."""
    return search_column_profile(read_searches(spark, tables_dir))


def invalid_stay_dates_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the search log by stay dates in one write; return the quarantined rows with their reason."""
    path = new_work_dir(spark, "stay-dates")
    _, quarantined = split_by_stay_dates(read_searches(spark, tables_dir), path)
    return quarantined


DEDUPE_SEARCHES_SQL = "SELECT DISTINCT * FROM hotel_searches"

SEARCH_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM hotel_searches"
    for c in SEARCH_FIELDS
)

INVALID_STAY_DATES_QUARANTINE_SQL = """
SELECT *, CASE WHEN srch_ci IS NULL OR srch_co IS NULL THEN 'missing_date'
               ELSE 'checkout_not_after_checkin' END AS reason
FROM hotel_searches WHERE srch_ci IS NULL OR srch_co IS NULL OR srch_co <= srch_ci
"""
