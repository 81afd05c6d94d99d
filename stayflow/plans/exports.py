"""Loading delimited search exports: a positional, permissive typed scan; a
validating load that quarantines bad lines; and loading into the
month-partitioned search table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.delimited import quoted_fields
from stayflow.functions.time import utc_month
from stayflow.functions.values import invalid_value, typed_search_columns
from stayflow.schema import SEARCH_COLUMNS, SEARCH_FIELDS, SEARCH_SCHEMA
from stayflow.sources.exports import data_lines, read_exports
from stayflow.sources.tables import read_searches
from stayflow.workspace import new_work_dir

MONTH_TABLE_SCHEMA = T.StructType([*SEARCH_SCHEMA.fields, T.StructField("month", T.DateType(), True)])


def _fields(df: DataFrame) -> DataFrame:
    return df.withColumn("_fields", quoted_fields(F.col("text"), F.col("sep")))


def _typed(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, *typed_search_columns(lambda name, i: F.try_element_at(F.col("_fields"), F.lit(i + 1))))


def search_export_typed_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every non-empty data line as a typed search row; field i fills column i.

    Header names are ignored, missing fields are null, extra fields are dropped,
    and a field that is not wholly valid for its column is null; no row is dropped.
    """
    return _typed(_fields(data_lines(files, lines)), [])


def rejection_reason():
    """'field_count', 'bad_value', or null for a clean line (needs ``_fields`` and ``header``)."""
    header_width = F.size(quoted_fields(F.col("header"), F.col("sep")))
    bad = F.lit(False)
    for i, (_, dtype) in enumerate(SEARCH_COLUMNS):
        bad = bad | invalid_value(F.try_element_at(F.col("_fields"), F.lit(i + 1)), dtype)
    return F.when(F.size("_fields") != header_width, "field_count").when(bad, "bad_value")


def validate_exports(files: DataFrame, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split data lines into a typed clean table and a quarantine, in one pass.

    ``path/status=clean`` holds typed search rows; ``path/status=rejected`` holds
    (file_id, line_no, reason). Returns both, read back from storage.
    """
    spark = files.sparkSession
    checked = _fields(data_lines(files, lines)).withColumn("reason", rejection_reason())
    typed = _typed(checked, ["file_id", "line_no", "reason"])
    out = typed.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("rejected"))
    out.write.mode("errorifexists").partitionBy("status").parquet(path)
    stored = spark.read.schema(out.schema).parquet(path)
    clean = stored.where(F.col("status") == "clean").select(*SEARCH_FIELDS)
    rejected = stored.where(F.col("status") == "rejected").select("file_id", "line_no", "reason")
    return clean, rejected


def replace_months(batch: DataFrame, table_path: str) -> None:
    """Load ``batch`` into the month-partitioned table, replacing exactly the months it covers.

    A null date_time falls in the null month. Months absent from the batch keep
    their rows; loading the same batch again leaves the same table.
    """
    with_month = batch.select(*SEARCH_FIELDS).withColumn("month", utc_month(F.col("date_time")))
    with_month = with_month.hint("rebalance", "month")  # few files a month, and large months over several tasks
    (
        with_month.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table_path)
    )


def read_month_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(MONTH_TABLE_SCHEMA).parquet(table_path)


def search_export_typed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed search rows from every non-empty data line of the delimited exports."""
    return search_export_typed_scan(*read_exports(spark, tables_dir))


def search_export_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the exports in one write (clean typed rows, rejected lines); return the rejected lines with reasons."""
    _, rejected = validate_exports(*read_exports(spark, tables_dir), new_work_dir(spark, "export-validation"))
    return rejected


def load_searches_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the search log, then the exports as a second batch, into a month-partitioned table."""
    table = new_work_dir(spark, "searches-by-month")
    replace_months(read_searches(spark, tables_dir), table)
    replace_months(search_export_typed_scan(*read_exports(spark, tables_dir)), table)
    return read_month_table(spark, table)
