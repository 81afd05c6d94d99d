"""Delimited search exports held as lines: ``export_files`` (file id, path,
separator, topic) and ``export_lines`` (file id, 1-based line number, text).

Every line is joined with its file's separator, topic and header line, so all
files are parsed in one distributed pass whatever their separators. The files
and headers sides hold one row per file: they are materialised first and
broadcast when their row count proves small, so the lines are joined where
they lie; beyond that bound the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.delimited import strip_line_ending
from stayflow.operators.joins import small_side
from stayflow.operators.parallelism import spread
from stayflow.sources.tables import read_table


def lines_with_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line with ``sep``, ``topic`` and ``header`` of its file; ``text`` is the line
    without a carriage return ending it."""
    headers = lines.where(F.col("line_no") == 1).select("file_id", strip_line_ending(F.col("line")).alias("header"))
    meta = files.select("file_id", "sep", "topic", "path").join(headers, "file_id", "left")
    meta = small_side(meta)
    return (
        spread(lines).join(meta, "file_id", "inner")
        .withColumn("text", strip_line_ending(F.col("line")))
    )


def data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return lines_with_files(files, lines).where((F.col("line_no") > 1) & (F.col("text") != ""))


def read_exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "export_lines")
