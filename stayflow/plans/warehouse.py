"""One table of all searches, from every place where searches arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.time import utc_month
from stayflow.schema import SEARCH_FIELDS, SEARCH_SCHEMA
from stayflow.sinks.epochs import EPOCH, read_epochs, write_epoch

WAREHOUSE_SCHEMA = T.StructType([*SEARCH_SCHEMA.fields, T.StructField("source", T.StringType()), T.StructField("month", T.DateType())])


def merged_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct search once, with the first of ``sources`` that holds it, and its UTC month.

    Rows are the same if all 24 columns are, nulls included. Rows of nothing but nulls are left out.
    """
    names = F.array(*map(F.lit, sources))
    ranked = [rows.select(*SEARCH_FIELDS, F.lit(n).alias("_source")) for n, rows in enumerate(sources.values())]
    known = reduce(DataFrame.unionByName, ranked).where(" OR ".join(f"{f} IS NOT NULL" for f in SEARCH_FIELDS))
    first = known.groupBy(*SEARCH_FIELDS).agg(F.min("_source").alias("_source"))
    return first.select(*SEARCH_FIELDS, names[F.col("_source")].alias("source"), utc_month(F.col("date_time")).alias("month"))


def build_warehouse(sources: dict[str, DataFrame], path: str) -> None:
    """Write the searches of all sources to the table at ``path``, by month.

    A rebuild takes the place of the earlier table at once: readers see the old one or the new one, never a mixture.
    """
    # Large months are split over several tasks, small ones share a task, and each writes few files.
    rows = merged_sources(sources).hint("rebalance", "month")
    write_epoch(rows, -1, path, replace=True, partition_by=["month"])


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """The searches of the newest build."""
    return read_epochs(spark, path, WAREHOUSE_SCHEMA).drop(EPOCH)
