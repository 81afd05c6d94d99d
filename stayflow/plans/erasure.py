"""Erasing what is stored about users who haven't been seen for long."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.messages import decode_columns, string_schema
from stayflow.functions.values import typed_value
from stayflow.operators.joins import small_side
from stayflow.operators.parallelism import spread
from stayflow.plans.topics import recorded_topic, typed_messages
from stayflow.schema import SEARCH_SCHEMA
from stayflow.sources.tables import read_searches, read_table
from stayflow.workspace import new_work_dir

#: Columns that tell whose trace a row is, and of when.
OWNER, SEEN = "_owner", "_seen"


def traced_documents(documents: DataFrame) -> DataFrame:
    """Index documents with the owner and time that their ``source`` names; both null where it names none."""
    names = string_schema(["user_id", "date_time"])
    whole = spread(documents).select(F.struct(*documents.columns).alias("_document"))
    found = decode_columns(whole, F.col("_document.source"), names, keep=["_document"])
    typed = [typed_value(F.col(n), SEARCH_SCHEMA[n].dataType).alias(c) for n, c in (("user_id", OWNER), ("date_time", SEEN))]
    return found.select("_document.*", *typed)


def erase_inactive_users(stores: dict[str, DataFrame], path: str, days: int = 365) -> DataFrame:
    """Write every store without the rows of users last seen over ``days`` before the latest trace of anyone.

    Rows of a store have their user in ``_owner`` and their time in ``_seen``; these columns aren't written. A user is
    judged by all stores together. Rows without a user, and users without any date, stay. ``path`` is a new folder, with
    one table for each store and the returned report: ``user_id``, ``last_seen`` and the rows erased from each store.
    """
    spark = next(iter(stores.values())).sparkSession
    traces = reduce(DataFrame.unionByName, (rows.select(OWNER, SEEN, F.lit(name).alias("store")) for name, rows in stores.items()))
    counts = [F.count_if(F.col("store") == name).alias(name) for name in stores]
    users = traces.where(F.col(OWNER).isNotNull()).groupBy(F.col(OWNER).alias("user_id")).agg(F.max(SEEN).alias("last_seen"), *counts)
    users.write.parquet(f"{path}/users")
    users = spark.read.parquet(f"{path}/users")
    latest = users.agg(F.max("last_seen").alias("latest"))
    age = F.unix_micros("latest") - F.unix_micros("last_seen")
    users.join(F.broadcast(latest), age > days * 86_400_000_000).drop("latest").write.parquet(f"{path}/erased")
    erased = spark.read.parquet(f"{path}/erased")
    inactive = small_side(erased.select(F.col("user_id").alias(OWNER)))
    for name, rows in stores.items():
        rows.join(inactive, OWNER, "left_anti").drop(OWNER, SEEN).write.parquet(f"{path}/{name}")
    return erased


def inactive_user_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase users inactive for over a year from search log, topic archive and search index; report who was erased."""
    own = {OWNER: F.col("user_id"), SEEN: F.col("date_time")}
    stores = {
        "log_rows": read_searches(spark, tables_dir).withColumns(own),
        "archive_rows": typed_messages(recorded_topic(tables_dir).read(spark)).withColumns(own),
        "documents": traced_documents(read_table(spark, tables_dir, "index_documents")),
    }
    return erase_inactive_users(stores, new_work_dir(spark, "erasure"))
