"""Whether searches in the topic stream end in a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stayflow.plans.topics import typed_messages
from stayflow.schema import HOTEL_KEY, SEARCH_SCHEMA
from stayflow.sinks.epochs import read_epochs, write_epoch
from stayflow.sources.topic import TopicSource
from stayflow.streaming import with_trigger

SAME = ["user_id", *HOTEL_KEY]
OUTCOME_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *(SEARCH_SCHEMA[c] for c in SAME),
    T.StructField("searched_at", T.TimestampType()), T.StructField("booked_at", T.TimestampType()),
])


def _first_bookings(rows: DataFrame) -> DataFrame:
    """Each search once, with the earliest of the bookings found for it so far."""
    return rows.groupBy(*OUTCOME_SCHEMA.names[:-1]).agg(F.min("booked_at").alias("booked_at"))


def start_search_outcomes(
    spark: SparkSession, source: TopicSource, path: str, checkpoint: str, hours: int = 7 * 24, trigger: dict | None = None
) -> StreamingQuery:
    """Follow every search until its user books the same hotel within ``hours``, and write what is found to ``path``.

    Each search is written when it comes, and again with every booking that answers it, whichever of the two comes
    first; readers take the earliest. A record may be late by any time, so the join's state keeps the few columns it
    needs of all searches and bookings, spread over the tasks by user and hotel.
    """
    rows = typed_messages(source.read_stream(spark), fields=[*SAME, "date_time", "is_booking"])
    # The topic is read once for searches, bookings and outcomes, as long as Spark finds the same columns and filters below
    # all three. So the decoded rows are dealt by their place, which keeps it for bookings too; nulls are tested as the
    # join would; and the place of searches gets other names, since both sides of the join can't have the same.
    rows = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in [*SAME, "date_time"])).repartition("partition", "offset")
    searches = rows.where("is_booking = 0").select(
        F.col("partition").alias("_partition"), F.col("offset").alias("_offset"), *SAME, F.col("date_time").alias("searched_at")
    )
    bookings = rows.where("is_booking = 1").select(*[F.col(c).alias(f"_{c}") for c in SAME], F.col("date_time").alias("booked_at"))
    same = [F.col(c) == F.col(f"_{c}") for c in SAME]
    soon = F.col("booked_at").between(F.col("searched_at"), F.col("searched_at") + F.make_dt_interval(hours=F.lit(hours)))
    answered = searches.join(bookings, [*same, soon]).select(*searches.columns, "booked_at")
    outcomes = searches.withColumn("booked_at", F.lit(None).cast("timestamp")).unionByName(answered).toDF(*OUTCOME_SCHEMA.names)

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(_first_bookings(batch), epoch_id, path, _first_bookings)

    writer = outcomes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_search_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Every search so far, with the time of the booking that answered it."""
    return _first_bookings(read_epochs(spark, path, OUTCOME_SCHEMA))
