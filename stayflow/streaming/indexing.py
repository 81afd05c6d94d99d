"""Indexing the topic stream as search documents.

The schema is discovered from the topic before the stream starts (only the key
list reaches the driver); records are decoded with it, ``date_time`` is mapped
leniently to a timestamp (malformed text gives null, the document is still
written), and each micro-batch is appended to the index. See ``sinks.index``
for the existing-index modes and id-based upserts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stayflow.functions.messages import decode_columns, payload_text
from stayflow.functions.values import parse_utc_timestamp
from stayflow.operators.joins import small_side
from stayflow.plans.topics import discover_schema, typed_messages
from stayflow.schema import SEARCH_SCHEMA
from stayflow.sinks.epochs import read_epochs, write_epoch
from stayflow.sinks.index import IndexMapping, IndexSink
from stayflow.sources.topic import TopicSource, record_id
from stayflow.streaming import with_trigger

DATE_FIELD = "date_time"


def document_schema(message_schema: T.StructType) -> T.StructType:
    """Indexed document fields: the message fields, with date_time mapped as a timestamp."""
    return T.StructType([
        T.StructField(f.name, T.TimestampType() if f.name == DATE_FIELD else f.dataType, True)
        for f in message_schema.fields
    ])


def lenient_date(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; anything else null, never an error."""
    return parse_utc_timestamp(text)


def to_documents(df: DataFrame, text: Column, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Decode payloads with ``schema`` and map date_time to a timestamp."""
    decoded = decode_columns(df, text, schema, keep)
    if DATE_FIELD in schema.names:
        decoded = decoded.withColumn(DATE_FIELD, lenient_date(F.col(DATE_FIELD)))
    return decoded


def start_topic_to_index(
    spark: SparkSession,
    source: TopicSource,
    sink: IndexSink,
    index: str,
    checkpoint: str,
    schema: T.StructType | None = None,
    if_exists: str = "append",
    with_ids: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Discover the schema (unless given), then stream decoded documents into ``index``.

    With ``with_ids`` each document's id is its record's topic-partition-offset,
    so a retried or resumed batch replaces documents instead of adding copies.
    """
    schema = schema or discover_schema(source.read(spark))
    records = source.read_stream(spark)
    keep = []
    if with_ids:
        records = records.withColumn("doc_id", record_id(records))
        keep = ["doc_id"]
    docs = to_documents(records, payload_text(F.col("value")), schema, keep)

    def write(batch: DataFrame, epoch_id: int) -> None:
        sink.write_batch(batch, epoch_id, index, if_exists=if_exists, id_column="doc_id" if with_ids else None)

    writer = docs.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_dated_index(
    spark: SparkSession,
    source: TopicSource,
    sink: IndexSink,
    index: str,
    quarantine: str,
    checkpoint: str,
    schema: T.StructType,
    mapping: IndexMapping = IndexMapping(ignore_malformed=False),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Create ``index`` with ``mapping``, then stream the topic's documents into it, one for each record's id.

    Documents that the mapping refuses go to ``quarantine`` with the text that was refused; the others are indexed.
    """
    sink.create(spark, index, mapping)
    records = source.read_stream(spark)
    docs = decode_columns(records.withColumn("doc_id", record_id(records)), payload_text(F.col("value")), schema, ["doc_id"])
    text = mapping.date_field

    def route(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            refused = mapping.refuses(text)
            write_epoch(batch.where(refused).select("doc_id", F.col(text).alias("rejected_text")), epoch_id, quarantine)
            good = batch.where(~refused | refused.isNull()).withColumn(text, mapping.date(text))
            sink.write_batch(good, epoch_id, index, id_column="doc_id", mapping=mapping)
        finally:
            batch.unpersist()

    writer = docs.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_dated_index(spark: SparkSession, sink: IndexSink, index: str, quarantine: str) -> DataFrame:
    """Every record of a dated index's topic: its id, 'indexed' with its date or 'rejected' with the refused text."""
    dates = T.StructType([T.StructField(sink.mapping(spark, index).date_field, T.TimestampType())])
    indexed = sink.read(spark, index, dates, id_column="doc_id").select(
        "doc_id", F.lit("indexed").alias("status"), F.col(dates.names[0]).alias("date_time"), F.lit(None).cast("string").alias("rejected_text")
    )
    refused = read_epochs(spark, quarantine, T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("rejected_text", T.StringType())]))
    return indexed.unionByName(refused.select("doc_id", F.lit("rejected").alias("status"), F.lit(None).cast("timestamp").alias("date_time"), "rejected_text"))


PLACED_DOCUMENT = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *SEARCH_SCHEMA.fields,
    T.StructField("destination_name", T.StringType()), T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
])


def start_index_with_destinations(
    spark: SparkSession,
    source: TopicSource,
    lookups: DataFrame,
    sink: IndexSink,
    index: str,
    checkpoint: str,
    mapping: IndexMapping = IndexMapping(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Create ``index`` if it is absent, then stream the topic's searches into it, with the name and position of their destination.

    ``lookups`` has one record for a destination (``srch_destination_id``, ``name``, ``latitude``, ``longitude``) and is
    stored once, not read again for every batch. A search without a known destination is indexed all the same. The id of
    a document is that of its record, so a repeated batch adds nothing.
    """
    sink.create(spark, index, mapping)
    places = small_side(lookups.select("srch_destination_id", F.col("name").alias("destination_name"), "latitude", "longitude"))
    documents = typed_messages(source.read_stream(spark)).join(places, "srch_destination_id", "left").select(*PLACED_DOCUMENT.names)

    def write(batch: DataFrame, epoch_id: int) -> None:
        named = batch.withColumn("doc_id", F.concat_ws("-", F.lit(source.topic), "partition", "offset"))
        sink.write_batch(named, epoch_id, index, id_column="doc_id", mapping=mapping)

    writer = documents.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_topics_to_indexes(
    spark: SparkSession,
    source: TopicSource,
    sink: IndexSink,
    checkpoint: str,
    schema: T.StructType,
    mapping: IndexMapping = IndexMapping(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Follow every topic of ``source`` and add its messages to the index named like it, created when its first message comes.

    A batch that is repeated after a stop adds its documents only to the indexes that lack them.
    """
    docs = to_documents(source.read_stream(spark), payload_text(F.col("value")), schema, ["topic"])

    def route(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            for (topic,) in batch.select("topic").distinct().collect():
                sink.create(spark, topic, mapping)
                sink.write_batch(batch.where(F.col("topic") == topic).drop("topic"), epoch_id, topic, mapping=mapping)
        finally:
            batch.unpersist()

    writer = docs.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def write_documents(sink: IndexSink, docs: DataFrame, index: str, id_column: str | None = None) -> None:
    """Bulk-load documents into ``index`` outside a stream (as batch -1, before any stream batch)."""
    sink.write_batch(docs, -1, index, if_exists="append", id_column=id_column)
