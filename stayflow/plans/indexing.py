"""Keeping the search index in step with the topic it is fed from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.messages import decode_columns, is_json_object, payload_text, string_schema
from stayflow.operators.parallelism import spread
from stayflow.plans.topics import recorded_topic
from stayflow.schema import SEARCH_FIELDS, SEARCH_INDEX
from stayflow.sinks.index import IndexMapping, IndexSink
from stayflow.sources.tables import read_table
from stayflow.sources.topic import record_id
from stayflow.workspace import new_work_dir


def reconcile_index(documents: DataFrame, records: DataFrame, fields: list[str] = SEARCH_FIELDS) -> DataFrame:
    """Ids on which the index and the topic disagree: 'missing', 'stale' or 'changed'.

    ``documents`` has (doc_id, source JSON); ``records`` are topic records, whose
    id is topic-partition-offset. Both sides are decoded to the same string
    fields; two nulls count as equal, a null and an empty text don't. One full
    outer join on the id, to which each side brings only a digest of its fields.
    """
    schema = string_schema(fields)
    docs = decode_columns(spread(documents), F.col("source"), schema, keep=["doc_id"])
    records = spread(records)
    recs = decode_columns(records.withColumn("doc_id", record_id(records)), payload_text(F.col("value")), schema,
                          keep=["doc_id"])
    digest = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), 256)
    both = docs.select("doc_id", digest.alias("_indexed")).join(recs.select("doc_id", digest.alias("_sent")), "doc_id", "full_outer")
    status = (
        F.when(F.col("_indexed").isNull(), "missing")
        .when(F.col("_sent").isNull(), "stale")
        .when(F.col("_indexed") != F.col("_sent"), "changed")
    )
    return both.select("doc_id", status.alias("status")).where(F.col("status").isNotNull())


STORED_DOCUMENT = T.StructType([T.StructField("date_time", T.TimestampType()), T.StructField("source", T.StringType())])


def reindex(documents: DataFrame, sink: IndexSink, index: str, left_out: str, mapping: IndexMapping = IndexMapping()) -> None:
    """Load stored documents (``doc_id``, ``index_name``, ``source``) into a new ``index`` that finds them by date.

    The source stays as it is, members that no schema knows included; the date of the mapping lies beside it.
    Sources that aren't one whole JSON object can't be indexed: they are listed in ``left_out``, a new folder.
    The old indexes aren't touched. Document folders only: an Elasticsearch cluster reindexes by itself, into
    an index created with the same mapping.
    """
    if sink.root is None:
        raise ValueError("reindexing needs a document folder; in a cluster, use its own reindex request")
    spark = documents.sparkSession
    sink.create(spark, index, mapping)
    source, date = F.col("source"), string_schema([mapping.date_field])
    spread(documents).where(~is_json_object(source)).select("doc_id", "index_name", "source").write.parquet(left_out)
    found = decode_columns(spread(documents), source, date, keep=["doc_id", "source"], objects_only=True)
    dated = found.select("doc_id", mapping.date(mapping.date_field).alias("date_time"), "source")
    sink.write_batch(dated, -1, index, id_column="doc_id", mapping=mapping)


def reindex_with_date_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents of all search indexes into a new one with a date mapping; return its documents."""
    base, index = new_work_dir(spark, "reindex"), "searches-by-date"
    sink = IndexSink(root=f"{base}/indexes")
    reindex(read_table(spark, tables_dir, "index_documents"), sink, index, f"{base}/left-out")
    return sink.read(spark, index, STORED_DOCUMENT, id_column="doc_id")


def index_topic_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on which the search index and the search topic disagree: missing, stale or changed."""
    documents = read_table(spark, tables_dir, "index_documents").where(F.col("index_name") == SEARCH_INDEX)
    return reconcile_index(documents, recorded_topic(tables_dir).read(spark))
