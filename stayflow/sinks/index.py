"""The search index: one document per row.

Documents go to Elasticsearch through its Spark connector (format ``es``) or,
where no cluster is at hand, to a document folder: one dataset per index under a
root folder, to which any number of streams and loads may add at the same time
(see ``sinks.epochs``).

Existing-index modes, applied only by the first micro-batch of a stream (batch
0), so resuming from a checkpoint never wipes documents already written:

* ``append`` (default): keep existing documents;
* ``replace``: take the index's documents out, then write;
* ``error``: fail when the index already holds documents.

With an id column, a document replaces any earlier document with the same id,
so retried and resumed batches leave no duplicates.

An index can be created ahead of its first document, with a mapping that tells
which fields are dates.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.values import parse_utc_timestamp
from stayflow.sinks.epochs import Version, current_version, latest_by, publish, read_epochs, write_epoch

DOC_ID = "_doc_id"
IF_EXISTS = ("append", "replace", "error")


@dataclass(frozen=True)
class IndexMapping:
    """Which field of a document is a date, and what becomes of malformed ones.

    Dates are text like ``2014-03-01 10:20:30``, read as UTC. With ``ignore_malformed``, a document
    with any other text is kept and can't be found by its date; without, it is refused.
    """

    date_field: str = "date_time"
    ignore_malformed: bool = True
    shards: int = 1
    replicas: int = 0

    def request(self) -> dict:
        """Body of the request that creates an index with this mapping."""
        dates = {"type": "date", "format": "yyyy-MM-dd HH:mm:ss"}
        settings = {"number_of_shards": self.shards, "number_of_replicas": self.replicas, "index.mapping.ignore_malformed": self.ignore_malformed}
        return {"settings": settings, "mappings": {"properties": {self.date_field: dates}}}

    def date(self, text: str | Column) -> Column:
        """The date that a document is found by; null if its text is missing or malformed."""
        return parse_utc_timestamp(F.col(text) if isinstance(text, str) else text)

    def refuses(self, text: str | Column) -> Column:
        """True for text that keeps its document out of the index."""
        given = F.col(text) if isinstance(text, str) else text
        return F.lit(not self.ignore_malformed) & given.isNotNull() & self.date(given).isNull()


def es_options(nodes: str, port: int | str, index: str, id_column: str | None = None) -> dict[str, str]:
    """Options of the Elasticsearch Spark connector for writing to ``index``, creating it if absent."""
    opts = {"es.nodes": nodes, "es.port": str(port), "es.resource": index, "es.index.auto.create": "true"}
    if id_column:
        opts["es.mapping.id"] = id_column
    return opts


def with_dates_as_text(docs: DataFrame, mapping: IndexMapping | None = None) -> DataFrame:
    """Timestamps as text, since the connector would send plain numbers, which date queries don't find.

    The date of a ``mapping`` is written in its format, others as ISO-8601 with their offset, which a new
    index detects as dates.
    """
    dated = {f.name for f in docs.schema.fields if isinstance(f.dataType, T.TimestampType)}

    def text(name: str) -> Column:
        if mapping is not None and name == mapping.date_field:
            return F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
        return F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")

    return docs.withColumns({c: text(c) for c in docs.columns if c in dated})


def current_documents(rows: DataFrame) -> DataFrame:
    """Of batches of documents, all without an id, and the last write of each id."""
    with_id = rows.where(F.col(DOC_ID).isNotNull())
    return latest_by(DOC_ID)(with_id).dropDuplicates([DOC_ID]).unionByName(rows.where(F.col(DOC_ID).isNull()))


@dataclass(frozen=True)
class IndexSink:
    """An Elasticsearch cluster (``nodes``, ``port``) or a document folder (``root``)."""

    nodes: str | None = None
    port: int | str = 9200
    root: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.nodes is None) == (self.root is None):
            raise ValueError("give exactly one of nodes or root")

    def index_path(self, index: str) -> str:
        return f"{self.root.rstrip('/')}/{index}"

    def create(self, spark: SparkSession, index: str, mapping: IndexMapping) -> None:
        """Create ``index`` with ``mapping``, before any document. An index that exists is left as it is
        if it was created with the same mapping, and is an error otherwise."""
        if self.nodes is not None:
            self._create_remotely(index, mapping)
            return

        def start(version: Version) -> bool:
            if version.mapping == asdict(mapping):
                return False
            if version.mapping is not None or version.parts:
                raise RuntimeError(f"index {index} already exists, without this mapping")
            version.mapping = asdict(mapping)
            return True

        publish(spark, self.index_path(index), start)

    def _create_remotely(self, index: str, mapping: IndexMapping) -> None:
        url = f"http://{self.nodes.split(',')[0].strip()}:{self.port}/{index}"
        body, kind = json.dumps(mapping.request()).encode(), {"Content-Type": "application/json"}
        try:
            urllib.request.urlopen(urllib.request.Request(url, body, kind, method="PUT")).close()
        except urllib.error.HTTPError as error:
            if error.code != 400 or "resource_already_exists" not in error.read().decode():
                raise
            with urllib.request.urlopen(f"{url}/_mapping") as answer:
                known = json.load(answer)[index]["mappings"].get("properties", {})
            if known.get(mapping.date_field) != mapping.request()["mappings"]["properties"][mapping.date_field]:
                raise RuntimeError(f"index {index} already exists, without this mapping") from error

    def mapping(self, spark: SparkSession, index: str) -> IndexMapping | None:
        """The mapping that an index of a document folder was created with, if any."""
        known = current_version(spark, self.index_path(index)).mapping
        return IndexMapping(**known) if known else None

    def write_batch(
        self,
        docs: DataFrame,
        epoch_id: int,
        index: str,
        if_exists: str = "append",
        id_column: str | None = None,
        mapping: IndexMapping | None = None,
    ) -> None:
        """Write one batch of documents; ``if_exists`` only acts on batch 0. ``mapping`` is that of the index, if it has one."""
        if if_exists not in IF_EXISTS:
            raise ValueError(f"if_exists must be one of {IF_EXISTS}")
        first = epoch_id == 0
        if self.nodes is not None:
            # The connector's save modes: overwrite empties the index first;
            # errorifexists fails on an index that already holds documents.
            mode = {"replace": "overwrite", "error": "errorifexists"}.get(if_exists, "append") if first else "append"
            opts = {**es_options(self.nodes, self.port, index, id_column), **self.options}
            with_dates_as_text(docs, mapping).write.format("es").options(**opts).mode(mode).save()
            return
        path = self.index_path(index)
        if first and if_exists == "error" and current_version(docs.sparkSession, path).parts:
            raise RuntimeError(f"index {index} already exists")
        out = docs.withColumn(DOC_ID, F.col(id_column).cast("string") if id_column else F.lit(None).cast("string"))
        if id_column:
            out = out.drop(id_column)
        write_epoch(out, epoch_id, path, current_documents, replace=first and if_exists == "replace")

    def read(self, spark: SparkSession, index: str, schema: T.StructType, id_column: str | None = None) -> DataFrame:
        """Current documents of ``index`` from a document folder: with ids, the latest write of each id."""
        full = T.StructType([*schema.fields, T.StructField(DOC_ID, T.StringType(), True)])
        docs = current_documents(read_epochs(spark, self.index_path(index), full))
        if id_column:
            return docs.select(F.col(DOC_ID).alias(id_column), *schema.names)
        return docs.select(*schema.names)
