"""Outputs that streams and loads add to batch by batch, each batch once and as a whole.

A batch is written as a part of its own under ``<path>/data``. It counts from the moment a new
version lists it: ``<path>/versions`` holds numbered lists of all parts in order, with the last batch
of every stream. A writer that finds its number taken by another reads the newer version and adds
its part to that one, so writers at the same time lose nothing; a retried batch is in the list
already and isn't written again. Readers see one version, never half a batch.

Parts are merged as they pile up: 32 batches become one part, 32 of these the next larger one. A read
takes a few parts, however long the stream has run. Files that no version needs any more stay until
their owner deletes them.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH, PART = "_epoch", "_part"
#: So many parts of one size are merged into the next larger one.
MERGED_PARTS = 32
#: Versions are kept in folders of so many.
VERSIONS_PER_FOLDER = 1000

# Stores take a new name once; local disks only look first whether it is free.
_publishing = threading.Lock()


@dataclass
class Version:
    """All parts of an output, oldest first, as [place in the order, merges, name]; and each stream's last batch."""

    number: int = 0
    parts: list[list] = field(default_factory=list)
    streams: dict[str, int] = field(default_factory=dict)
    mapping: dict | None = None


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/versions")
    return jvm, root, root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, path: str) -> Version:
    """The newest version of the output at ``path``; an empty one if nothing was written."""
    jvm, root, fs = _folder(spark, path)
    names = lambda p: sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
    for group in names(root):
        folder = jvm.org.apache.hadoop.fs.Path(root, group)
        for name in names(folder):
            if name.isdigit():
                stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
                try:
                    return Version(**json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
                finally:
                    stream.close()
    return Version()


def publish(spark: SparkSession, path: str, change: Callable[[Version], bool]) -> bool:
    """Add a version: ``change`` alters the newest one, again if another writer was faster, or returns False to leave it."""
    jvm, root, fs = _folder(spark, path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    while True:
        with _publishing:
            version = current_version(spark, path)
            version.number += 1
            if not change(version):
                return False
            folder = jvm.org.apache.hadoop.fs.Path(root, f"{version.number // VERSIONS_PER_FOLDER:09d}")
            draft = jvm.org.apache.hadoop.fs.Path(folder, f"draft-{uuid.uuid4().hex}")
            out = fs.create(draft, False)
            out.write(json.dumps(asdict(version)).encode())
            out.close()
            try:
                context.rename(draft, jvm.org.apache.hadoop.fs.Path(folder, f"{version.number:012d}"), keep)
                return True
            except Py4JJavaError as error:
                if "FileAlreadyExistsException" not in str(error.java_exception):
                    raise
                fs.delete(draft, False)


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Of several batches, keep per key the rows of the last one that has any (null keys are equal to each other)."""

    def keep(rows: DataFrame) -> DataFrame:
        latest = F.max(EPOCH).over(Window.partitionBy(*keys))
        return rows.withColumn("_latest", latest).where(F.col(EPOCH) == F.col("_latest")).drop("_latest")

    return keep


def write_epoch(
    batch: DataFrame,
    epoch_id: int,
    path: str,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    replace: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Add micro-batch ``epoch_id`` of the running stream to the output at ``path``, unless it is there already.

    A negative ``epoch_id`` stands for a load by itself. Numbered batches written outside a stream count as one stream.
    ``keep`` tells which rows of merged batches still count: all by default, else for example ``latest_by`` a key.
    ``replace`` takes all earlier parts out of the output, those of other writers included. ``partition_by`` names
    columns by whose values the files of this batch are divided.
    """
    spark = batch.sparkSession
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    if 0 <= epoch_id <= current_version(spark, path).streams.get(stream, -1):
        return
    name = uuid.uuid4().hex
    batch.write.partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/data/{PART}={name}")

    def add(version: Version) -> bool:
        if epoch_id >= 0:
            if version.streams.get(stream, -1) >= epoch_id:
                return False
            version.streams[stream] = epoch_id
        version.parts = [] if replace else version.parts
        version.parts.append([version.number, 0, name])
        return True

    publish(spark, path, add)
    _merge(spark, path, batch.schema, keep)


def _merge(spark: SparkSession, path: str, schema: T.StructType, keep: Callable[[DataFrame], DataFrame] | None) -> None:
    """Merge the newest parts while there are enough of one size."""
    while True:
        parts = current_version(spark, path).parts
        run = parts[-MERGED_PARTS:]
        if len(run) < MERGED_PARTS or len({merges for _, merges, _ in run}) > 1:
            return
        rows, name = _read(spark, path, run, schema), uuid.uuid4().hex
        rows = keep(rows) if keep else rows
        rows.select(*schema.names).write.parquet(f"{path.rstrip('/')}/data/{PART}={name}")

        def swap(version: Version) -> bool:
            if any(part not in version.parts for part in run):
                return False  # another writer has merged or replaced them
            at = version.parts.index(run[0])
            version.parts[at : at + len(run)] = [[run[-1][0], run[-1][1] + 1, name]]
            return True

        if not publish(spark, path, swap):
            return


def _read(spark: SparkSession, path: str, parts: list[list], schema: T.StructType) -> DataFrame:
    known = T.StructType([*schema.fields, T.StructField(PART, T.StringType(), True)])
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType(), True)]))
    data = f"{path.rstrip('/')}/data"
    rows = spark.read.schema(known).option("basePath", data).parquet(*(f"{data}/{PART}={name}" for _, _, name in parts))
    places = F.create_map(*(F.lit(x) for place, _, name in parts for x in (name, place)))
    return rows.select(*schema.names, places[F.col(PART)].cast("long").alias(EPOCH))


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of the output at ``path``: columns of ``schema``, and ``_epoch``, which ascends in the order of writing."""
    return _read(spark, path, current_version(spark, path).parts, schema)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Per key, the rows of the latest batch that wrote the key (nulls in keys compare equal)."""
    return latest_by(*keys)(read_epochs(spark, path, schema)).select(*schema.names)
