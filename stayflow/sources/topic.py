"""The message topic as a DataFrame, in batch or as a stream.

A topic is read either from a Kafka cluster through Spark's Kafka source, or
from a recorded copy: Parquet rows with the Kafka source's columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). Both give the same columns, so every job downstream is the
same code whichever backs the topic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.schema import TOPIC_RECORD_SCHEMA


def kafka_source_options(bootstrap_servers: str, topic: str | None, batch: bool) -> dict[str, str]:
    """Options of Spark's Kafka source: one topic (or all when ``topic`` is None),
    from the earliest offset; a batch read ends at the latest offset."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
    }
    if topic is None:
        opts["subscribePattern"] = ".*"
    else:
        opts["subscribe"] = topic
    if batch:
        opts["endingOffsets"] = "latest"
    return opts


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a glob; a single file becomes a one-match glob."""
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's records come from.

    ``bootstrap_servers`` selects Kafka; ``recorded_path`` selects Parquet rows
    shaped like Kafka records (a file, folder or glob). ``topic`` None means
    every topic. ``options`` pass through to the reader (for example
    ``maxOffsetsPerTrigger``, ``maxFilesPerTrigger`` or ``minPartitions``, which
    a recorded stream honours by spreading each micro-batch over that many tasks).
    """

    topic: str | None
    bootstrap_servers: str | None = None
    recorded_path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.bootstrap_servers is None) == (self.recorded_path is None):
            raise ValueError("give exactly one of bootstrap_servers or recorded_path")

    def _only_topic(self, df: DataFrame) -> DataFrame:
        return df if self.topic is None else df.where(F.col("topic") == self.topic)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record from the earliest to the current latest offset."""
        if self.bootstrap_servers is not None:
            opts = {**kafka_source_options(self.bootstrap_servers, self.topic, True), **self.options}
            return spark.read.format("kafka").options(**opts).load()
        reader = spark.read.schema(TOPIC_RECORD_SCHEMA).options(**self.options)
        return self._only_topic(reader.parquet(self.recorded_path))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The records as an unbounded stream, starting from the earliest offset."""
        if self.bootstrap_servers is not None:
            opts = {**kafka_source_options(self.bootstrap_servers, self.topic, False), **self.options}
            return spark.readStream.format("kafka").options(**opts).load()
        # Like the Kafka source's minPartitions, spread each micro-batch's records
        # over at least that many tasks before they are decoded.
        options = dict(self.options)
        min_partitions = options.pop("minPartitions", None)
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).options(**options)
        records = self._only_topic(reader.parquet(_stream_path(spark, self.recorded_path)))
        return records.repartition(int(min_partitions)) if min_partitions else records


def record_id(df: DataFrame):
    """Document id of a record: topic, partition and offset joined by '-'."""
    return F.concat_ws("-", df["topic"], df["partition"].cast("string"), df["offset"].cast("string"))
