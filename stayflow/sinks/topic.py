"""Publishing rows to the message topic, one keyless message per row.

Messages go to Kafka through Spark's Kafka sink, or to a recorded topic folder
(Parquet rows shaped like Kafka records) where no broker is at hand. The number
of messages is observed during the write itself and reported only after the
write succeeded; delivery is at-least-once and unordered, as with any Kafka
producer that retries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Default producer settings: 500 ms linger, 1,638,400-byte
# batches, a 335,544,320-byte buffer and snappy compression.
PRODUCER_TUNING = {
    "kafka.linger.ms": "500",
    "kafka.batch.size": "1638400",
    "kafka.buffer.memory": "335544320",
    "kafka.compression.type": "snappy",
}


def kafka_sink_options(bootstrap_servers: str, tuning: dict[str, str] | None = None) -> dict[str, str]:
    return {"kafka.bootstrap.servers": bootstrap_servers, **(PRODUCER_TUNING if tuning is None else tuning)}


@dataclass(frozen=True)
class TopicSink:
    """Where published messages go: Kafka (``bootstrap_servers``) or a recorded folder (``recorded_path``)."""

    bootstrap_servers: str | None = None
    recorded_path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.bootstrap_servers is None) == (self.recorded_path is None):
            raise ValueError("give exactly one of bootstrap_servers or recorded_path")

    def write(self, messages: DataFrame) -> None:
        """Write rows of (topic string, value string-or-binary), appending to the topic."""
        out = messages.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.col("topic"),
        )
        if self.bootstrap_servers is not None:
            out.write.format("kafka").options(**kafka_sink_options(self.bootstrap_servers), **self.options).save()
        else:
            out.write.mode("append").options(**self.options).parquet(self.recorded_path)


def publish(
    messages: DataFrame, sink: TopicSink, topic: str | Column | None = None, partitions: int | None = None
) -> int:
    """Publish ``messages`` (a ``value`` column, plus ``topic`` unless given) and return how many were sent.

    The count comes from an observation on the write's own pass, so the input
    is scanned once; a failed write raises before any count is reported.
    ``partitions`` sets how many tasks produce in parallel (by default, one per
    input split).
    """
    if partitions is not None:
        messages = messages.repartition(partitions)
    if topic is not None:
        messages = messages.withColumn("topic", topic if isinstance(topic, Column) else F.lit(topic))
    seen = Observation("published")
    observed = messages.observe(seen, F.count(F.lit(1)).alias("messages"))
    sink.write(observed)
    return int(seen.get["messages"])
