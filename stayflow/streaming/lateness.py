"""Late messages flagged continuously from the topic stream.

State per topic partition is one number: the latest event time seen so far.
Each micro-batch orders a partition's new records by offset, compares every
event time with the running maximum of the earlier ones, and appends the late
records. Records of a partition arrive in offset order across micro-batches,
so the result equals the batch report over the same records.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


from stayflow.plans.topics import typed_messages
from stayflow.sinks.epochs import read_epochs, write_epoch
from stayflow.sources.topic import TopicSource
from stayflow.streaming import with_trigger

# Task-side functions of this module travel by value, so executors need not
# have the package importable.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("max_earlier", T.TimestampType()),
    T.StructField("lag_seconds", T.LongType()),
])

_EMIT = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("max_earlier_t", T.LongType()),
])

_STATE = T.StructType([T.StructField("max_t", T.LongType())])


def _flagger(max_lag_seconds: int):
    def flag(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        t = rows["t"].to_numpy(dtype=np.int64)
        start = state.get[0] if state.exists else None
        running = np.maximum.accumulate(t)
        before = np.empty_like(t)
        before[0] = start if start is not None else np.iinfo(np.int64).min
        before[1:] = running[:-1]
        if start is not None:
            before[1:] = np.maximum(before[1:], start)
        known = np.ones(len(t), dtype=bool)
        if start is None:
            known[0] = False
        late = known & (before - t > max_lag_seconds)
        newest = int(running[-1]) if start is None else max(int(running[-1]), int(start))
        state.update((newest,))
        yield pd.DataFrame({
            "partition": [key[0]] * int(late.sum()),
            "offset": rows["offset"].to_numpy()[late],
            "t": t[late],
            "max_earlier_t": before[late],
        })

    return flag


def start_late_messages(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    checkpoint: str,
    max_lag_seconds: int = 3600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every record whose event time trails the latest earlier event time
    of its partition by more than ``max_lag_seconds``."""
    typed = typed_messages(source.read_stream(spark), fields=["date_time"]).where(F.col("date_time").isNotNull())
    rows = typed.select("partition", "offset", F.unix_seconds("date_time").alias("t"))
    flagged = rows.groupBy("partition").applyInPandasWithState(
        _flagger(max_lag_seconds), _EMIT, _STATE, "append", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select(
            "partition", "offset",
            F.timestamp_seconds("t").alias("date_time"),
            F.timestamp_seconds("max_earlier_t").alias("max_earlier"),
            (F.col("max_earlier_t") - F.col("t")).alias("lag_seconds"),
        )
        write_epoch(out, epoch_id, path)

    writer = flagged.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_late_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_epochs(spark, path, LATE_SCHEMA).drop("_epoch")
