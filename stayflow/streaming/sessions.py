"""User search sessions maintained over the topic stream.

Per user, checkpointed state holds the user's sessions as parallel arrays
(start, end, searches, bookings), never the raw rows. A micro-batch merges
its rows into them by event time: a late row joins, extends or bridges
sessions exactly as if all rows had arrived in order. Only sessions that are
new or changed are emitted, plus a tombstone for each session start that no
longer exists (absorbed by a merge or moved earlier), so a very active user
costs output proportional to what changed, not to the user's history.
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
from stayflow.sinks.epochs import latest_by, read_latest, write_epoch
from stayflow.sources.topic import TopicSource
from stayflow.streaming import with_trigger

# Task-side functions of this module travel by value, so executors need not
# have the package importable.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("searches", T.LongType()),
    T.StructField("bookings", T.LongType()),
])

_STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("searches", T.ArrayType(T.LongType())),
    T.StructField("bookings", T.ArrayType(T.LongType())),
])

_EMIT = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("start_s", T.LongType()),
    T.StructField("end_s", T.LongType()),
    T.StructField("searches", T.LongType()),
    T.StructField("bookings", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])

_STORED = T.StructType([*SESSION_SCHEMA.fields, T.StructField("deleted", T.BooleanType())])


def merge_sessions(starts, ends, searches, bookings, gap_seconds: int):
    """Merge intervals (sorted or not) whose gaps are at most ``gap_seconds``; returns four lists."""
    order = np.lexsort((np.asarray(ends), np.asarray(starts)))
    out_s, out_e, out_n, out_b = [], [], [], []
    for i in order:
        s, e, n, b = int(starts[i]), int(ends[i]), int(searches[i]), int(bookings[i])
        if out_s and s - out_e[-1] <= gap_seconds:
            out_e[-1] = max(out_e[-1], e)
            out_n[-1] += n
            out_b[-1] += b
        else:
            out_s.append(s)
            out_e.append(e)
            out_n.append(n)
            out_b.append(b)
    return out_s, out_e, out_n, out_b


def _updater(gap_seconds: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends, searches, bookings = [], [], [], []
        if state.exists:
            starts, ends, searches, bookings = (list(x) for x in state.get)
        before = set(zip(starts, ends, searches, bookings))
        for pdf in batches:
            t = pdf["t"].astype("int64").tolist()
            starts += t
            ends += t
            searches += [1] * len(t)
            bookings += pdf["booked"].astype("int64").tolist()
        merged = merge_sessions(starts, ends, searches, bookings, gap_seconds)
        state.update(tuple(merged))
        after = list(zip(*merged))
        changed = [s for s in after if s not in before]
        gone = {s[0] for s in before} - {s[0] for s in after}
        out = [(key[0], s, e, n, b, False) for s, e, n, b in changed]
        out += [(key[0], s, s, 0, 0, True) for s in sorted(gone)]
        yield pd.DataFrame(out, columns=[f.name for f in _EMIT.fields])

    return update


def start_user_sessions(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                        gap_seconds: int = 1800, trigger: dict | None = None) -> StreamingQuery:
    """Sessions split by event-time gaps over ``gap_seconds``, per user, from the topic stream."""
    typed = typed_messages(source.read_stream(spark)).where(
        F.col("user_id").isNotNull() & F.col("date_time").isNotNull()
    )
    rows = typed.select(
        "user_id",
        F.unix_seconds("date_time").alias("t"),
        F.when(F.col("is_booking") == 1, 1).otherwise(0).alias("booked"),
    )
    sessions = rows.groupBy("user_id").applyInPandasWithState(
        _updater(gap_seconds), _EMIT, _STATE, "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select(
            "user_id",
            F.timestamp_seconds("start_s").alias("session_start"),
            F.timestamp_seconds("end_s").alias("session_end"),
            "searches", "bookings", "deleted",
        )
        write_epoch(out, epoch_id, path, latest_by("user_id", "session_start"))

    writer = sessions.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Current sessions: the latest version of each (user, session start), tombstones dropped."""
    latest = read_latest(spark, path, _STORED, ["user_id", "session_start"])
    return latest.where(~F.col("deleted")).select(*SESSION_SCHEMA.names)
