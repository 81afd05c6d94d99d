"""Structured Streaming jobs over the message topic.

Every job takes a ``TopicSource``, output and checkpoint folders and an
optional trigger, and returns the running ``StreamingQuery`` instead of
blocking. Progress lives in the checkpoint folder, apart from the output, so a
restarted job carries on from its committed offsets and state.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"availableNow": True}``
    or ``{"processingTime": "10 seconds"}``; None keeps Spark's default."""
    return writer.trigger(**trigger) if trigger else writer


def run_to_end(query) -> None:
    """Wait for a stream started with an ``availableNow`` trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
