"""The tree of opening turns that conversations share.

Conversations are sorted by their turns, so those that start alike lie next to each other.
A sparse table holds minima of how many turns neighbours share; with it, each opening finds
on its own how far the conversations that have it reach to the left and to the right. All
else about an opening is a difference of running sums. Tasks work on consecutive batches;
only openings that go on beyond a batch are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.frames import stored
from stayflow.llm.words import mix
from stayflow.operators.joins import small_side

#: Bytes of a turn's digest.
WIDTH = 16
NODE = pa.schema([
    ("one", pa.int64()), ("two", pa.int64()), ("parent_one", pa.int64()), ("parent_two", pa.int64()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("shared", pa.int64()), ("before", pa.int64()), ("ends", pa.string()), ("open", pa.bool_()), ("place", pa.int64()),
])


class RangeMinimum:
    """Minima of all runs of an array whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            step = 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-step], self.rows[-1][step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from each ``first`` to its ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << k) + 1])
        return found

    def reach_right(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``at`` are at least ``depth``."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            fits = np.flatnonzero(at + (1 << k) < len(self.rows[0]))
            fits = fits[self.rows[k][at[fits] + 1] >= depth[fits]]
            at[fits] += 1 << k
        return at

    def reach_left(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first place from which all values after it, up to ``at``, are at least ``depth``."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            fits = np.flatnonzero(at - (1 << k) >= 0)
            fits = fits[self.rows[k][at[fits] - (1 << k) + 1] >= depth[fits]]
            at[fits] -= 1 << k
        return at


def _common_turns(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    unlike = np.flatnonzero((a[:n] != b[:n]).any(axis=1))
    return int(unlike[0]) if len(unlike) else n


def _digests(path: bytes | None) -> np.ndarray | None:
    return None if path is None else np.frombuffer(path, np.uint64).reshape(-1, 2)


def _openings(ids: np.ndarray, paths: list[bytes], chars: list[list[int]], previous: bytes | None, following: bytes | None) -> dict:
    """All openings of consecutive sorted conversations; ``previous`` and ``following`` are the turns of their neighbours."""
    n = len(ids)
    sizes = np.array([len(p) // WIDTH for p in paths])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    turns = _digests(b"".join(paths))
    # How many turns each has in common with the one before; the last entry is for the one after the batch.
    common = np.empty(n + 1, np.int64)
    common[0] = -1 if previous is None else _common_turns(_digests(previous), _digests(paths[0]))
    common[n] = -1 if following is None else _common_turns(_digests(following), _digests(paths[-1]))
    both = np.minimum(sizes[1:], sizes[:-1])
    owner = np.repeat(np.arange(n - 1), both)
    step = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    unlike = np.flatnonzero((turns[bounds[owner] + step] != turns[bounds[owner + 1] + step]).any(axis=1))
    np.minimum.at(both, owner[unlike], step[unlike])
    common[1:n] = both
    table = RangeMinimum(common[:n])

    # Candidates: of each conversation, the openings that the one before it lacks; of the first, all.
    start = np.where(np.arange(n) > 0, common[:n] + 1, 0)
    count = sizes - start + 1
    first = np.cumsum(count) - count
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - np.repeat(first - start, count)
    right = table.reach_right(at, depth)

    # The opening that a conversation shares with the one before it starts further left; new ones hang from it.
    parent = np.arange(len(at)) - 1
    branches = np.flatnonzero((count > 0) & (np.arange(n) > 0))
    left = table.reach_left(branches, common[branches])
    parent[first[branches]] = first[left] + common[branches] - start[left]
    fresh = depth > np.where(at == 0, common[0], -1)
    children = np.bincount(parent[fresh & (depth > 0)], minlength=len(at))

    # Openings are told apart by running sums of their turns' digests, each mixed with its place.
    position = np.arange(len(turns)) - np.repeat(bounds[:-1], sizes)
    placed = mix(turns + position.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(placed, axis=0, dtype=np.uint64)])
    name = lambda d: (sums[bounds[at] + d] - sums[bounds[at]]).view(np.int64)
    own, above = name(depth), name(np.maximum(depth - 1, 0))

    total = np.concatenate([[0], np.cumsum(np.fromiter((c for row in chars for c in row), np.int64, bounds[-1]))])
    repeated = total[bounds[:-1] + np.maximum(common[:n], 0)] - total[bounds[:-1]]
    sums_repeated = np.concatenate([[0, 0], np.cumsum(repeated[1:])])
    goes_on = (at == 0) & (depth <= common[0])
    shared = sums_repeated[right + 1] - sums_repeated[at + 1] + np.where(goes_on, repeated[0], 0)
    leaves = np.concatenate([[0], np.cumsum(sizes > common[1:])])
    least = RangeMinimum(ids).least(at, right)
    is_open = goes_on | ((right == n - 1) & (depth <= common[n]))

    # Conversations that end with an opening follow each other, in order of their ids.
    ends = [""] * len(at)
    heads = np.flatnonzero(count > 0)
    for a, b in zip(heads.tolist(), np.append(heads[1:], n).tolist()):
        ends[first[a] + count[a] - 1] = ",".join(map(str, ids[a:b].tolist()))
    ends = [e if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, is_open.tolist())]
    return {
        "one": own[:, 0], "two": own[:, 1], "parent_one": above[:, 0], "parent_two": above[:, 1], "depth": depth,
        "conv_id": least, "parent_conv_id": pa.array(least[parent], mask=depth == 0), "n_convs": right - at + 1, "n_children": children,
        "n_leaves": leaves[right + 1] - leaves[at], "shared": shared, "before": total[bounds[at] + np.maximum(depth - 1, 0)] - total[bounds[at]],
        "ends": ends, "open": is_open,
    }


def _find_openings(borders: dict[int, tuple[bytes | None, bytes | None]]):
    """Openings of a range of sorted conversations; ``borders`` has the turns just before and after each range."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, previous = None, None
        for number, coming in enumerate(_with_end(b for b in batches if b.num_rows)):
            if batch is not None:
                part = batch["range"][0].as_py()
                previous = borders[part][0] if number == 1 else previous
                following = borders[part][1] if coming is None else coming["path"][0].as_py()
                paths = batch["path"].to_pylist()
                found = _openings(batch["id"].to_numpy(), paths, batch["chars"].to_pylist(), previous, following)
                found["place"] = np.full(len(found["ends"]), (part << 32) + number)
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in NODE], schema=NODE)
                previous = paths[-1]
            batch = coming

    return find


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of each opening, which follow each other in order of place. Only its digest of ids is kept open."""
    whole, ids = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([whole | {"ends": ids.hexdigest()}], schema=NODE)

    for batch in batches:
        for part in batch.to_pylist():
            if whole is None or (part["one"], part["two"]) != (whole["one"], whole["two"]):
                if whole is not None:
                    yield finished()
                whole, ids, some = part, hashlib.sha256(), False
            else:
                for column in ("n_convs", "n_children", "n_leaves", "shared"):
                    whole[column] += part[column]
                whole["conv_id"] = min(whole["conv_id"], part["conv_id"])
            if part["ends"]:
                ids.update((("," if some else "") + part["ends"]).encode())
                some = True
    if whole is not None:
        yield finished()


def prefix_tree(turns: DataFrame, conversation: str, turn: str, role: str, text: str, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of opening turns, the empty one included.

    * ``conv_id``, ``n_convs``: the smallest of the conversations that start with it, and their number;
    * ``depth``, ``parent_conv_id``: its number of turns, and ``conv_id`` of the sequence without the last (null at depth 0);
    * ``n_children``, ``n_leaves``: sequences one turn longer, and those in its subtree that nothing continues;
    * ``saved_tokens``: characters that need no second reading if each sequence in its subtree is read once;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that it is all of, ascending, joined by commas.

    Turns are equal if role and text are; null counts as empty. They are ordered by ``turn``, null first, equal ones by
    their digest, and a repeated row is a turn again. ``members`` (a column named as ``conversation``) adds conversations
    that may have no turns. Conversation ids are whole numbers; rows with a null one don't count. Without
    conversations there is no row. The digests of one conversation's turns must fit into a task.
    """
    of, words = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    said = F.struct(F.col(turn).alias("turn"), F.md5(F.concat(F.char_length(of).cast("string"), F.lit(":"), of, words)).alias("digest"), F.char_length(words).alias("chars"))
    rows = turns.select(F.col(conversation).cast("long").alias("id"), said.alias("said"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(conversation).cast("long").alias("id")), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    whole = rows.where("id IS NOT NULL").groupBy("id").agg(said.alias("said"))
    path = F.unhex(F.array_join("said.digest", ""))
    ordered = whole.select("id", path.alias("path"), F.col("said.chars").alias("chars"))
    ordered = ordered.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    ordered = stored(ordered.withColumn("range", F.spark_partition_id()))

    # Two conversations of each range, to compare with their neighbours beyond it.
    ends = ordered.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("range").collect()
    before, after = [None] + [bytes(r["last"]) for r in ends[:-1]], [bytes(r["first"]) for r in ends[1:]] + [None]
    borders = {r["range"]: (b, a) for r, b, a in zip(ends, before, after)}
    kinds = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}
    schema = ", ".join(f"{f.name} {kinds[f.type]}" for f in NODE)
    found = stored(ordered.mapInArrow(_find_openings(borders), schema))

    parts = found.where("open").repartition("one", "two").sortWithinPartitions("one", "two", "place")
    joined = stored(parts.mapInArrow(_put_together, schema))
    smallest = joined.select(F.col("one").alias("parent_one"), F.col("two").alias("parent_two"), F.col("conv_id").alias("joined_id"))
    nodes = found.where("NOT open").unionByName(joined).join(small_side(smallest), ["parent_one", "parent_two"], "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("joined_id", "parent_conv_id"))
    saved = F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    return nodes.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"), F.col("ends").alias("ends_sha256")
    )
