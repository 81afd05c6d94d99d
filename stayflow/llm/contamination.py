"""Finding benchmark passages in training texts with a suffix automaton of the benchmark's words.

The automaton holds every run of words of every item. A text is read once, word by
word; the automaton tells how long a run of the benchmark ends at each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.automaton import SuffixAutomaton
from stayflow.llm.words import ALPHANUMERIC, hash_words, text_slices
from stayflow.sources.tables import read_table

WINDOW = 13
#: A larger benchmark is matched in several passes, each with about so much of its text.
BLOCK_BYTES = 1 << 20
MATCHES = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class BenchmarkIndex(SuffixAutomaton):
    """The automaton of all items' words, and for each state the windows that end there."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.words = np.unique(np.concatenate([w for _, w in items] or [np.zeros(0, np.uint64)]))
        coded = [(name, np.searchsorted(self.words, w).tolist()) for name, w in items if len(w)]
        super().__init__(word_ids for _, word_ids in coded)
        self.shortest = window
        self.ends: dict[int, dict[int, set[str]]] = {}
        for name, word_ids in coded:
            width = min(window, len(word_ids))
            self.shortest = min(self.shortest, width)
            state = 0
            for i, w in enumerate(word_ids):
                state = self.steps[state][w]
                while self.length[self.link[state]] >= width:
                    state = self.link[state]
                if i + 1 >= width:
                    self.ends.setdefault(state, {}).setdefault(width, set()).add(name)
        self.chains: dict[int, list[tuple[int, set[str]]]] = {}

    def windows_at(self, state: int) -> list[tuple[int, set[str]]]:
        """Lengths and items of the windows among all runs that end in a state."""
        if state not in self.chains:
            found, at = [], state
            while at > 0:
                found += self.ends.get(at, {}).items()
                at = self.link[at]
            self.chains[state] = found
        return self.chains[state]

    def match(self, word_ids: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of the windows that occur in a run of known words, and their items."""
        steps, link, length = self.steps, self.link, self.length
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = size = 0
        for i, w in enumerate(word_ids):
            while state and w not in steps[state]:
                state = link[state]
                size = length[state]
            if w not in steps[state]:
                continue
            state, size = steps[state][w], size + 1
            if size < self.shortest:
                continue
            widths = [width for width, names in self.windows_at(state) if width <= size and not items.update(names)]
            if widths:
                start = i + 1 - max(widths)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items


def _matcher(automaton):
    """Column function of the matches of each text, given a broadcast automaton."""

    def matches(column: pa.Array) -> pa.Array:
        known = automaton.value
        rows = []
        for texts in text_slices(column):
            words = hash_words(texts, ALPHANUMERIC)
            ids = np.searchsorted(known.words, words.hashes)
            ids[ids == len(known.words)] = 0
            held = known.words[ids] == words.hashes if len(known.words) else np.zeros(len(ids), bool)
            found = [{"n_words": n, "spans": [], "items": set()} for n in np.diff(words.bounds).tolist()]
            # A match can't pass an unknown word or the end of a text.
            edge = np.zeros(len(ids) + 1, bool)
            edge[words.bounds] = True
            edge[1:][~held] = True
            edge[:-1][~held] = True
            cuts = np.flatnonzero(edge)
            runs = np.flatnonzero(np.diff(cuts) >= known.shortest)
            owners = np.searchsorted(words.bounds, cuts[runs], "right") - 1
            for start, end, owner in zip(cuts[runs].tolist(), cuts[runs + 1].tolist(), owners.tolist()):
                if held[start]:
                    spans, items = known.match(ids[start:end].tolist())
                    shift = start - int(words.bounds[owner])
                    found[owner]["spans"] += [{"start": a + shift, "end": b + shift} for a, b in spans]
                    found[owner]["items"] |= items
            rows += [{**f, "items": sorted(f["items"])} for f in found]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kind = [("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]
        return pa.array(rows, pa.struct(kind))

    return F.arrow_udf(matches, MATCHES)


def benchmark_indexes(items: DataFrame, window: int = WINDOW) -> list[Broadcast]:
    """Indexes of the items, each of about ``BLOCK_BYTES`` of text at most, sent to all tasks."""
    spark, (item, passage) = items.sparkSession, items.columns[:2]
    items = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(passage).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, indexes = 1 + size // BLOCK_BYTES, []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        names, hashed = part["item"].to_pylist(), []
        for texts in text_slices(part["text"]):
            words = hash_words(texts, ALPHANUMERIC)
            hashed += np.split(words.hashes, words.bounds[1:-1])
        indexes.append(spark.sparkContext.broadcast(BenchmarkIndex(list(zip(names, hashed)), window)))
    return indexes


def benchmark_matches(docs: DataFrame, id: str, text: str, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the spans of words (end exclusive) that repeat a benchmark window, and those items.

    ``items`` has an item's id and its text as first columns. An item shorter than a window counts
    as one; an item without words never occurs. Null texts have no words. Repeated documents and
    items each count, a null item id reads as ''. Without documents the result is empty. Columns
    other than the id aren't kept.
    """
    columns = [_matcher(index)(text).alias("m") for index in benchmark_indexes(items, window)]
    found = [docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("content"), m) for m in columns]
    if len(found) == 1:
        return found[0].select("id", "m.*")
    # Each pass has found part of the items: bring the parts of a document together.
    parts = found[0]
    for other in found[1:]:
        parts = parts.union(other)
    whole = parts.where(F.size("m.spans") > 0).groupBy("id", "content")
    whole = whole.agg(
        F.array_distinct(F.flatten(F.collect_list("m.spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("m.items"))).alias("items"),
    )
    left = found[0].select("id", "content", "m.n_words").alias("d")
    same = F.expr("d.id <=> w.id AND d.content = w.content")
    return left.join(whole.alias("w"), same, "left").select(
        "d.id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def words_hit(spans: str | Column) -> Column:
    """How many words lie in at least one of the spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["reach"]))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["reach"], span["end"]).alias("reach"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["n"]).cast("long")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth of a text's words or more repeat the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(docs: DataFrame, text: str, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that aren't contaminated, unchanged and with all their columns."""
    indexes = benchmark_indexes(items, window)
    if len(indexes) == 1:
        m = _matcher(indexes[0])(text)
        return docs.where(~is_contaminated(words_hit(m["spans"]), m["n_words"]))
    # Several passes: which texts are contaminated shows once their parts are together.
    keyed = docs.select(F.xxhash64(text).alias("key"), text)
    found = benchmark_matches(keyed, "key", text, items, window)
    bad = found.where(is_contaminated(words_hit("spans"), F.col("n_words"))).select("id").distinct()
    return docs.join(bad, F.xxhash64(docs[text]) == bad["id"], "left_anti")


def _cut(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts_out, spans = [], spans.to_pylist()
    for texts in text_slices(column):
        words = hash_words(texts, ALPHANUMERIC)
        for i in range(len(texts)):
            at, end, kept = int(texts.bounds[i]), int(texts.bounds[i + 1]), []
            first = words.bounds[i]
            for span in sorted(spans[texts.first + i] or [], key=lambda s: s["start"]):
                kept.append(texts.data[at : words.starts[first + span["start"]]].tobytes())
                at = max(at, int(words.ends[first + span["end"] - 1]))
            kept.append(texts.data[at:end].tobytes())
            texts_out.append(b"".join(kept).decode())
    return pa.array(texts_out, pa.string())


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """The text without the given spans of words; a null text comes out empty."""
    return F.arrow_udf(_cut, "string")(text, spans)


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For all documents: words that repeat benchmark passages, the items, and whether it is contaminated."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = benchmark_matches(docs, "doc_id", "text", items.select("item_id", "text"))
    found = found.withColumn("n_hit", words_hit("spans"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
