"""Scoring texts with a language model over classes of words.

Words that stand next to the same kinds of words share a class; exchange clustering
finds the classes for the most frequent words. Every other word that occurs often enough
joins the class that its own neighbours favour; only words too rare to tell take the one of
the words with the same ending. A text's probability is that of its sequence of classes
times that of each word within its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.frames import fold_of, stored
from stayflow.llm.words import SortedHashes, TextSlice, Words, hash_words, mix, text_slices
from stayflow.sources.tables import read_table

#: Words that are clustered one by one, groups of endings for all others, and classes.
SINGLE_WORDS, ENDINGS, CLASSES = 500, 128, 24
#: Words with so many occurrences have a class of their own choosing, up to a number that every task can hold.
ENOUGH, CLASSED_WORDS = 10, 4_000_000
#: Counts of at most so many words travel to every task; those of rarer words are joined.
COMMON_WORDS = 200_000
#: Words are counted together up to this number before they leave a task.
COUNTED_TOGETHER = 2_000_000


def _endings(texts: TextSlice, words: Words) -> np.ndarray:
    """The group of each word by its last two bytes."""
    last = words.ends - 1
    before = np.maximum(last - 1, words.starts)
    pair = (texts.data[before].astype(np.uint64) | np.uint64(32)) << np.uint64(8) | texts.data[last] | np.uint64(32)
    return (mix(pair) % np.uint64(ENDINGS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        words, endings = (np.concatenate(x) for x in zip(*waiting))
        found, counts = np.unique(words, return_counts=True)
        ending = np.zeros(len(found), np.int64)
        ending[SortedHashes(found).find(words)[0]] = endings
        columns = [found.view(np.int64), ending, counts]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "ending", "n"])

    for batch in batches:
        for texts in text_slices(batch.column(0)):
            words = hash_words(texts)
            waiting.append((words.hashes, _endings(texts, words)))
            size += len(words.hashes)
            if size >= COUNTED_TOGETHER:
                yield counted()
                waiting, size = [], 0
    if size:
        yield counted()


@dataclass
class ClassModel:
    """Counts of common words by ascending hash, and the probabilities of classes.

    A word's unit is its place among the single words, which have a class of their own, or its ending;
    the unit after all others is the end of a text.
    """

    words: np.ndarray
    counts: np.ndarray
    single: np.ndarray
    class_of: np.ndarray
    log_step: np.ndarray
    log_size: np.ndarray
    tokens: int
    distinct: int
    texts: int

    @cached_property
    def common_places(self) -> SortedHashes:
        return SortedHashes(self.words)

    @cached_property
    def single_places(self) -> SortedHashes:
        return SortedHashes(self.single)

    def units(self, texts: TextSlice, words: Words) -> np.ndarray:
        at, found = self.single_places.find(words.hashes)
        return np.where(found, at, _endings(texts, words) + len(self.single))


def _with_ends(units: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """All texts' units in a row, with the unit ``end`` before the first and after each text."""
    return np.insert(np.append(units, end), np.append(0, bounds[1:-1]), end)


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign units to classes so that a class tells most about the next, given counts of neighbours.

    Each unit in turn moves to the class that raises the likelihood of the pairs most, until none moves.
    """
    xlogx = lambda x: x * np.log(np.maximum(x, 1.0))
    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    chosen = np.empty(n, int)
    chosen[order] = np.arange(n) % classes
    member = np.eye(classes)[chosen]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            old = chosen[unit]
            after, before, own = pairs[unit] @ member, pairs[:, unit] @ member, pairs[unit, unit]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            # What the table would gain if the unit joined each class.
            rows = xlogx(table + after) - xlogx(table)
            columns = xlogx(table.T + before) - xlogx(table.T)
            corner = np.diag(table)
            gain = rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=1) - np.diag(columns)
            gain += xlogx(corner + after + before + own) - xlogx(corner)
            right, left = table.sum(axis=1), table.sum(axis=0)
            gain -= xlogx(right + after.sum() + own) - xlogx(right) + xlogx(left + before.sum() + own) - xlogx(left)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[unit, old], member[unit, new] = 0, 1
            chosen[unit] = new
            moved += new != old
        if not moved:
            break
    return chosen


def _count_steps(texts: DataFrame, model: ClassModel) -> np.ndarray:
    """How often each class (row) is followed by each (column) in all texts; the last class is the end of a text."""
    shared, size = texts.sparkSession.sparkContext.broadcast(model), int(model.class_of[-1]) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table, waiting, waits = shared.value, np.zeros(size**2, np.int64), [], 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = hash_words(part)
                classes = _with_ends(known.class_of[known.units(part, words)], words.bounds, size - 1).astype(np.int64)
                waiting.append(classes[:-1] * size + classes[1:])
                waits += len(waiting[-1])
                if waits >= COUNTED_TOGETHER:
                    table += np.bincount(np.concatenate(waiting), minlength=len(table))
                    waiting, waits = [], 0
        if waits:
            table += np.bincount(np.concatenate(waiting), minlength=len(table))
        pairs = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(table[pairs])], names=["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    steps = np.zeros(size**2)
    steps[found["pair"].to_numpy()] = found["n"].to_numpy()
    return steps.reshape(size, size)


def _log_steps(steps: np.ndarray) -> np.ndarray:
    return np.log10((steps + 1) / (steps.sum(axis=1, keepdims=True) + len(steps)))


def _choose_classes(texts: DataFrame, model: ClassModel, words: np.ndarray) -> pa.Table:
    """The class (``class``) in which each of ``words`` (sorted hashes) is likeliest between its neighbours, by ``place``."""
    size = len(model.log_step)
    shared = texts.sparkSession.sparkContext.broadcast((model, SortedHashes(words)))
    # Of a word in each class (column): the step from each class before it, then that to each class after it.
    gains = np.concatenate([model.log_step[:, :-1] - model.log_size[:-1], model.log_step[:-1].T])
    width = len(gains)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each word, with all its neighbours: their side and class, and ``width`` times their number."""
        (known, chosen), waiting, waits = shared.value, [], 0

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            places = found // width
            first = np.flatnonzero(np.diff(places, prepend=-1))
            sides = pa.ListArray.from_arrays(np.append(first, len(found)).astype(np.int32), counts * width + found % width)
            return pa.RecordBatch.from_arrays([pa.array(places[first]), sides], names=["place", "sides"])

        for batch in batches:
            for part in text_slices(batch.column(0)):
                found = hash_words(part)
                row = _with_ends(known.class_of[known.units(part, found)], found.bounds, size - 1).astype(np.int64)
                at = np.arange(len(found.hashes)) + found.owners() + 1  # in the row, which has an end before each text
                place, own = chosen.find(found.hashes)
                place, at = place[own].astype(np.int64) * width, at[own]
                waiting += [place + row[at - 1], place + size + row[at + 1]]
                waits += 2 * len(at)
                if waits >= COUNTED_TOGETHER:
                    yield counted()
                    waiting, waits = [], 0
        if waits:
            yield counted()

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the neighbours of each word, all of whose rows are in one task."""
        keys, counts, waits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            key, n = np.concatenate(keys), np.concatenate(counts)
            order = np.argsort(key)
            key = key[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            return key[first], np.add.reduceat(n[order], first) if len(first) else n

        for batch in batches:
            sides = batch.column(1).flatten().to_numpy()
            lengths = pc.list_value_length(batch.column(1)).to_numpy()
            keys.append(np.repeat(batch.column(0).to_numpy(), lengths) * width + sides % width)
            counts.append(sides // width)
            waits += len(sides)
            if waits >= max(COUNTED_TOGETHER, len(keys[0])):
                (key, n), waits = summed(), 0
                keys, counts = [key], [n]
        key, n = summed()
        places, owners = np.unique(key // width, return_inverse=True)
        for first in range(0, len(places), 10_000):
            some = slice(*np.searchsorted(owners, [first, first + 10_000]))
            table = np.zeros((min(10_000, len(places) - first), width))
            table[owners[some] - first, key[some] % width] = n[some]
            columns = [pa.array(places[first : first + 10_000]), pa.array((table @ gains).argmax(axis=1), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "class"])

    sides = texts.mapInArrow(count, "place long, sides array<long>").repartition("place")
    return sides.mapInArrow(likeliest, "place long, class int").toArrow()


def fit_class_model(docs: DataFrame, text: str) -> tuple[ClassModel, DataFrame]:
    """Learn from all texts; also returns the counts of all words, ``word`` (a hash) and ``n``.

    Null texts count as empty. Without texts every word is unknown.
    """
    texts = docs.select(text)
    counts = texts.mapInArrow(_count_words, "word long, ending long, n long")
    counts = stored(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))
    n_texts = texts.count()

    # The count that a word needs to be among the most common, from how many words have each count.
    least, so_far = {COMMON_WORDS: 1, SINGLE_WORDS: 1, CLASSED_WORDS: ENOUGH}, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        so_far += row["words"]
        for most in least:
            if so_far > most:
                least[most] = max(least[most], row["n"] + 1)
    common = counts.where(F.col("n") >= least[COMMON_WORDS]).toArrow().sort_by("word")
    hashes, frequency = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, frequency = hashes[order], frequency[order]
    single = hashes[frequency >= least[SINGLE_WORDS]]
    end = len(single) + ENDINGS

    # Classes of the most frequent words and of the endings, each of which is a class by itself at first.
    none = np.zeros(0)
    pairs = _count_steps(texts, ClassModel(none, none, single, np.arange(end + 1), none, none, 0, 0, n_texts))
    class_of = np.append(exchange_clusters(pairs[:end, :end], CLASSES), CLASSES)
    member = np.eye(CLASSES + 1)[class_of]
    steps = member.T @ pairs @ member
    core = ClassModel(none, none, single, class_of, _log_steps(steps), np.log10(steps.sum(axis=0) + 1), 0, 0, n_texts)

    # All other words that occur often enough choose among these classes.
    bound = min(least[CLASSED_WORDS], least[SINGLE_WORDS])
    classed = counts.where(F.col("n") >= bound).toArrow()
    own, own_counts = classed["word"].to_numpy().view(np.uint64), classed["n"].to_numpy()
    order = np.argsort(own)
    own, own_counts = own[order], own_counts[order]
    own_class = np.zeros(len(own), np.int64)
    more = np.flatnonzero(own_counts < least[SINGLE_WORDS])
    own_class[own_counts >= least[SINGLE_WORDS]] = class_of[: len(single)]
    if len(more):
        chosen = _choose_classes(texts, core, own[more])
        own_class[more[chosen["place"].to_numpy()]] = chosen["class"].to_numpy()
    class_of = np.concatenate([own_class, class_of[len(single) :]]).astype(np.int8)
    single, end = own, len(own) + ENDINGS
    log_step = _log_steps(_count_steps(texts, ClassModel(none, none, single, class_of, none, none, 0, 0, n_texts)))

    # Tokens and distinct words of each class; one more word stands for all unseen ones.
    rest = counts.where(F.col("n") < bound).groupBy("ending").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
    words, tokens = np.ones(end + 1), np.zeros(end + 1)
    words[len(single) : end] = 0
    tokens[: len(single)] = own_counts
    for row in rest.collect():
        words[len(single) + row["ending"]], tokens[len(single) + row["ending"]] = row["words"], row["n"]
    in_class = lambda x: np.bincount(class_of, x, CLASSES + 1)
    log_size = np.log10(in_class(tokens) + in_class(words) + 1)
    total = int(tokens.sum()) + n_texts
    distinct = int(words[:end].sum()) + (n_texts > 0)
    model = ClassModel(hashes, frequency, single, class_of, log_step, log_size, total, distinct, n_texts)
    return model, counts.select("word", "n")


SUMS = "n_tokens long, n_known long, log_counts double, log_classes double, rare array<long>"


def score_texts(docs: DataFrame, id: str, text: str, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Per document: ``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, both log10 probabilities.

    Tokens are the words and one end. ``base_score`` takes each token by itself with add-one smoothing,
    ``score`` is the class model's. Null and empty texts have only the end. Repeated documents are
    scored each. Columns other than the two aren't kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sums(column: pa.Array) -> pa.Array:
        known, parts, rare_words = shared.value, [], [np.zeros(0, np.int64)]
        for texts in text_slices(column):
            words = hash_words(texts)
            n, owners = len(texts), words.owners()
            at, common = known.common_places.find(words.hashes)
            logs = np.zeros(len(at))
            logs[common] = np.log10(known.counts[at[common]] + 1)
            rare_words.append(words.hashes[~common].view(np.int64))
            classes = known.class_of[known.units(texts, words)]
            row = _with_ends(classes, words.bounds, CLASSES)
            steps = known.log_step[row[:-1], row[1:]]
            # The step into each text's end belongs to it, after those into its words.
            step_owners = np.repeat(np.arange(n), np.diff(words.bounds) + 1)
            log_classes = np.bincount(step_owners, steps, n) - np.bincount(owners, known.log_size[classes], n)
            parts.append((np.diff(words.bounds) + 1, np.bincount(owners[common], minlength=n), np.bincount(owners, logs, n), log_classes))
        columns = [pa.array(np.concatenate(x)) for x in zip(*parts)] or [pa.array([])] * 4
        # The words that aren't common are those of the tokens but the end.
        n_rare = np.concatenate([tokens - 1 - n_common for tokens, n_common, _, _ in parts] or [np.zeros(0, np.int64)])
        rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(n_rare)).astype(np.int32), np.concatenate(rare_words))
        return pa.StructArray.from_arrays([*columns, rare], names=["n_tokens", "n_known", "log_counts", "log_classes", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.arrow_udf(sums, SUMS)(text).alias("s"))
    rows = stored(rows.select("row", "id", "s.*"))
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
    rare = rare.agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    rows = rows.drop("rare").join(rare, "row", "left").fillna(0, ["more", "more_logs"])
    end_log = float(np.log10(model.texts + 1))
    logs = F.col("log_counts") + F.col("more_logs")
    return rows.select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.col("more") + int(model.texts > 0)).alias("n_known"),
        (logs + end_log - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (logs + F.col("log_classes")).alias("score"),
    )


def document_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them, told by their id, is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_of("doc_id", 7) == 2
    model, counts = fit_class_model(docs.where(~held_out), "text")
    scored = score_texts(docs, "doc_id", "text", model, counts).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
