"""Identifying a text's language by how few phrases of known text it can be cut into.

A suffix automaton of labelled text per language gives the longest phrase that matches
at each place. The language whose text explains another in the fewest phrases is its language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.automaton import SuffixAutomaton
from stayflow.llm.frames import fold_of
from stayflow.llm.words import TextSlice, text_slices, translated
from stayflow.sources.tables import read_table

#: Labelled text per language that the automata hold, in bytes; texts of these sizes are taken first, then parts of longer
#: ones, then shorter ones.
FIT_BYTES, FIT_TEXT_BYTES = 24_000, (200, 6_000)
#: Texts are parsed in blocks of so many bytes, all blocks at once.
BLOCK = 128
UNKNOWN_LANGUAGE = "und"
_LETTER = bytes(chr(b).isalpha() if b < 128 else False for b in range(256))
#: Letters in lower case and all bytes beyond ASCII stand for themselves; anything else is a gap between words.
_SYMBOL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256))


class PhraseTable:
    """The automata of all languages as one table of steps.

    An entry is twice the place of the next state's row, plus 1 if the phrase had to end there.
    """

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        texts = [samples[name].translate(_SYMBOL) for name in self.languages]
        alphabet = sorted(set(b"".join(texts)))
        self.unknown, self.blank = len(alphabet), len(alphabet) + 1
        codes = {b: i for i, b in enumerate(alphabet)}
        self.code = bytes(codes.get(_SYMBOL[b], self.unknown) for b in range(256))
        width, tables, self.roots, base = len(alphabet) + 2, [], [], 0
        for text in texts:
            states = SuffixAutomaton([[codes[b] for b in text]]).steps
            rows = 2 * width * (base + np.arange(len(states)))
            table = np.full((len(states), width), rows[0] + 1)
            first = list(states[0].items())
            table[:, [s for s, _ in first]] = [rows[t] + 1 for _, t in first]
            for i, steps in enumerate(states):
                for symbol, to in steps.items():
                    table[i, symbol] = rows[to]
            table[:, self.blank] = rows
            tables.append(table)
            self.roots.append(int(rows[0]) // 2)
            base += len(states)
        self.table = np.concatenate(tables).astype(np.int32).ravel()
        # Matches grow with the logarithm of the text they are looked up in, so a small sample isn't held against its language.
        lengths = np.log([max(len(text), 2) for text in texts])
        self.weights = lengths / lengths.max()

    def phrases(self, texts: TextSlice) -> np.ndarray:
        """How many phrases each text (row) takes in each language (column), at equal amounts of known text."""
        sizes = np.diff(texts.bounds)
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        symbols = np.full((int(blocks.sum()), BLOCK), self.blank, np.int32)
        places = np.arange(len(texts.data)) + np.repeat(first * BLOCK - texts.bounds[:-1], sizes)
        symbols.ravel()[places] = translated(texts.data, self.code)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(symbols), axis=1)
        ended = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(symbols.T):
            step = self.table[state + column]
            ended += step & 1
            state = step >> 1
        totals = np.concatenate([np.zeros((len(state), 1), np.int64), np.cumsum(ended, axis=1)], axis=1)
        return ((totals[:, first + blocks] - totals[:, first]).T + blocks[:, None]) * self.weights


def fit_languages(labelled: DataFrame, text: str, language: str) -> PhraseTable:
    """Build the phrase table from a bounded sample of labelled texts of each language.

    Rows without a label or text don't count, and copies count once. Every language with a text is in the table. There
    may be as many languages as fit on the driver with ``FIT_BYTES`` of text each.
    """
    size, (least, most) = F.octet_length(text), FIT_TEXT_BYTES
    rows = labelled.where(F.col(language).isNotNull() & (size > 0)).select(F.col(language).alias("language"), F.col(text).alias("text"))
    size = F.octet_length("text")
    kind = F.when(size > most, 1).when(size < least, 2).otherwise(0)
    texts = rows.select("language", kind.alias("kind"), F.xxhash64("text").alias("draw"), F.least(size, F.lit(most)).alias("size")).distinct()
    order = Window.partitionBy("language").orderBy("kind", "draw")
    # No more texts are needed than bytes, and of those only as many as fill the sample.
    first = texts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FIT_BYTES)
    first = first.withColumn("before", F.sum("size").over(order) - F.col("size")).where(F.col("before") < FIT_BYTES)
    chosen = {(r["language"], r["draw"]): r["rank"] for r in first.select("language", "draw", "rank").collect()}
    if not chosen:
        return PhraseTable({UNKNOWN_LANGUAGE: b""})
    wanted = labelled.sparkSession.createDataFrame([(*key, rank) for key, rank in chosen.items()], "language string, draw long, rank int")
    found = rows.withColumn("draw", F.xxhash64("text")).join(F.broadcast(wanted), ["language", "draw"])
    found = found.groupBy("language", "rank").agg(F.first(F.substring("text", 1, most)).alias("text"))
    samples: dict[str, bytes] = {}
    for row in found.orderBy("language", "rank").collect():
        samples[row["language"]] = samples.get(row["language"], b"") + row["text"].encode()[:most] + b" "
    return PhraseTable(samples)


def language_of(table: PhraseTable, docs: DataFrame, text: str) -> F.Column:
    """Column of a text's language and a score from 0 to 1.

    ``und`` with score 0 if the text is null, empty or without a letter; of languages with equally
    few phrases the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def identify(column: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], []
        for texts in text_slices(column, 1 << 18):
            phrases = known.phrases(texts)
            letters = np.concatenate([[0], np.cumsum(translated(texts.data, _LETTER), dtype=np.int64)])
            lettered = letters[texts.bounds[1:]] > letters[texts.bounds[:-1]]
            for i in np.flatnonzero(~lettered):
                raw = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes()
                lettered[i] = any(map(str.isalpha, raw.decode()))
            best = phrases.argmin(axis=1)
            beyond = phrases - phrases.min(axis=1, keepdims=True)
            score = 1 / np.exp(-np.minimum(beyond, 50.0)).sum(axis=1)
            names += [known.languages[b] if ok else UNKNOWN_LANGUAGE for b, ok in zip(best, lettered)]
            scores.append(np.where(lettered, score, 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], names=["language", "score"]
        )

    return F.arrow_udf(identify, "language string, score double")(text)


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents; a quarter of them, told by their id, is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    table = fit_languages(docs.where(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(table, docs, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
