"""Quality rules judged by host: a document goes if its own text or its host fails.

A host's failure rate is drawn towards that of all hosts by a beta prior fitted to
the corpus, so a host with few documents isn't judged by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.frames import stored
from stayflow.llm.words import LINES, TextSlice, hash_words, mix, text_slices, translated, window_hashes
from stayflow.operators.joins import small_side
from stayflow.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = bytes(b in b"#*$%&|<>" for b in range(256))
_STARTS_CHARACTER = bytes(b & 0xC0 != 0x80 for b in range(256))


def _repeats(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur again in their text, and which of them aren't the first such."""
    order = np.argsort(own := hashes ^ mix(owners.astype(np.uint64) + np.uint64(1)), kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, again = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, later


def _measure(texts: TextSlice) -> np.ndarray:
    words = hash_words(texts, fold_case=False)
    n, owners = len(texts), words.owners()
    characters = np.concatenate([[0], np.cumsum(translated(texts.data, _STARTS_CHARACTER), dtype=np.int64)])
    symbols = np.concatenate([[0], np.cumsum(translated(texts.data, _SYMBOL), dtype=np.int64)])
    chars = np.bincount(owners, characters[words.ends] - characters[words.starts], n)

    lines = hash_words(texts, LINES, fold_case=False)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owners = lines.owners()[worded]
    _, later = _repeats(line_owners, lines.hashes[worded])

    covered = np.zeros(len(owners), bool)
    windows = window_hashes(words.hashes, 3)
    if len(windows):
        whole = np.flatnonzero(owners[2:] == owners[:-2])
        again, _ = _repeats(owners[whole], windows[whole])
        for k in range(3):
            covered[whole[again] + k] = True
    return np.stack(
        [
            np.diff(words.bounds),
            chars.astype(np.int64),
            symbols[texts.bounds[1:]] - symbols[texts.bounds[:-1]],
            np.bincount(line_owners[later], minlength=n),
            np.bincount(owners[covered], minlength=n),
        ]
    )


def _measures(column: pa.Array) -> pa.Array:
    parts = [_measure(texts) for texts in text_slices(column)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0))
    return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], names=list(MEASURES))


def text_measures(text: str | F.Column) -> F.Column:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows of a text.

    Null and empty texts have zeros throughout.
    """
    measure = F.arrow_udf(_measures, ", ".join(f"{m} long" for m in MEASURES))
    return measure(text)


def host_verdicts(judged: DataFrame, host: str, failed: str, most: float) -> DataFrame:
    """Per host: documents, failures, its shrunk failure rate, and whether that is above ``most``.

    The prior's two parameters come from the mean and spread of the hosts' rates. Rows without a host are left out.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host)
    hosts = stored(hosts.agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures")))
    n, k = F.col("documents"), F.col("failures")
    total, bad, squares, odds, count = hosts.agg(
        F.sum(n), F.sum(k), F.sum(n * F.pow(k / n, 2)), F.sum(1 / n), F.count("*")
    ).first()
    mean = (bad or 0) / max(total or 0, 1)
    noise = mean * (1 - mean)
    # Spread of the rates beyond what hosts of their sizes show by chance.
    spread = max((squares or 0) / max(total or 0, 1) - mean**2 - noise * (count or 0) / max(total or 0, 1), 0.0)
    strength = min(max(noise / spread - 1, 1.0), 1e4) if spread > 0 else 1e4
    rate = (k + mean * strength) / (n + strength)
    return hosts.withColumn("rate", rate).withColumn("rejected", rate > most)


def judge_by_host(docs: DataFrame, id: str, text: str, host: str, most: float = 0.5) -> DataFrame:
    """Per document: its measures, whether it fails the rules itself, and whether it is kept.

    A text fails if it has under 50 words, or if over half of them lie in repeated three-word
    windows. It also counts against its host if it has over one symbol per ten characters of words,
    or over one repeated line per twenty words. A host with a shrunk failure rate above ``most`` loses all its
    documents. A null host has no verdict: its documents are judged by themselves. Repeated rows
    are judged each; an empty table gives an empty result. Columns other than the three aren't kept.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(host).alias("host"), text_measures(text).alias("m"))
    rows = rows.select("id", "host", "m.*")
    own = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    noisy = (10 * F.col("n_symbols") > F.col("word_chars")) | (20 * F.col("n_dup_lines") > F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", own).withColumn("counted", own | noisy))
    rejected = host_verdicts(rows, "host", "counted", most).where("rejected").select("host", "rejected")
    rejected = small_side(rejected)
    kept = ~F.col("base_failed") & F.col("rejected").isNull()
    return rows.join(rejected, "host", "left").select("id", *MEASURES, "base_failed", kept.alias("kept"))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with their source as the host."""
    judged = judge_by_host(read_table(spark, tables_dir, "documents"), "doc_id", "text", "source")
    return judged.withColumnRenamed("id", "doc_id")
