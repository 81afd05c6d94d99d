"""Finding credentials in texts, and telling live ones from examples by who holds them.

The hash of every candidate is counted over the whole corpus. One that several owners
hold is a copied example, as documentation has; one that a single owner holds looks live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.frames import stored
from stayflow.sources.tables import read_table

#: Kinds in the order in which spans with one start are listed. The last needs its ownership to count.
KINDS = ("assign", "access", "hex", "owned")
_ASSIGNED = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Long runs of letters and digits; only those that look random are candidates.
_OPAQUE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}={0,2}(?![A-Za-z0-9_+/-])")
#: Parts of a path that are names. Slashes also occur within tokens, so only such parts end one.
_PART, _NAME = re.compile(r"[^/]+"), re.compile(r"[A-Za-z][a-z_-]{3,}")
_LOWER = bytes(range(256)).lower()
#: Marks the bytes that long runs consist of, so that texts without one are passed over quickly.
_IN_HEX = bytes(b in b"0123456789abcdef" for b in range(256))
_IN_TOKEN = bytes(chr(b).isalnum() or b in b"_+/-" if b < 128 else False for b in range(256))
SPANS = "array<struct<start:int,kind:int,end:int,secret:string>>"
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.string())])


def _looks_random(token: str) -> bool:
    """Upper and lower case with digits, and over 3.5 bits per character."""
    if not all(any(map(kind, token)) for kind in (str.isdigit, str.isupper, str.islower)):
        return False
    shares = [n / len(token) for n in Counter(token).values()]
    return -sum(p * math.log2(p) for p in shares) > 3.5


def _random_parts(run: re.Match, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end of what looks random in a long run: the stretches between names and other secrets, else all of it."""
    text, whole = run.string, run.span()
    free = lambda start, end: not any(a < end and start < b for a, b in taken)
    stretches, joined, cut = [], False, False
    for part in _PART.finditer(text, *whole):
        if _NAME.fullmatch(part[0]) or not free(*part.span()):
            joined, cut = False, True
            continue
        start = stretches.pop()[0] if joined else part.start()
        stretches.append((start, part.end()))
        joined = True
    found = [(a, b) for a, b in stretches if cut and len(text[a:b].rstrip("=")) >= 20 and _looks_random(text[a:b])]
    return found or ([whole] if free(*whole) and _looks_random(run[0]) else [])


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and secret of every candidate, in the order of their starts."""
    found = []
    data = text.encode()
    folded = data.translate(_LOWER)
    if any(name in folded for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in data:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    if b"\1" * 20 not in data.translate(_IN_TOKEN):
        return sorted(found)
    if b"\1" * 24 in data.translate(_IN_HEX):
        found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = [(start, end) for start, _, end, _ in found]
    for m in _OPAQUE.finditer(text):
        found += [(start, 3, end, text[start:end]) for start, end in _random_parts(m, taken)]
    return sorted(found)


def _candidates(column: pa.Array) -> pa.Array:
    rows = []
    for text in column:
        found = find_candidates(text.as_py() or "")
        # Secrets leave the text only as hashes.
        rows.append([(s, k, e, hashlib.sha256(x.encode()).hexdigest()) for s, k, e, x in found])
    return pa.array([[dict(zip(("start", "kind", "end", "secret"), f)) for f in r] for r in rows], pa.list_(_SPAN))


def candidate_spans(text: str | Column) -> Column:
    """Spans of the candidates in code points (end exclusive), each with its secret's SHA-256."""
    return F.arrow_udf(_candidates, SPANS)(text)


def secret_spans(docs: DataFrame, id: str, text: str, owner: str, repository: str, most_owners: int = 2) -> DataFrame:
    """Per document the columns ``id`` and ``spans``: its secrets by start, each with ``live``.

    A secret that more than ``most_owners`` owners hold isn't live but an example. Patterns that
    name themselves (assignments, access keys, long hexadecimals) are listed either way; a random
    looking token only if it is live. Null owners count as no owner; null and empty texts have no
    spans. Repeated documents are listed each. Columns other than the named ones aren't kept.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id).alias("id"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        candidate_spans(text).alias("spans"),
    )
    rows = stored(rows)  # fixes the row numbers, and scans the texts once
    single = rows.select("row", "owner", "repository", F.explode("spans").alias("span"))
    holders = single.groupBy(F.col("span.secret").alias("secret"))
    holders = holders.agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = F.coalesce(F.col("owners") <= most_owners, F.lit(True))
    judged = single.withColumn("secret", F.col("span.secret")).join(holders, "secret").withColumn("live", live)
    judged = judged.where(F.col("live") | (F.col("span.kind") < 3))
    span = F.struct("span.start", "span.kind", "span.end", "live", "owners", "repositories")
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    none = F.array().cast(judged.schema["found"].dataType)
    return rows.select("row", "id").join(judged, "row", "left").select("id", F.coalesce("found", none).alias("spans"))


def _redact(column: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(column.to_pylist(), spans.to_pylist()):
        at, kept = 0, []
        for span in found or []:
            if span["end"] > at:
                kept += [text[at : max(at, span["start"])], "<secret>" if span["live"] else "<example-secret>"]
                at = span["end"]
        out.append(text if text is None else "".join([*kept, text[at:]]))
    return pa.array(out, pa.string())


def redacted(text: str | Column, spans: str | Column) -> Column:
    """The text with each span replaced by a mark that tells live secrets from copied examples."""
    return F.arrow_udf(_redact, "string")(text, spans)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kind, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(parts, ",")


def document_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by pattern and all spans, with sources as the owners."""
    docs = read_table(spark, tables_dir, "documents")
    found = secret_spans(docs, "doc_id", "text", owner="source", repository="doc_id")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
