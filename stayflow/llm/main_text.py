"""Extracting the main text of web pages as the best-scoring run of words and tags.

Words score by the kind of element that holds them and tags count against a run, with
weights from pages whose markup labels the main part. One scan finds the run with the
highest sum: it bridges a few tags but not a menu or a footer.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.frames import bounded_sample
from stayflow.sources.tables import read_table

#: Weights are learned from at most so many labelled pages.
FIT_PAGES = 3_000
_PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""",
    re.I | re.S,
)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr img".split()
)
#: Elements that never hold main text, and words in names of elements that hold something else.
_ASIDE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promoted promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget complementary contentinfo alert".split()
)
_MAIN_TAGS = frozenset(["article", "main"])
#: Names of these tell of the page's layout or the article's state, as "has-sidebar" and "comments-open" do.
_WHOLE_TAGS = _MAIN_TAGS | {"html", "body"}


@dataclass
class Piece:
    """A tag or a stretch of text, the kind of element it is in, and whether an element labelled as main holds it."""

    text: str | None
    tag: str
    kind: str
    held: bool

    @property
    def main(self) -> bool:
        return self.held and not self.kind.startswith("-")


def _kind(tag: str, attributes: str, inside_main: bool) -> str:
    """What an element tells about its text: '' if nothing, else a tag or a name, with '-' before what isn't main."""
    if tag in _ASIDE_TAGS or (tag == "header" and not inside_main):
        return "-" + tag
    names = [a or b or c for a, b, c in _NAMED.findall(attributes)]
    words = [w for name in names for w in re.split(r"[^a-z0-9]+|(?<=[a-z])(?=[A-Z])", name) if w]
    words = [part.lower() for w in words for part in re.split(r"[-_\s]+", w)]
    if tag not in _WHOLE_TAGS and any(w in _ASIDE_NAMES for w in words):
        return "-" + next(w for w in words if w in _ASIDE_NAMES)
    return " ".join(words[:1])


def pieces(page: str) -> list[Piece]:
    """Cut a page into tags and texts. Broken and unclosed markup is read as far as it goes.

    A main element counts in spite of the names of what it lies in, and so does an article, except
    after an article elsewhere: comments and teasers are often marked up as articles too.
    """
    found: list[Piece] = []
    # Of each open element: tag, kind for its text, whether in one labelled as main, and which element's name made it an aside.
    open_elements = [("", "", False, 0)]
    articles, wrapper = 0, 0
    for number, m in enumerate(_PIECE.finditer(page), 1):
        _, kind, held, named = open_elements[-1]
        if m["text"]:
            found.append(Piece(m["text"], "", kind, held))
        elif m["tag"]:
            tag = m["tag"].lower()
            found.append(Piece(None, tag, kind, held))
            if m["close"]:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if open_elements[depth][0] == tag:
                        del open_elements[depth:]
                        break
            elif tag not in _VOID and not m["attributes"].endswith("/"):
                if tag in ("p", "li") and open_elements[-1][0] == tag:
                    open_elements.pop()
                    _, kind, held, named = open_elements[-1]
                if named and (tag == "main" or (tag == "article" and (not articles or named == wrapper))):
                    kind, named, wrapper = "", 0, named
                if not kind.startswith("-"):
                    kind = _kind(tag, m["attributes"], held) or kind
                    named = number if kind.startswith("-") and tag not in _ASIDE_TAGS and tag != "header" else 0
                    articles += tag == "article"
                open_elements.append((tag, kind, held or (tag in _MAIN_TAGS and not kind.startswith("-")), named))
    return found


def _observed(column: pa.Array) -> pa.Array:
    """Of labelled pages: how often words of each kind and each tag lie inside and outside the main part."""
    rows = []
    for page in column:
        parts, counts = pieces(page.as_py() or ""), Counter()
        if any(p.main for p in parts):
            for p in parts:
                if p.text is None and p.kind.startswith("-"):
                    continue  # what is common in menus may be rare but welcome in articles
                size = 1 if p.text is None else len(p.text.split())
                counts[("<" + p.tag if p.text is None else p.kind), p.main] += size
        names = {name for name, _ in counts}
        rows.append([{"name": n, "inside": counts[n, True], "outside": counts[n, False]} for n in sorted(names)])
    return pa.array(rows, pa.list_(pa.struct([("name", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())])))


def fit_weights(pages: DataFrame, id: str, page: str) -> dict[str, float]:
    """Weights of words by the kind of their element, and of tags, from a bounded sample of pages.

    Kinds on fewer than one in a thousand of the pages are left to the defaults.
    """
    sample = bounded_sample(pages.select(id, page).where(F.col(page).isNotNull()), id, FIT_PAGES)
    observed = F.arrow_udf(_observed, "array<struct<name:string,inside:long,outside:long>>")(page)
    rows = sample.select(F.explode(observed).alias("o")).groupBy("o.name")
    rows = rows.agg(F.sum("o.inside").alias("inside"), F.sum("o.outside").alias("outside"), F.count("*").alias("pages"))
    weights = {}
    for row in rows.where(F.col("pages") > FIT_PAGES // 1000).collect():
        name, inside, outside = row["name"], row["inside"], row["outside"]
        if name.startswith("<"):
            # A tag that labelled articles lack may well occur in others, so none costs more than half a word.
            weights[name] = float(np.clip(np.log((inside + 5) / (outside + 5)) - 1, -0.5, -0.1))
        elif name.startswith("-"):
            weights[name] = float(np.clip(np.log((inside + 1) / (outside + 20)), -3, -0.5))
        else:
            weights[name] = float(np.clip(np.log((inside + 20) / (outside + 1)), -1, 1))
    return weights


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; an empty run if no score is positive."""
    best, run, start, found = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if run <= 0:
            run, start = 0.0, i
        run += score
        if run > best:
            best, found = run, (start, i + 1)
    return found


def extract(page: str, weights: dict[str, float]) -> str:
    """The main text of a page, with one blank for white space and between blocks."""
    parts = pieces(page)
    labelled = any(p.main for p in parts)
    scores = []
    for p in parts:
        size = 0 if p.text is None else len(p.text.split())
        if p.held and (p.text is None or not p.main):
            scores.append(0.0)  # neither tags nor boxes within an article end the run, however many; boxes are left out
        elif p.text is None:
            scores.append(weights.get("<" + p.tag, -0.2))
        elif p.held:
            scores.append(max(weights.get(p.kind, 1.0), 0.1) * size)
        elif labelled:
            scores.append(-1.0 * size)  # the page tells where its main part is
        else:
            scores.append(weights.get(p.kind, -1.0 if p.kind.startswith("-") else 1.0) * size)
    start, end = best_run(scores)
    kept = []
    for p, score in zip(parts[start:end], scores[start:end]):
        if p.text is None:
            kept.append("" if p.tag in _INLINE else " ")
        elif score >= 0 and not p.kind.startswith("-"):
            kept.append(html.unescape(p.text))
    return " ".join("".join(kept).split())


def main_text(page: str | Column, weights: dict[str, float]) -> Column:
    """Column of the main text of pages; empty for null and empty pages and those without text."""

    def texts(column: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "", weights) for page in column], pa.string())

    return F.arrow_udf(texts, "string")(page)


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    weights = fit_weights(pages, "page_id", "html")
    found = pages.select("page_id", "url", main_text("html", weights).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
