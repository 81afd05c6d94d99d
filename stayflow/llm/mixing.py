"""Mixing sources to target weights by balanced sampling with the cube method.

Every text of a source gets the same expected number of copies. Its whole part is certain;
for the rest, chances move to 0 or 1 in directions that change neither the number of texts
nor that of words. What such a flight leaves open is a text or two of each block, which
fly on together, until the last few of a source are rounded to come nearest to its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.frames import stored
from stayflow.operators.joins import small_side
from stayflow.sources.tables import read_table

#: Texts of a source that fly together in one block, about.
BLOCK_ROWS = 4_096
#: Rows of more than this part of their source's size are settled before the others; there are fewer in each.
LARGE_SHARE = 1_000
#: Texts that are left for landing, where every way to settle them is tried.
LANDING = 10
_SETTLED = 1e-9


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources (``size``, ``weight``): parts of ``share`` times all sizes in proportion to weight.

    No target is above ``most`` times its source's size; the excess goes to the others by weight. There is one row
    for a source, few enough for one task.
    """
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("size") * F.lit(float(most))
    order = everything.orderBy(limit / F.col("weight"), "source")
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # If the sources before a row are full, the rest share what is left: the true level is the highest of these.
    level = (F.sum("size").over(everything) * F.lit(float(share)) - full) / others
    levelled = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.withColumn("target", F.least(limit, F.col("level") * F.col("weight"))).drop("level")


def _move(places: list[int], steps: list[float], chances: list[float], draw: float) -> None:
    """Move chances along a direction, forwards or back, until one of them is 0 or 1; each keeps its expectation."""
    ahead = min((1 - chances[i] if s > 0 else chances[i]) / abs(s) for i, s in zip(places, steps) if s)
    back = min((chances[i] if s > 0 else 1 - chances[i]) / abs(s) for i, s in zip(places, steps) if s)
    way = ahead if draw * (ahead + back) < back else -back
    for i, s in zip(places, steps):
        moved = chances[i] + way * s
        chances[i] = 0.0 if moved < _SETTLED else 1.0 if moved > 1 - _SETTLED else moved


def fly(sizes: list[float], chances: list[float], draws: list[float]) -> None:
    """Settle chances in place, so that neither their sum nor that of the sizes they stand for changes. Two at most stay open."""
    free: list[int] = []
    for k in range(len(sizes)):
        if 0 < chances[k] < 1:
            free.append(k)
        if len(free) == 3:
            a, b, c = (sizes[i] for i in free)
            _move(free, [b - c, c - a, a - b] if a != b or b != c else [1, -1, 0], chances, draws[k])
            free = [i for i in free if 0 < chances[i] < 1]


def land(sizes: list[float], chances: list[float]) -> None:
    """Settle the few open chances in the way that comes nearest to both sums, that of the sizes first."""
    free = [i for i, c in enumerate(chances) if 0 < c < 1]
    ways = np.arange(1 << len(free))[:, None] >> np.arange(len(free)) & 1
    miss = ways - np.array([chances[i] for i in free])
    weights = np.array([sizes[i] for i in free])
    best = np.argmin(np.abs(miss @ weights) + 0.01 * weights.sum() / max(1, len(free)) * np.abs(miss.sum(axis=1)))
    for i, taken in zip(free, ways[best]):
        chances[i] = float(taken)


def _settle_largest(sizes: list[float], chances: list[float], draws: list[float]) -> None:
    """Settle texts of equal chance in descending order of size, as long as the others can make up for each.

    All others move at once, by an amount that is linear in their size and keeps both sums. So their chances stay
    a straight line over size, and the texts left for ``fly`` are the smallest.
    """
    level, slope = chances[0], 0.0
    n, total, squares, at = len(sizes), sum(sizes), sum(s * s for s in sizes), 0
    for at, size in enumerate(sizes):
        n, total, squares = n - 1, total - size, squares - size * size
        spread = n * squares - total * total
        if n < LANDING or spread <= 1e-9 * n * squares:
            break
        chance = level + slope * size
        settled = float(draws[at] < chance)
        moved = (settled - chance) / spread
        next_level, next_slope = level - moved * (squares - size * total), slope - moved * (n * size - total)
        if not all(0 < next_level + next_slope * s < 1 for s in (sizes[at + 1], sizes[-1])):
            break
        chances[at], level, slope = settled, next_level, next_slope
    for i in range(at, len(sizes)):
        chances[i] = level + slope * sizes[i]


def _flight(last: bool):
    """Fly through the texts of one block; in the last one of a source, the smallest few land."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes, chances, draws = (block[c].to_pylist() for c in ("size", "chance", "draw"))
        if 0 < chances[0] < 1 and len(set(chances)) == 1:
            _settle_largest(sizes, chances, draws)
        ahead = len(sizes) - LANDING if last else len(sizes)
        if ahead > 0:
            flown = chances[:ahead]
            fly(sizes[:ahead], flown, draws[:ahead])
            chances[:ahead] = flown
        if last:
            land(sizes, chances)
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    return run


def _settled(rows: DataFrame, turn: int = 0) -> DataFrame:
    """Rows (``group``, ``id``, ``size``, ``chance``, ``whole``) with chances of 0 and 1 alone."""
    counts = rows.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    counts = stored(counts)
    last = (counts.agg(F.max("blocks")).first()[0] or 1) == 1
    seed = F.xxhash64("id", F.lit(turn))
    dealt = rows.join(small_side(counts), "group").withColumn("block", F.pmod(seed, F.col("blocks"))).drop("blocks")
    dealt = dealt.withColumn("draw", F.pmod(F.xxhash64("id", "size", F.lit(turn)), F.lit(1 << 52)) / float(1 << 52))
    flown = dealt.groupBy("group", "block").applyInArrow(_flight(last), dealt.schema).drop("block", "draw")
    if last:
        return flown
    flown = stored(flown)
    still = F.col("chance").between(_SETTLED, 1 - _SETTLED)
    return flown.where(~still).unionByName(_settled(flown.where(still), turn + 1))


def _copies(rows: DataFrame, rate: Column, most: float) -> DataFrame:
    """Rows with a number of ``copies`` whose mean in a source is ``rate``."""
    rate = F.greatest(F.lit(0.0), F.least(rate, F.lit(float(most))))
    columns = ["group", "id", "source", "size", "source_size", "target"]
    split = rows.select(*columns, F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance"))
    return _settled(split).select(*columns, (F.col("whole") + F.round("chance")).cast("int").alias("copies"))


def mixed(rows: DataFrame, id: str, source: str, size: str, weight: Column, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """Per row: ``id``, ``source``, ``size``, ``source_size``, ``target`` of its source, and ``copies`` that the mix takes.

    ``weight`` is a column over the list of sources (``source``, ``size``); the mix holds ``share`` times all sizes, and no row
    more than ``most`` times, rounded up. The sizes that a source gives differ from its target by about
    one small row. The same rows give the same mix. A null source is one of its own, a row of size 0 and a source without sizes
    do no harm, and repeated rows are drawn each. Columns other than the three aren't kept.
    """
    known = rows.select(F.col(id).alias("id"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    known = stored(known.withColumn("group", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))))
    sources = known.groupBy("group").agg(F.first("source").alias("source"), F.sum("size").alias("size"))
    targets = source_targets(sources.withColumn("weight", weight), share, most)
    targets = targets.select("group", F.col("size").alias("source_size"), "target")
    large = F.col("size") * LARGE_SHARE > F.col("source_size")
    known = known.join(small_side(targets), "group")

    # What the largest rows give more or less than their part is up to the others, so they are settled first.
    done = stored(_copies(known.where(large), F.col("target") / F.col("source_size"), most))
    given = done.groupBy("group").agg(F.sum(F.col("size") * F.col("copies")).alias("given"), F.sum("size").alias("of"))
    rest = known.where(~large).join(small_side(given), "group", "left")
    left = F.col("target") - F.coalesce("given", F.lit(0)), F.col("source_size") - F.coalesce("of", F.lit(0))
    rest = _copies(rest, F.when(left[1] > 0, left[0] / left[1]).otherwise(0.0), most)
    return done.unionByName(rest).drop("group")


def document_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words that a mix of half as many words again takes of each.

    Sources in alphabetical order, null last, weigh 3, 1 and 2 in turn.
    """
    docs = read_table(spark, tables_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) % 3
    weight = F.when(turn == 1, 3).when(turn == 2, 1).otherwise(2)
    found = mixed(docs.withColumn("words", words), "doc_id", "source", "words", weight, share=1.5)
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
