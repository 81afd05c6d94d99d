"""Grouping near copies of texts by min-max hashing.

Under each of a number of random orders, both the first and the last shingle of a text
are kept: two values for one evaluation. Texts that agree on a band of such values are
candidates. Sketches of the values sort out the unlike ones among them, and the rest are
compared on their full sets of shingles. Texts with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.components import connected_components
from stayflow.llm.frames import stored
from stayflow.llm.words import hash_words, mix, text_slices, window_hashes
from stayflow.operators.joins import small_side
from stayflow.sources.tables import read_table

SHINGLE_WORDS = 5
#: A band is two first and two last values. At a similarity of 0.75, one pair in 40,000 shares no band.
BANDS = 28
ORDERS = 2 * BANDS
#: Shares of equal two-bit values: candidates have at least the first; at the second, one text stands for another
#: in further comparisons. For sets with a similarity of 0.75 the share is 0.81, give or take 0.04.
ALIKE, SAME = 0.66, 0.97
#: Of the texts of a band that are all joined already, another is compared with the first few, unless it is unlike them.
FIRST_LOOK = 256
#: Sets of about so many shingles are compared in one task at most; larger groups are compared block by block.
BLOCK_SHINGLES = 400_000

_draws = np.random.default_rng(7).integers(0, 1 << 32, (2, ORDERS), np.uint32)
_FACTORS, _SHIFTS = _draws[0] | np.uint32(1), _draws[1]
_COMMON_BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of texts: the distinct shingles of each text in a row, and where each text's begin and end."""
    for texts in text_slices(column):
        words = hash_words(texts)
        counts = np.diff(words.bounds)
        shingles = window_hashes(words.hashes, SHINGLE_WORDS)
        owners = words.owners()
        whole = np.flatnonzero(owners[SHINGLE_WORDS - 1 :] == owners[: len(shingles)])
        # Fewer words than a shingle has are one shingle together.
        few = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        short = [np.bitwise_xor.reduce(mix(words.hashes[a : a + n] + np.arange(1, n + 1, dtype=np.uint64))) for a, n in zip(words.bounds[few], counts[few])]
        hashes = np.concatenate([shingles[whole], np.array(short, np.uint64)])
        owners = np.concatenate([owners[whole], few])
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        yield hashes[fresh], np.searchsorted(owners[fresh], np.arange(len(texts) + 1))


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bands (rows) and two-bit sketches of the sets, none of which is empty."""
    low = hashes.astype(np.uint32)
    firsts, lasts = np.empty((2, ORDERS, len(bounds) - 1), np.uint32)
    placed = np.empty_like(low)
    for k in range(ORDERS):
        np.multiply(low, _FACTORS[k], out=placed)
        np.add(placed, _SHIFTS[k], out=placed)
        np.minimum.reduceat(placed, bounds[:-1], out=firsts[k])
        np.maximum.reduceat(placed, bounds[:-1], out=lasts[k])
    # The four values of a band come from four orders.
    lasts = np.roll(lasts, BANDS, axis=0)
    pair = lambda values: values[0::2].astype(np.uint64) << np.uint64(32) | values[1::2]
    bands = mix(mix(pair(firsts)) + pair(lasts) * np.uint64(3) + np.arange(BANDS, dtype=np.uint64)[:, None])
    spread = mix(np.concatenate([firsts, lasts]).astype(np.uint64)).astype(np.uint8) & 3
    sketch = spread[0::4] | spread[1::4] << 2 | spread[2::4] << 4 | spread[3::4] << 6
    return bands.T, np.ascontiguousarray(sketch.T)


def _profiles(column: pa.Array) -> pa.Array:
    rows = []
    for hashes, bounds in shingle_sets(column):
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        starts = np.append(bounds[some], len(hashes))
        found = [{"n": 0} for _ in sizes]
        if len(some):
            bands, sketches = _signatures(hashes, starts)
            one, two = (np.add.reduceat(x, starts[:-1]) for x in (hashes, mix(hashes)))
            for i, at in enumerate(some):
                found[at] = {"n": sizes[at], "one": one[i].view(np.int64), "two": two[i].view(np.int64), "bands": bands[i].view(np.int64), "sketch": sketches[i].tobytes()}
        rows += found
    kind = [("n", pa.int64()), ("one", pa.int64()), ("two", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())]
    return pa.array(rows, pa.struct(kind))


PROFILE = "n long, one long, two long, bands array<long>, sketch binary"
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


class _Band:
    """The texts of one band, linked as they come so that all pairs of alike sketches are joined, directly or by way of others.

    Of texts whose sketches are nearly the same, only the first is kept to compare others with.
    """

    def __init__(self, width: int):
        self.ids, self.groups = np.empty(16, np.int64), np.empty(16, np.int64)
        self.sketches, self.n, self.met = np.empty((16, width), np.uint8), 0, 0

    def _alike(self, sketch: np.ndarray, first: int, last: int) -> np.ndarray:
        unlike = self.sketches[first:last] ^ sketch
        return 1 - _COMMON_BITS[(unlike | unlike >> 1) & 0x55].sum(axis=1) / (4 * len(sketch))

    def links_to(self, id: int, sketch: np.ndarray) -> list[tuple[int, int]]:
        group, links = self.met, []
        self.met += 1
        share = self._alike(sketch, 0, min(self.n, FIRST_LOOK))
        if self.n > FIRST_LOOK and not (share.max() >= ALIKE and (self.groups[: self.n] == self.groups[0]).all()):
            share = np.concatenate([share, self._alike(sketch, FIRST_LOOK, self.n)])
        alike = np.flatnonzero(share >= ALIKE)
        met, first = np.unique(self.groups[alike], return_index=True)
        links = [(int(self.ids[at]), id) for at in alike[first]]
        if len(met):
            group = met[0]
            if len(met) > 1:
                self.groups[: self.n][np.isin(self.groups[: self.n], met)] = group
        if not len(share) or share.max() < SAME:
            if self.n == len(self.ids):
                self.ids, self.groups = (np.concatenate([x, np.empty_like(x)]) for x in (self.ids, self.groups))
                self.sketches = np.concatenate([self.sketches, np.empty_like(self.sketches)])
            self.ids[self.n], self.groups[self.n], self.sketches[self.n] = id, group, sketch
            self.n += 1
        return links


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links from rows that are sorted by band. A band may go on over many batches."""
    open_band, known = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        bands, ids = batch["band"].to_numpy(), batch["id"].to_numpy()
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(bands)) + 1, [len(bands)]])
        links = []
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if last - first == 1 and last < len(bands) and bands[first] != open_band:
                continue  # alone in its band
            if bands[first] != open_band:
                open_band, known = bands[first], _Band(sketches.shape[1])
            for i in range(first, last):
                links += known.links_to(int(ids[i]), sketches[i])
        yield pa.RecordBatch.from_arrays(list(np.array(links, np.int64).reshape(-1, 2).T.copy()), schema=LINKS)


def _shingles(column: pa.Array) -> pa.Array:
    sets = [np.split(hashes.view(np.int64), bounds[1:-1]) for hashes, bounds in shingle_sets(column)]
    return pa.array([s for part in sets for s in part], pa.list_(pa.int64()))


def _compare_sets(least: int):
    """Confirm links of a group on full sets, as many as join all that are similar."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, sets = group["id"].to_numpy(), group["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owners = np.repeat(np.arange(len(ids)), sizes)
        _, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(codes, kind="stable")
        holders = owners[order]  # of each shingle, in ascending order
        firsts = np.searchsorted(codes[order], np.arange(codes.max() + 1))
        rank = np.empty(len(codes), np.int64)
        rank[order] = np.arange(len(codes)) - firsts[codes[order]]  # holders before this one
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        groups, links = np.arange(len(ids)), []
        for i in range(1, len(ids)):
            own = slice(bounds[i], bounds[i + 1])
            earlier = rank[own]
            ends = np.cumsum(earlier)
            places = np.repeat(firsts[codes[own]] - (ends - earlier), earlier) + np.arange(ends[-1])
            common = np.bincount(holders[places], minlength=i)
            similar = np.flatnonzero(100 * common >= least * (sizes[:i] + sizes[i] - common))
            met, first = np.unique(groups[similar], return_index=True)
            for old, other in zip(met, similar[first]):
                links.append((ids[other], ids[i]))
                groups[groups == old] = i
        return pa.Table.from_arrays(list(np.array(links, np.int64).reshape(-1, 2).T.copy()), schema=LINKS)

    return compare


def _confirmed(sets: DataFrame, least: int) -> DataFrame:
    """Links (``a``, ``b``) that join all similar sets (``id``, ``shingles``) of each group of candidates (``root``).

    A group that is too large for a task is dealt into blocks. Sets are compared within each, then one set of every
    component so found with those of the other blocks. That joins a group of copies however large it is. What
    still lies apart from the group's largest component, rarely much, is compared with all blocks.
    """
    links_of = lambda groups, *by: groups.groupBy(*by).applyInArrow(_compare_sets(least), "a long, b long")
    sizes = stored(sets.groupBy("root").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks")))
    large = small_side(sizes.where(F.col("blocks") > 1))
    if large.isEmpty():
        return links_of(sets, "root")
    links = links_of(sets.join(large, "root", "left_anti"), "root")
    dealt = sets.join(large, "root").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = stored(dealt)
    within = stored(links_of(dealt, "root", "block"))

    def components(known: DataFrame) -> DataFrame:
        found = connected_components(known).withColumnRenamed("root", "component").withColumnRenamed("node", "id")
        return dealt.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))

    first = components(within).groupBy("root", "component").agg(F.min("id").alias("id")).select("id")
    chosen = dealt.join(first, "id")
    if chosen.count() < dealt.count():
        within = stored(within.unionByName(_confirmed(chosen.select("root", "id", "shingles"), least)))
    parts = stored(components(within).select("root", "id", "component"))
    counts = parts.groupBy("root", "component").count()
    most = counts.groupBy("root").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    apart = parts.join(most, "root").where(F.col("component") != F.col("largest")).select("id")
    apart = stored(dealt.join(apart, "id").select("root", "id", "shingles", F.col("block").alias("part"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("block")
    columns = ["root", "id", "shingles", "block", "part"]
    across = dealt.join(apart.select("root", "part").distinct(), "root").select(*columns).where("block <> part")
    across = across.unionByName(apart.select("root", "id", "shingles", "part", every).where("block <> part").select(*columns))
    return links.unionByName(within).unionByName(links_of(across, "root", "block", "part"))


def near_copy_groups(docs: DataFrame, id: str, text: str, least: int = 75) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their common shingles are at least ``least`` hundredths of all
    (``least`` of 75 or more). ``component_id`` is the smallest id that links lead to, and the
    document with that id is kept. Null texts and texts without words have no shingles and are
    linked with nothing. ``id`` is a whole number; rows with equal ids are listed each, and a null
    id never stands for a group. Columns other than the two aren't kept.
    """
    profile = F.arrow_udf(_profiles, PROFILE)(text)
    rows = stored(docs.select(F.col(id).cast("long").alias("id"), profile.alias("p")).select("id", "p.*"))
    content = ["n", "one", "two"]
    full = rows.where("n > 0 AND id IS NOT NULL")
    sets = full.groupBy(*content).agg(F.min(F.struct("id", "bands", "sketch")).alias("first"), F.count("*").alias("copies"))
    sets = sets.select(*content, "copies", "first.*")
    sets = stored(sets)

    banded = sets.select(F.explode("bands").alias("band"), "id", "sketch")
    banded = banded.repartition("band").sortWithinPartitions("band")
    maybe = connected_components(banded.mapInArrow(_candidate_links, "a long, b long"))

    # Full sets of all that have a candidate, by group of candidates. Their number grows with the corpus.
    shingled = docs.select(F.col(id).cast("long").alias("node"), F.col(text).alias("text")).join(maybe.hint("merge"), "node")
    shingled = shingled.select(F.col("node").alias("id"), "root", F.arrow_udf(_shingles, "array<long>")("text").alias("shingles"))

    roots = connected_components(_confirmed(stored(shingled), least))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    members = roots.join(smallest, "root").select(F.col("node").alias("id"), "component_id")
    found = sets.select(*content, "copies", "id").join(small_side(members), "id", "left").where("copies > 1 OR component_id IS NOT NULL")
    found = found.select(*content, F.coalesce("component_id", "id").alias("component_id"))
    whole = rows.select("id", *content).join(small_side(found), content, "left")
    component = F.coalesce("component_id", "id")
    return whole.select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def document_near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")
