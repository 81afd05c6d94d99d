"""Dividing a corpus into shards of near-equal size by sampled splitters.

Keys drawn with a chance in proportion to their row's size give the boundaries
of ranges that hold similar amounts of data. A key that fills a range has one of its
own, whose rows are subdivided; other ranges that come out overfull are subdivided by
key. Every range is then small enough to be
ordered by itself, and running totals over ranges and rows place each row.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm.frames import stored
from stayflow.sources.tables import read_table

#: Ranges grow with the table up to this number; sampled keys per range.
MAX_RANGES, ROWS_PER_RANGE, KEYS_PER_RANGE = 4096, 1_000_000, 32
#: A row of more than this share of a shard is placed by itself, before the ranges.
LARGE_SHARE = 64


def _below(bounds: list[int], value: Column) -> Column:
    """How many sorted bounds are at most ``value``; long lists are searched in two steps."""
    count = lambda array: F.size(F.filter(array, lambda b: b <= value))
    array = lambda part: F.array(*map(F.lit, part)).cast("array<bigint>")
    if len(bounds) <= 64:
        return count(array(bounds))
    step = 64
    parts = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    block = count(array([p[0] for p in parts[1:]]))
    return block * step + count(F.element_at(F.array(*map(array, parts)), block + 1))


def _place_large(large: DataFrame, shards: int, room: int) -> DataFrame:
    """Deal the largest rows: each key's together to the least filled shard while they fit into its ``room``, then
    the rest one by one, largest first.

    There are fewer than ``shards * LARGE_SHARE`` such rows in any table.
    """
    by_size = Window.orderBy(F.desc("together"), "key")
    ranked = large.withColumn("together", F.sum("size").over(Window.partitionBy("key"))).withColumn("group", F.dense_rank().over(by_size))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("size"), "key", "tie")))

    def deal(sizes: Column, start: Column, most: int | None) -> Column:
        """Shard of each size in turn, -1 if it is too much for all of them, and what the shards hold in the end."""

        def add(state: Column, size: Column) -> Column:
            loads = state["loads"]
            least = F.array_position(loads, F.array_min(loads)).cast("int")
            at = least if most is None else F.when(F.array_min(loads) + size <= most, least).otherwise(0)
            filled = F.transform(loads, lambda x, i: F.when(i + 1 == at, x + size).otherwise(x))
            return F.struct(filled.alias("loads"), F.array_append(state["chosen"], at - 1).alias("chosen"))

        return F.aggregate(sizes, F.struct(start.alias("loads"), F.array().cast("array<int>").alias("chosen")), add)

    sizes = lambda order, size: F.transform(F.array_sort(F.collect_set(F.struct(order, F.col(size).alias("size")))), lambda x: x["size"])
    none = F.array_repeat(F.lit(0).cast("bigint"), shards)
    groups = ranked.agg(deal(sizes("group", "together"), none, room).alias("plan"))
    ranked = ranked.join(F.broadcast(groups)).withColumn("shard", F.element_at("plan.chosen", F.col("group")))
    whole, apart = ranked.where("shard >= 0"), ranked.where("shard < 0")
    apart = apart.withColumn("turn", F.row_number().over(Window.orderBy("rank")))
    rest = apart.agg(deal(sizes("turn", "size"), F.first("plan.loads"), None).alias("rest"))
    apart = apart.join(F.broadcast(rest)).withColumn("shard", F.element_at("rest.chosen", F.col("turn")))
    placed = whole.unionByName(apart.select(*whole.columns))
    slot = F.row_number().over(Window.partitionBy("shard").orderBy("group", "rank")) - 1
    return placed.select(*large.columns, "shard", slot.cast("bigint").alias("slot"))


def shard_by_size(rows: DataFrame, shards: int, size: str, key: str, tie: str) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless within the shard, from 0) to every row.

    ``size`` and ``key`` are whole numbers, ``size`` positive. Shards differ by about one
    small row; rows with equal keys share a shard unless one ends among them or has no room for all, and large
    and small ones each lie next to each other in it. ``tie`` orders rows of one key. A null key or tie sorts first, repeated rows
    each get a place, and an empty table stays empty. Columns other than the three aren't kept.
    """
    rows = stored(rows.select(F.col(size).alias("size"), F.col(key).alias("key"), F.col(tie).alias("tie")))
    total, count, positive = rows.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.count("*"), F.coalesce(F.min("size") > 0, F.lit(True))
    ).first()
    if not positive:
        raise ValueError("sizes must be positive")
    limit = total // (shards * LARGE_SHARE)
    large = stored(_place_large(rows.where(F.col("size") > limit), shards, total // shards))
    taken = {r["shard"]: (r["bytes"], r["n"]) for r in large.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    small = rows.where(F.col("size") <= limit)
    rest = total - sum(b for b, _ in taken.values())

    # Boundaries: a row is drawn the likelier the larger it is, so equal steps in the sample are equal sizes.
    ranges = min(MAX_RANGES, max(4 * shards, count // ROWS_PER_RANGE))
    chance = (F.pmod(F.xxhash64("key", "tie", "size"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    drawn = small.orderBy(-F.log(chance) / F.col("size")).limit(ranges * KEYS_PER_RANGE)
    keys = sorted(r["key"] for r in drawn.select("key").collect() if r["key"] is not None)
    bounds = {keys[len(keys) * i // ranges] for i in range(1, ranges)} if keys else set()
    hot = [k for k, n in Counter(keys).items() if n > 1 and n * ranges >= len(keys)]
    bounds = sorted(bounds.union(hot, (k + 1 for k in hot if k + 1 < 1 << 63)))
    small = small.withColumn("range", F.when(F.col("key").isNull(), -1).otherwise(_below(bounds, F.col("key"))))

    # Overfull ranges are cut by key, so that equal keys stay together. The rows of a range with a single key are
    # cut by their hash, so that they don't land in one task.
    fair = max(1, rest // ranges)
    single = F.min("key").eqNullSafe(F.max("key"))
    weights = small.groupBy("range").agg(F.sum("size").alias("bytes"), single.alias("single"))
    cuts = weights.select("range", "single", F.when(F.col("bytes") > 2 * fair, F.ceil(F.col("bytes") / fair)).otherwise(1).alias("cuts"))
    small = small.join(F.broadcast(cuts), "range")
    by = F.when(F.col("single"), F.xxhash64("tie", "size", "key")).otherwise(F.xxhash64("key"))
    small = small.withColumn("cut", F.pmod(by, F.col("cuts"))).drop("cuts", "single")
    small = stored(small)

    # Running totals: over ranges (a short list), then over the rows of each range.
    before = Window.orderBy("range", "cut").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small.groupBy("range", "cut").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    offsets = offsets.select(
        "range",
        "cut",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "cut").orderBy("key", "tie", "size")
    so_far = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    # Each shard gets what the large rows left of its fair part.
    room = [max(0, total // shards - taken.get(s, (0, 0))[0]) for s in range(shards)]
    ends = [rest * sum(room[: s + 1]) // max(1, sum(room)) for s in range(shards - 1)]
    small = small.withColumn("so_far", so_far).withColumn("place", F.row_number().over(inside))
    small = small.join(F.broadcast(offsets), ["range", "cut"])
    middle = F.col("bytes_before") + F.col("so_far") - F.ceil(F.col("size") / 2)
    small = small.select(
        "size", "key", "tie", _below(ends, middle).alias("shard"), (F.col("rows_before") + F.col("place")).alias("place")
    )
    small = stored(small)
    firsts = {r["shard"]: r["first"] for r in small.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    shift = F.array(*(F.lit(taken.get(s, (0, 0))[1] - firsts.get(s, 0)) for s in range(shards))).cast("array<bigint>")
    small = small.withColumn("slot", F.col("place") + F.element_at(shift, F.col("shard") + 1)).drop("place")
    return small.unionByName(large)


def document_shards_job(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """All documents in shards of near-equal bytes; equal texts lie next to each other."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_by_size(rows, shards, "size", "text_crc32", "doc_id")
    return placed.select(
        F.col("tie").alias("doc_id"),
        "size",
        F.col("key").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
