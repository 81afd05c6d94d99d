"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows become leaves, leaves of one tree are hashed in runs, and so on up to one root. Each
level is a pivot: conditional aggregates spread a parent's children over one column a slot.
All columns joined and hashed give the parent; all but a child's own column are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.frames import stored
from stayflow.operators.joins import small_side

#: Children of a node.
FANOUT = 8


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values in hex; a null gives ``-``, any other value its length in bytes, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree, from 0, and the tree's size ``n``.

    Leaves are dealt by ranges and numbered in each; the only totals are one row for a tree in a range.
    """
    order = ["tree", "key", "leaf"]
    at = F.monotonically_increasing_id()
    leaves = stored(leaves)  # dealing by ranges looks at them twice
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumn("range", F.spark_partition_id()).withColumn("at", at))
    parts = dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(before, F.lit(0)) - F.col("first")
    parts = parts.select("tree", "range", shift.alias("shift"), F.sum("rows").over(tree).alias("n"))
    placed = dealt.join(small_side(parts), ["tree", "range"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _joined(slots: list[Column]) -> Column:
    return F.concat(*(F.coalesce(s, F.lit("")) for s in slots)) if slots else F.lit("")


def _pivot(nodes: DataFrame, *values: str) -> DataFrame:
    """The parents of ``nodes``: per value one column a slot, and the parent's ``digest``. A tree's only node stays as it is."""
    slot = F.pmod("place", F.lit(FANOUT))
    spread = [F.max(F.when(slot == i, F.col(v))).alias(f"{v}{i}") for v in ("digest", *values) for i in range(FANOUT)]
    parents = nodes.groupBy("tree", "n", F.floor(F.col("place") / FANOUT).alias("place")).agg(*spread)
    whole = F.sha2(_joined([F.col(f"digest{i}") for i in range(FANOUT)]), 256)
    return parents.withColumn("digest", F.when(F.col("n") == 1, F.col("digest0")).otherwise(whole))


def _next(parents: DataFrame) -> DataFrame:
    return parents.select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"), "digest")


def _levels(first: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``first`` (a pivot of trees of at most ``most`` nodes), and the row of each tree's root."""
    levels, tasks = [first], first.rdd.getNumPartitions()
    while most > FANOUT:
        most, tasks = -(-most // FANOUT), max(1, tasks // FANOUT)
        levels.append(stored(_pivot(_next(levels[-1])).coalesce(tasks)))
    return levels, levels[-1].select("tree", "digest")


def _children(parents: DataFrame, above: DataFrame, *values: str) -> DataFrame:
    """The nodes below ``parents`` with the siblings on their way up, nearest first; ``above`` tells those of the parents."""
    slots = [F.col(f"digest{i}") for i in range(FANOUT)]

    def child(i: int) -> Column:
        around = F.struct(_joined(slots[:i]).alias("left"), _joined(slots[i + 1 :]).alias("right"))
        steps = F.when(F.col("n") == 1, F.col("steps")).otherwise(F.concat(F.array(around), F.col("steps")))
        own = [F.col(f"{v}{i}").alias(v) for v in values]
        return F.struct((F.col("place") * FANOUT + i).alias("place"), slots[i].alias("digest"), steps.alias("steps"), *own)

    below = parents.drop("digest").join(above, ["tree", "place"])
    carried = [c for c in above.columns if c not in ("place", "steps")]
    below = below.select(*carried, F.explode(F.array(*map(child, range(FANOUT)))).alias("child"))
    return below.select(*carried, "child.*").where("digest IS NOT NULL")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and the siblings on its way up lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def manifest(rows: DataFrame, tree: str, key: str, leaf: str, received: str) -> DataFrame:
    """Per row: ``tree``, ``key``, ``leaf``, ``subroot`` of its tree, ``root`` of all, ``proof_sha256``, ``folded_root``, ``verified``.

    ``leaf`` is the digest of the row as published, ``received`` that of the copy to check:
    ``folded_root`` is what the copy leads to with the published siblings, and ``verified`` whether
    that is the root. ``proof_sha256`` is the digest of those siblings, from leaf to root.

    Leaves of a tree ascend by ``key``, null first, then by digest, so repeated rows get a leaf each. Trees are
    ordered by name, null first; a list of their roots is small enough for one task. A table without rows gives
    none. Columns other than the four aren't kept.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.col(received).alias("received"))
    placed = _placed(leaves).withColumn("row", F.struct("key", "received")).withColumnRenamed("leaf", "digest")
    leaf_level = stored(_pivot(placed.drop("key", "received"), "row"))
    most = leaf_level.agg(F.max("n")).first()[0]
    levels, subroots = _levels(leaf_level, most or 0)

    subroots = stored(subroots.coalesce(1))
    everything = Window.partitionBy(F.lit(0))
    ranked = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(everything.orderBy("tree")) - 1).alias("place"), F.count("*").over(everything).alias("n"), "digest", F.col("tree").alias("name")
    )
    top_level = stored(_pivot(ranked, "name").coalesce(1))
    top_levels, root = _levels(top_level, subroots.count())

    above = root.select("tree", F.lit(0).cast("bigint").alias("place"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"), F.col("digest").alias("root"))
    for parents in reversed(top_levels[1:]):
        above = _children(parents, above).drop("digest")
    above = _children(top_levels[0], above, "name")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "steps", "root", F.col("digest").alias("subroot"))
    for parents in reversed(levels[1:]):
        above = small_side(_children(parents, above).drop("digest"))
    found = _children(levels[0], above, "row")

    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    end = folded(F.col("row.received"), F.col("steps"))
    found = found.select(
        F.expr("IF(tree = '', NULL, substring(tree, 2))").alias("tree"), "row.key", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), end.alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
