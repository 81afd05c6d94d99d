"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.frames import stored
from stayflow.llm.words import mix

#: Links that one task joins; a graph of no more is done in one step.
LINKS_PER_TASK = 500_000


def _join_within(turn: int):
    """Components of the links that one task holds; of each, the node that a random order puts first is the root."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
        if not links:
            return
        nodes, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
        parents = list(range(len(nodes)))

        def top(x: int) -> int:
            while parents[x] != x:
                parents[x] = x = parents[parents[x]]
            return x

        for a, b in ends.reshape(2, -1).T.tolist():
            parents[top(a)] = top(b)
        tops = np.array([top(x) for x in range(len(nodes))])
        order = np.lexsort((mix(nodes.view(np.uint64) + np.uint64(turn)), tops))
        _, first = np.unique(tops[order], return_index=True)
        roots = np.empty(len(nodes), np.int64)
        roots[tops[order][first]] = nodes[order][first]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots[tops])], names=["node", "root"])

    return join


def connected_components(links: DataFrame, turn: int = 0) -> DataFrame:
    """Label the ends of links (whole-number columns ``a`` and ``b``) with a root that only their component has.

    Returns ``node`` and ``root``. Every task joins the links it holds. Where a node got several
    roots, these are linked and joined in the same way, a much smaller graph each time. A node with very
    many links has them in many tasks. Repeated links and links of a node to itself do no harm.
    """
    links = stored(links.select("a", "b"))
    tasks = -(-links.count() // LINKS_PER_TASK)
    found = links.coalesce(max(1, tasks)).mapInArrow(_join_within(turn), "node long, root long")
    if tasks <= 1:
        return stored(found)
    found = stored(found.groupBy("node").agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")))
    split = found.where(F.size("roots") > 1).select(F.col("root").alias("a"), F.explode("roots").alias("b")).where("a <> b")
    above = connected_components(split, turn + 1).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return found.drop("roots").join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
