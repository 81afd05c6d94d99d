"""The tree of opening turns against plain counting. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stayflow.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """conversations: {id: [(role, text), ...]}."""
    nodes = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    rows = []
    for node, members in nodes.items():
        below = [v for v in nodes if v[: len(node)] == node]
        parents = {v[:-1] for v in nodes if v}
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        saved = sum((len(nodes[v]) - 1) * len(v[-1][1]) for v in below if v)
        rows.append((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), sum(len(v) == len(node) + 1 for v in below),
            sum(v not in parents for v in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def invented(n, rng):
    said = [("user", "hello"), ("user", "hé 🙂"), ("assistant", "yes"), ("assistant", ""), ("", "yes"), ("user", "x" * 500)]
    conversations = {}
    for i in range(n):
        base = conversations[rng.choice(list(conversations))] if i and rng.random() < 0.6 else []
        conversations[i * 3] = base[: rng.randint(0, 6)] + [rng.choice(said) for _ in range(rng.randint(0, 3))]
    hot = [("user", "hello"), ("assistant", "yes"), ("user", "hello")]
    return conversations | {10_000 + i: hot for i in range(n // 2)}


@pytest.mark.parametrize("n, batch", [(1, 10_000), (120, 10_000), (120, 7), (120, 1)])
def test_tree_equals_plain_counting(spark, n, batch):
    conversations = invented(n, random.Random(n))
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, t or None, role, text) for c, t, role, text in rows]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("x")).repartition(6)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = prefix_tree(table, "conv_id", "turn", "role", "text", members).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted((tuple(r) for r in found), key=str) == expected(conversations)


def test_odd_turns(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, None, None), (None, 1, "user", "a"), (2, 5, None, ""), (2, 7, "user", "a")]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), "conv_id", "turn", "role", "text").collect()
    assert sorted((tuple(r) for r in found), key=str) == expected({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")]})
    none = prefix_tree(spark.createDataFrame([], SCHEMA), "conv_id", "turn", "role", "text")
    assert none.count() == 0
