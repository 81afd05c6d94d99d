"""Balanced sampling on made-up sources."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stayflow.llm import mixing
from stayflow.llm.mixing import _settle_largest, fly, land, mixed, source_targets


def plain_targets(sources, share, most):
    """Share out by weight, cap, and share the excess again until no target is above its limit."""
    total, full = share * sum(s for s, _ in sources.values()), {}
    while True:
        rest = {k: w for k, (s, w) in sources.items() if k not in full}
        level = (total - sum(full.values())) / max(1e-12, sum(rest.values()))
        above = {k for k, w in rest.items() if level * w > most * sources[k][0]}
        if not above:
            return full | {k: level * w for k, w in rest.items()}
        full |= {k: most * sources[k][0] for k in above}


@pytest.mark.parametrize("share", [0.4, 1.5, 2.0])
def test_targets_equal_repeated_sharing(spark, share):
    sources = {"a": (100, 3), "b": (5000, 1), "c": (10, 2), "d": (0, 3), "e": (900, 1)}
    table = spark.createDataFrame([(k, s, w) for k, (s, w) in sources.items()], "source string, size long, weight int")
    found = {r.source: r.target for r in source_targets(table, share, 2).collect()}
    assert found == pytest.approx(plain_targets(sources, share, 2))


def test_a_flight_keeps_both_sums():
    rng = random.Random(3)
    sizes = [float(rng.choice([0, 5, 5, rng.randint(1, 900)])) for _ in range(500)]
    chances = [0.37] * 500
    fly(sizes, chances, [rng.random() for _ in sizes])
    assert sum(0 < c < 1 for c in chances) <= 2
    assert sum(chances) == pytest.approx(0.37 * 500)
    assert sum(c * s for c, s in zip(chances, sizes)) == pytest.approx(0.37 * sum(sizes))
    land(sizes, chances)
    assert set(chances) == {0.0, 1.0}


def test_the_largest_are_settled_first_and_made_up_for():
    rng = random.Random(6)
    sizes = sorted((float(rng.randint(1, 2000)) for _ in range(60)), reverse=True)
    for chance in (0.1, 0.5, 0.83):
        chances = [chance] * 60
        draws = [rng.random() for _ in sizes]
        _settle_largest(sizes, chances, draws)
        assert sum(c * s for c, s in zip(chances, sizes)) == pytest.approx(chance * sum(sizes)) and sum(chances) == pytest.approx(chance * 60)
        assert sum(c in (0.0, 1.0) for c in chances) >= 25


def test_chances_are_kept_on_average():
    rng, hits = random.Random(4), [0] * 6
    for _ in range(4000):
        chances = [0.25] * 6
        fly([1, 2, 3, 5, 8, 13], chances, [rng.random() for _ in range(6)])
        hits = [h + c for h, c in zip(hits, chances)]
    assert all(abs(h / 4000 - 0.25) < 0.03 for h in hits)


@pytest.mark.parametrize("block", [4096, 50])
def test_mix_meets_its_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    rng = random.Random(5)
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", rng.randint(0, 60)) for i in range(3000)]
    rows += [(5000, "hot", 20_000), (5001, None, None), (5002, None, 40), (5002, None, 40), (None, "hot", 3), (5003, "empty", 0)]
    table = spark.createDataFrame(rows, "id long, source string, size int").withColumn("target", F.lit("x"))
    weight = F.when(F.col("source") == "hot", 3).otherwise(1)
    found = mixed(table.repartition(4), "id", "source", "size", weight, share=0.8).collect()
    assert sorted(((r.id, r.source, r["size"]) for r in found), key=str) == sorted(((i, s, n or 0) for i, s, n in rows), key=str)
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert targets == pytest.approx(plain_targets({s: (n, 3 if s == "hot" else 1) for s, n in sizes.items()}, 0.8, 2))
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    again = mixed(table.repartition(7), "id", "source", "size", weight, share=0.8).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixed(table.limit(0), "id", "source", "size", weight).count() == 0
