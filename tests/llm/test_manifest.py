"""The dataset manifest against plain hashing, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stayflow.llm.manifest import manifest, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of digests and, per leaf, the siblings left and right of it at every level."""
    paths, at = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs, held = [nodes[i : i + 8] for i in range(0, len(nodes), 8)], []
        for r, run in enumerate(runs):
            for i in range(len(run)):
                for leaf in at[8 * r + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            held.append([x for part in at[8 * r : 8 * r + len(run)] for x in part])
        nodes, at = [digest("".join(run)) for run in runs], held
    return nodes[0], paths


def expected(rows):
    """rows: (id, text, lang, received text)."""
    langs = sorted({lang for _, _, lang, _ in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[0], r[1])))
        trees[lang] = own, *tree([leaf_of(r[0], r[1]) for r in own])
    root, tops = tree([trees[lang][1] for lang in langs])
    found = []
    for lang, top in zip(langs, tops):
        own, subroot, paths = trees[lang]
        for (i, text, _, received), path in zip(own, paths):
            node = leaf_of(i, received)
            for left, right in path + top:
                node = digest(left + node + right)
            found.append((i, leaf_of(i, text), subroot, root, digest("".join(a + b for a, b in path + top)), node, node == root))
    return sorted(found, key=str)


def rows_with_odd_ones(n):
    rows = [(i * 7 % 1009, f"Text {i}", ["de", "en", "en", "é", None, "zh", "en"][i % 7], f"Text {i}") for i in range(n)]
    rows += [(5000, "Ä" * 20_000, "one", "Ä" * 20_000), (5001, None, "en", None), (5002, "", "en", " "), (None, "x", "en", "x"), (3, "twice", "de", "twice"), (3, "twice", "de", "twice")]
    return [(i, t, lang, "changed" if i and i % 5 == 0 else r) for i, t, lang, r in rows]


@pytest.mark.parametrize("n", [0, 7, 700])
def test_manifest_equals_plain_hashing(spark, n):
    rows = rows_with_odd_ones(n)
    table = spark.createDataFrame(rows, "id long, text string, lang string, received string").repartition(5)
    table = table.select("lang", "id", row_digest("id", "text").alias("leaf"), row_digest("id", "received").alias("received"), F.lit(1).alias("place"))
    found = manifest(table, "lang", "id", "leaf", "received").drop("tree").collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows)


def test_a_lone_row_is_the_root(spark):
    one = spark.createDataFrame([("en", 1, "ab", "cd")], "lang string, id long, leaf string, received string")
    row = manifest(one, "lang", "id", "leaf", "received").first()
    assert (row.tree, row.root, row.subroot, row.folded_root, row.verified, row.proof_sha256) == ("en", "ab", "ab", "cd", False, digest(""))
    assert manifest(one.limit(0), "lang", "id", "leaf", "received").count() == 0
