"""Correctness when one key holds a large share of the rows (made-up rows)."""

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from stayflow.operators.ordered import max_before
from stayflow.operators.sampling import one_percent_with_floor, stratified_sample
from stayflow.operators.sessions import sessionize
from tests.test_traffic import brute_sessions


def test_hot_user_sessions(spark):
    rnd = random.Random(3)
    base = dt.datetime(2014, 1, 1)
    rows = [(1, base + dt.timedelta(seconds=rnd.randint(0, 20 * 86400))) for _ in range(3000)]
    rows += [(u, base + dt.timedelta(seconds=rnd.randint(0, 20 * 86400))) for u in range(2, 60) for _ in range(40)]
    rows += [(1, rows[0][1])] * 5  # repeated instants of the hot user
    df = spark.createDataFrame(rows, "user_id int, date_time timestamp").repartition(7)
    got = sorted(tuple(r) for r in sessionize(df, "user_id", "date_time", 1800, {"n": F.lit(1)}).collect())
    assert got == brute_sessions(rows, 1800)


def test_hot_stratum_sample(spark):
    rows = [(0, i) for i in range(5000)] + [(c, i) for c in range(1, 30) for i in range(c * 7)] + [(None, i) for i in range(13)]
    df = spark.createDataFrame(rows, "s int, i int").repartition(5)
    got = stratified_sample(df, "s", one_percent_with_floor(), 11, rows_per_bucket=97).collect()
    drawn = Counter(r.s for r in got)
    sizes = Counter(s for s, _ in rows)
    assert all(drawn[s] == max(math.ceil(0.01 * n), min(n, 10)) for s, n in sizes.items())
    assert len({(r.s, r.i) for r in got}) == len(got)


def test_hot_partition_running_max(spark):
    rnd = random.Random(5)
    rows = [(0, o, rnd.randint(0, 10_000)) for o in range(4000)] + [(p, o, rnd.randint(0, 10_000)) for p in range(1, 4) for o in range(50)]
    df = spark.createDataFrame(rows, "p int, o long, v int")
    got = {(r.p, r.o): r.m for r in max_before(df, ["p"], "o", "v", "m", block_size=64).collect()}
    best = {}
    for p, o, v in sorted(rows):
        assert got[(p, o)] == best.get(p)
        best[p] = v if p not in best else max(best[p], v)
