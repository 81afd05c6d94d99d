import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayflow.operators import sampling
from stayflow.operators.sampling import one_percent_with_floor, stratified_sample
from stayflow.operators.sketches import misra_gries
from stayflow.plans import approximate as AP
from stayflow.plans.indexing import index_topic_reconciliation_job
from stayflow.schema import HOTEL_KEY, SEARCH_FIELDS
from stayflow.sources.tables import read_searches
from tests.oracle import duck, norm

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {tuple(r[:3]): (r[3], r[4]) for r in duck(tables).execute(
        "SELECT hotel_continent, hotel_country, hotel_market, count(*), count(DISTINCT user_id) "
        "FROM hotel_searches GROUP BY ALL").fetchall()}
    got = {tuple(r[:3]): (r[3], r[4]) for r in AP.approx_distinct_users_per_hotel_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    big_ok = big = 0
    for k, (rows, users) in exact.items():
        assert got[k][0] == rows
        err = abs(got[k][1] - users)
        assert err <= 0.25 * users
        if users >= 100:
            big += 1
            big_ok += err <= 0.10 * users
    assert big_ok >= 0.95 * big


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_bracket_targets(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    values = {}
    for c, d in duck(tables).execute("SELECT hotel_country, orig_destination_distance FROM hotel_searches "
                                     "WHERE hotel_country IS NOT NULL AND orig_destination_distance IS NOT NULL").fetchall():
        values.setdefault(c, []).append(d)
    got = AP.approx_distance_quantiles_by_country_job(spark, tables).collect()
    assert {r.hotel_country for r in got} == set(values)
    for r in got:
        vs = values[r.hotel_country]
        assert r.rows_with_distance == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            below = sum(x < v for x in vs) / len(vs)
            upto = sum(x <= v for x in vs) / len(vs)
            assert below - 0.01 <= q <= upto + 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {tuple(r[:3]): r[3] for r in duck(tables).execute(
        "SELECT hotel_continent, hotel_country, hotel_market, count(*) FROM hotel_searches GROUP BY ALL").fetchall()}
    n = sum(exact.values())
    got = {tuple(r[:3]): r[3] for r in AP.approx_heavy_hitter_hotels_job(spark, tables).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.005 * n


def test_misra_gries_bound_with_tiny_capacity(spark, sf001):
    searches = read_searches(spark, sf001).repartition(7)
    exact = {tuple(r[:3]): r[3] for r in searches.groupBy(*HOTEL_KEY).count().collect()}
    n = sum(exact.values())
    got = misra_gries(searches, HOTEL_KEY, 20).collect()
    assert len(got) <= 20 and all(r.rows == n for r in got)
    for r in got:
        assert 0 < r.est_count <= exact[tuple(r[:3])] and exact[tuple(r[:3])] - r.est_count <= n / 21
    for k, c in exact.items():
        if c > n / 21:
            assert k in {tuple(r[:3]) for r in got}


@pytest.mark.parametrize("bucket", [100_000, 7])
@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_exact_sizes(spark, data_root, folder, bucket):
    tables = f"{data_root}/{folder}"
    searches = read_searches(spark, tables)
    sample = stratified_sample(searches, "hotel_country", one_percent_with_floor(), 7, rows_per_bucket=bucket)
    rows = Counter(tuple(norm(x) for x in r) for r in sample.collect())
    source = Counter(tuple(norm(x) for x in r) for r in searches.collect())
    assert not (rows - source)
    sizes = Counter(r[SEARCH_FIELDS.index("hotel_country")] for r in source.elements())
    drawn = Counter(r[SEARCH_FIELDS.index("hotel_country")] for r in rows.elements())
    for c, n in sizes.items():
        assert drawn[c] == max(math.ceil(0.01 * n), min(n, 10))
    again = Counter(tuple(norm(x) for x in r) for r in stratified_sample(
        searches.repartition(13, "user_id"), "hotel_country", one_percent_with_floor(), 7, rows_per_bucket=bucket).collect())
    assert again == rows


def test_equal_rows_are_drawn_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(sampling, "RUN", 7)
    rows = spark.range(2000).select(F.lit(1).alias("s"), F.when(F.col("id") < 1000, F.col("id")).alias("a"), F.lit(None).cast("long").alias("b"))
    swapped = spark.range(1000).select(F.lit(1).alias("s"), F.lit(None).cast("long").alias("a"), F.col("id").alias("b"))
    found = stratified_sample(rows.unionByName(swapped), "s", lambda n: n / 10, 3, rows_per_bucket=500).collect()
    copies = sum(r.a is None and r.b is None for r in found)
    assert len(found) == 300 and 65 < copies < 135 and len({r for r in found if r.a is not None or r.b is not None}) == 300 - copies


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)

    def fields(text):
        try:
            obj = json.loads(text)
        except Exception:
            return (None,) * 24
        if not isinstance(obj, dict):
            return (None,) * 24
        out = []
        for f in SEARCH_FIELDS:
            v = obj.get(f)
            if v is None or isinstance(v, str):
                out.append(v)
            elif isinstance(v, bool):
                out.append("true" if v else "false")
            else:
                out.append(json.dumps(v, separators=(",", ":")))
        return tuple(out)

    docs = {d: fields(s) for d, s in con.execute(
        "SELECT doc_id, source FROM index_documents WHERE index_name = 'hotel-searches'").fetchall()}
    recs = {}
    for t, p, o, v in con.execute("SELECT topic, \"partition\", \"offset\", value FROM topic_records "
                                  "WHERE topic = 'hotel-searches'").fetchall():
        recs[f"{t}-{p}-{o}"] = fields(None if v is None else bytes(v).decode("utf-8", "replace"))
    want = {}
    for k in recs.keys() - docs.keys():
        want[k] = "missing"
    for k in docs.keys() - recs.keys():
        want[k] = "stale"
    for k in docs.keys() & recs.keys():
        if docs[k] != recs[k]:
            want[k] = "changed"
    got = {r.doc_id: r.status for r in index_topic_reconciliation_job(spark, tables).collect()}
    assert got == want
