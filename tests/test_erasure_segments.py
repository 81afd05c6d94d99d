"""Erasing inactive users, segments of users, and the table of all searches."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayflow.plans import erasure, segments
from stayflow.plans.topics import typed_messages_job
from stayflow.plans.warehouse import build_warehouse, merged_sources, read_warehouse
from stayflow.schema import SEARCH_FIELDS, SEARCH_SCHEMA
from stayflow.sources.tables import read_searches, read_table
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_takes_all_traces_and_nothing_else(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    own = {erasure.OWNER: F.col("user_id"), erasure.SEEN: F.col("date_time")}
    documents = read_table(spark, tables, "index_documents")
    stores = {"log": read_searches(spark, tables).withColumns(own), "archive": typed_messages_job(spark, tables).withColumns(own),
              "index": erasure.traced_documents(documents)}
    assert rows_of_spark(stores["index"].select(*documents.columns)) == rows_of_spark(documents)
    seen, traces = {}, Counter()
    for name, rows in stores.items():
        for user, at in rows.select(erasure.OWNER, erasure.SEEN).collect():
            traces[user, name] += 1
            if user is not None and at is not None:
                seen[user] = max(at, seen.get(user, at))
    gone = {u for u, at in seen.items() if max(seen.values()) - at > dt.timedelta(365)}
    assert gone
    found = erasure.erase_inactive_users(stores, f"{scratch}/first").collect()
    assert {tuple(r) for r in found} == {(u, seen[u], *(traces[u, name] for name in stores)) for u in gone}
    assert len(found) == len(gone)
    for name, rows in stores.items():
        kept = rows.where(~F.coalesce(F.col(erasure.OWNER).isin(gone), F.lit(False))).drop(erasure.OWNER, erasure.SEEN)
        assert rows_of_spark(spark.read.parquet(f"{scratch}/first/{name}")) == rows_of_spark(kept)
    again = {"log": spark.read.parquet(f"{scratch}/first/log").withColumns(own),
             "archive": spark.read.parquet(f"{scratch}/first/archive").withColumns(own),
             "index": erasure.traced_documents(spark.read.parquet(f"{scratch}/first/index"))}
    assert erasure.erase_inactive_users(again, f"{scratch}/second").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_closer_than_a_plain_division(spark, data_root, folder, scratch):
    searches = read_searches(spark, f"{data_root}/{folder}")
    found = {r.user_id: r.segment for r in segments.user_segments(searches, f"{scratch}/s").collect()}
    users = {r.user_id: tuple(r[f] for f in segments.FEATURES) for r in spark.read.parquet(f"{scratch}/s/users").collect()}
    assert found.keys() == users.keys() and set(found.values()) <= set(range(8))

    def spread(group_of):
        groups = {}
        for user, at in users.items():
            groups.setdefault(group_of(user), []).append(at)
        means = {g: [sum(x) / len(rows) for x in zip(*rows)] for g, rows in groups.items()}
        return sum((x - m) ** 2 for g, rows in groups.items() for row in rows for x, m in zip(row, means[g]))

    own, plain = spread(found.get), spread(lambda u: tuple(x > 0 for x in users[u][:3]))
    assert own <= 0.85 * plain, own / plain
    assert sum(r.users for r in spark.read.parquet(f"{scratch}/s/segments").collect()) == len(users)


def test_features_that_are_constant_or_missing_count_as_zero(spark, scratch):
    rows = spark.createDataFrame([(1, 0.1, None), (2, 0.1, 2.0), (3, 0.1, 4.0)], "user_id int, same double, known double")
    found = segments.standardised(rows, ["same", "known"]).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(1, 0, 0), (2, 0, -1), (3, 0, 1)]
    assert segments.user_segments(spark.createDataFrame([], SEARCH_SCHEMA), f"{scratch}/none").count() == 0


def test_searches_of_several_sources_are_kept_once(spark, scratch):
    def rows(*users):
        made = [{"user_id": u, "date_time": dt.datetime(2014, 1 + u, 3)} if u else {} for u in users]
        return spark.createDataFrame([tuple(r.get(f) for f in SEARCH_FIELDS) for r in made], SEARCH_SCHEMA)

    sources = {"files": rows(2, 2, 0), "exports": rows(1, 2), "topic": rows(0, 3, 1)}
    want = {(1, "exports", dt.date(2014, 2, 1)), (2, "files", dt.date(2014, 3, 1)), (3, "topic", dt.date(2014, 4, 1))}
    take = lambda df: sorted(tuple(r) for r in df.select("user_id", "source", "month").collect())
    assert take(merged_sources(sources)) == sorted(want)
    build_warehouse(sources, f"{scratch}/table")
    build_warehouse(sources, f"{scratch}/table")
    assert take(read_warehouse(spark, f"{scratch}/table")) == sorted(want)
    build_warehouse({"topic": rows(3)}, f"{scratch}/table")
    assert take(read_warehouse(spark, f"{scratch}/table")) == [(3, "topic", dt.date(2014, 4, 1))]
