"""Outputs that several streams and loads write to."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import types as T

from stayflow.sinks import epochs
from stayflow.sinks.epochs import current_version, latest_by, read_epochs, read_latest, write_epoch
from stayflow.sinks.index import IndexMapping, IndexSink
from stayflow.streaming import run_to_end
from stayflow.streaming.indexing import write_documents

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows(spark, *given):
    return spark.createDataFrame(list(given), SCHEMA)


def stored(df):
    return sorted((r.k, r.v) for r in df.collect())


def stream(spark, folder, checkpoint, write):
    reader = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)
    return reader.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def test_writers_take_turns(spark, scratch):
    """Two streams with new data each time, and a load in between: everything stays."""
    sink = IndexSink(root=scratch)
    for turn in range(2):
        for name in ("one", "two"):
            rows(spark, (turn, name)).coalesce(1).write.mode("append").parquet(f"{scratch}/in-{name}")
            run_to_end(stream(spark, f"{scratch}/in-{name}", f"{scratch}/log-{name}", lambda b, e: sink.write_batch(b, e, "shared")))
        write_documents(sink, rows(spark, (turn, "load")), "shared")
    assert stored(sink.read(spark, "shared", SCHEMA)) == [(t, n) for t in range(2) for n in ("load", "one", "two")]


def test_writers_at_the_same_time(spark, scratch):
    def load(i):
        write_epoch(rows(spark, (i, "x")), -1, f"{scratch}/out")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(load, range(16)))
    assert stored(read_epochs(spark, f"{scratch}/out", SCHEMA)) == [(i, "x") for i in range(16)]
    assert current_version(spark, f"{scratch}/out").number == 16


def test_a_retried_batch_is_written_once(spark, scratch):
    for attempt in ("first", "again"):
        write_epoch(rows(spark, (1, attempt)), 0, f"{scratch}/out")
    assert stored(read_epochs(spark, f"{scratch}/out", SCHEMA)) == [(1, "first")]


def test_parts_of_a_failed_batch_do_not_count(spark, scratch):
    write_epoch(rows(spark, (1, "kept")), 0, f"{scratch}/out")
    rows(spark, (2, "half a batch")).write.parquet(f"{scratch}/out/data/_part=lost")
    assert stored(read_epochs(spark, f"{scratch}/out", SCHEMA)) == [(1, "kept")]


def test_merged_parts_read_alike(spark, scratch, monkeypatch):
    monkeypatch.setattr(epochs, "MERGED_PARTS", 3)
    given = [((i * i) % 5 or None, str(i)) for i in range(11)]
    for i, row in enumerate(given):
        write_epoch(rows(spark, row), i, f"{scratch}/all")
        write_epoch(rows(spark, row), i, f"{scratch}/latest", latest_by("k"))
    for name in ("all", "latest"):
        assert [merges for _, merges, _ in current_version(spark, f"{scratch}/{name}").parts] == [2, 0, 0]
    assert Counter(tuple(r)[:2] for r in read_epochs(spark, f"{scratch}/all", SCHEMA).collect()) == Counter(given)
    latest = read_latest(spark, f"{scratch}/latest", SCHEMA, ["k"]).collect()
    assert Counter(map(tuple, latest)) == Counter({k: (k, v) for k, v in given}.values())


def test_the_latest_batch_of_a_key_keeps_all_its_rows(spark, scratch):
    batches = [[(1, "a"), (None, "b"), (2, "c")], [(1, "d"), (1, "d"), (1, None)], [(None, "e"), (None, "f")]]
    for i, batch in enumerate(batches):
        write_epoch(rows(spark, *batch), i, f"{scratch}/out")
    found = read_latest(spark, f"{scratch}/out", SCHEMA, ["k"])
    assert Counter(map(tuple, found.collect())) == Counter([(2, "c"), *batches[1], *batches[2]])
    assert read_latest(spark, f"{scratch}/none", SCHEMA, ["k"]).count() == 0


def test_documents_are_shuffled_once_to_find_the_last_of_each_id(spark, scratch):
    sink = IndexSink(root=scratch)
    for text in ("first", "last"):
        sink.write_batch(rows(spark, (1, text)), -1, "index", id_column="k")
    found = sink.read(spark, "index", T.StructType(SCHEMA.fields[1:]))
    assert [r.v for r in found.collect()] == ["last"]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_an_index_keeps_documents_without_ids_and_the_last_of_each_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(epochs, "MERGED_PARTS", 2)
    sink = IndexSink(root=scratch)
    for i in range(5):
        sink.write_batch(rows(spark, (i % 2, f"id {i}")), -1, "mixed", id_column="k")
        sink.write_batch(rows(spark, (i, "no id")).select("v"), -1, "mixed")
    found = sink.read(spark, "mixed", T.StructType(SCHEMA.fields[1:]), id_column="id")
    assert Counter((r.id, r.v) for r in found.collect()) == {(None, "no id"): 5, ("0", "id 4"): 1, ("1", "id 3"): 1}


def test_an_index_is_created_once_with_its_mapping(spark, scratch):
    sink, strict = IndexSink(root=scratch), IndexMapping(ignore_malformed=False)
    sink.create(spark, "dated", strict)
    sink.create(spark, "dated", strict)
    assert sink.mapping(spark, "dated") == strict and sink.read(spark, "dated", SCHEMA).count() == 0
    with pytest.raises(RuntimeError):
        sink.create(spark, "dated", IndexMapping())
    write_documents(sink, rows(spark, (1, "x")), "plain")
    with pytest.raises(RuntimeError):
        sink.create(spark, "plain", strict)
    assert strict.request()["settings"]["index.mapping.ignore_malformed"] is False
