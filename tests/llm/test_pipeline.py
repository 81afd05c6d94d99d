"""The stages of the corpus pipeline on made-up documents with odd ones among them.

Credentials and insults in these texts are invented for the tests.
"""

import os
import random

import pytest

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
rng = random.Random(9)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(500)]
prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
ITEM, COPY, SECRET = prose(60), prose(100), 'key: "a"\npassword = hunter2hunter2'


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of documents, labels and benchmark items."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(80) + (" moron scum idiot" if i % 5 == 0 else "") for i in range(400)}
    texts |= {1000: COPY, 1001: COPY + " tail", 1002: COPY, 1003: "intro " + ITEM, 1004: prose(90) + SECRET, 1005: None, 1006: "", 1007: "x " * 30_000}
    rows = [(i, t, "en", f"s{i % 7}", None if t is None else len(t)) for i, t in texts.items()]
    rows += [rows[3], rows[3], (1008, prose(50), None, None, None), (None, prose(50), None, None, 1), (None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", ITEM), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts_of(df):
    return {r.doc_id: r.text for r in df.collect() if r.doc_id is not None}


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = texts_of(docs)
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near copies", "benchmark contamination", "secrets", "tokens"]

    clean = stages["toxicity"](spark, docs, tables)
    toxic = {i for i in range(0, 400, 5)}
    gone = set(before) - set(texts_of(clean))
    assert gone <= toxic and len(gone) >= 0.9 * len(toxic) and clean.columns == docs.columns

    single = stages["near copies"](spark, docs, tables)
    assert set(before) - set(texts_of(single)) == {1001, 1002} and single.count() == docs.count() - 4
    assert single.columns == docs.columns

    fair = stages["benchmark contamination"](spark, docs, tables)
    assert set(before) - set(texts_of(fair)) == {1003} and fair.count() == docs.count() - 1

    masked = stages["secrets"](spark, docs, tables)
    after = texts_of(masked)
    assert {i for i in before if before[i] != after[i]} == {1004} and "hunter2" not in after[1004]
    assert masked.count() == docs.count() and masked.columns == docs.columns
    changed = masked.where("doc_id = 1004").first()
    assert changed.n_chars == len(changed.text)

    tokens = stages["tokens"](spark, docs, tables)
    assert tokens.count() == docs.count() and tokens.where("doc_id IN (1005, 1006)").agg(F.sum("n_tokens")).first()[0] == 0


def test_pipeline_of_all_and_of_no_documents(spark, tables, tmp_path):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert {1000, 1004, 1005, 1006, 1007, 1008, None} <= kept and not kept & {1001, 1002, 1003}
    for name in os.listdir(tables):
        spark.read.parquet(f"{tables}/{name}").limit(0).write.parquet(f"{tmp_path}/{name}")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
