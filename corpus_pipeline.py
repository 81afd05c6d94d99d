"""Preparing a corpus for training: a chain of filters over ``documents``, then tokens.

Each stage reads what the one before it has written. All but the last return the columns
of ``documents``. Rows with a null id or text pass every filter that doesn't concern them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayflow.llm import contamination, near_copies, secrets, tokens, toxicity
from stayflow.llm.frames import stored
from stayflow.sources.tables import read_table
from stayflow.workspace import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    return docs.where(toxicity.toxicity_of(model, docs, "text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, once."""
    groups = near_copies.near_copy_groups(docs, "doc_id", "text").where("id IS NOT NULL")
    groups = groups.groupBy(F.col("id").alias("doc_id")).agg(F.max("kept").alias("kept"))
    # Copies are a share of the corpus, so the join never relies on their list being small.
    judged = docs.join(groups.hint("merge"), "doc_id", "left").where("kept IS NULL OR kept")
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return judged.withColumn("kept", turn).where("doc_id IS NULL OR kept = 1").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    items = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    return contamination.without_contaminated(docs, "text", items)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of the secrets in their texts."""
    # Few texts have candidates, so only those are stored, matched with what the whole corpus tells of them, and changed.
    holds = F.size(secrets.candidate_spans("text")) > 0
    suspects = stored(docs.where(holds))
    keyed = suspects.select(F.xxhash64("doc_id", "text").alias("key"), "text", "source", "doc_id")
    found = secrets.secret_spans(keyed, "key", "text", owner="source", repository="doc_id").dropDuplicates(["id"])
    masked = suspects.join(found.hint("merge"), F.xxhash64("doc_id", "text") == F.col("id"))
    length = F.when(F.size("spans") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    masked = masked.withColumn("text", secrets.redacted("text", "spans")).withColumn("n_chars", length)
    return docs.where(~holds).unionByName(masked.select(*docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents as little-endian 32-bit numbers."""
    coded = docs.select("doc_id", "lang", "source", tokens.encoded(docs, "text", tokens.default_vocabulary()).alias("t"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), "t.ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
