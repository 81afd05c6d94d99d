"""Models learned from the search log with Spark ML.

* Booking propensity: gradient-boosted trees over per-row features of searches
  before a cut-off date, scoring the rows after it.
* Hotel cluster prediction: ranked popularity lists per key (destination,
  destination and market, ...) with fallbacks, the chain chosen on a
  validation split of the training period.
* Cluster recommendations: implicit-feedback ALS over users' searches and
  bookings.

Everything is learned by distributed aggregations and Spark ML estimators;
only small results (a chosen fallback chain, five global cluster ids) reach
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.time import utc_date
from stayflow.operators.ranking import group_count, top_k, top_k_per_group
from stayflow.schema import SEARCH_FIELDS
from stayflow.sources.tables import read_searches
from stayflow.workspace import new_work_dir

CUTOFF = dt.datetime(2014, 7, 1, tzinfo=dt.timezone.utc)


def _before(cutoff: dt.datetime) -> Column:
    return F.col("date_time") < F.lit(cutoff)


# ---- booking propensity --------------------------------------------------------------

NUMERIC_FEATURES = [
    "cnt", "is_package", "is_mobile", "channel", "srch_rm_cnt", "srch_adults_cnt", "srch_children_cnt",
    "srch_destination_type_id", "posa_continent", "hotel_continent", "site_name", "orig_destination_distance",
]


def booking_features(df: DataFrame) -> DataFrame:
    """Per-row features: the row's own columns plus stay length and booking lead time (nulls as -1)."""
    derived = {
        "nights": F.datediff("srch_co", "srch_ci"),
        "lead_days": F.datediff(F.col("srch_ci"), utc_date(F.col("date_time"))),
        "distance_known": F.col("orig_destination_distance").isNotNull().cast("int"),
    }
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}") for c in NUMERIC_FEATURES]
    cols += [F.coalesce(e.cast("double"), F.lit(-1.0)).alias(f"f_{n}") for n, e in derived.items()]
    return df.select("*", *cols)


def feature_names() -> list[str]:
    return [f"f_{c}" for c in NUMERIC_FEATURES] + ["f_nights", "f_lead_days", "f_distance_known"]


#: Training rows that one task keeps in memory and reads again for every tree.
ROWS_A_TASK = 500_000


def training_rows(train: DataFrame) -> DataFrame:
    """Features and ``label`` of the rows, dealt evenly over as many tasks as hold them, however the table's files are cut."""
    rows = booking_features(train).select(*feature_names(), F.col("is_booking").cast("double").alias("label"))
    tasks = -(-train.count() // ROWS_A_TASK)
    return rows.repartition(max(tasks, train.sparkSession.sparkContext.defaultParallelism)) if tasks > 1 else rows


def fit_booking_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    rows = training_rows(train)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_names(), outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=5, seed=seed),
    ])
    return pipeline.fit(rows)


def score_bookings(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows' 24 columns plus p_booking, the predicted booking probability."""
    scored = model.transform(booking_features(rows))
    return scored.select(*SEARCH_FIELDS, vector_to_array("probability")[1].alias("p_booking"))


def booking_propensity(searches: DataFrame, model_path: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Fit on rows before ``cutoff``, save the model at ``model_path``, score rows from ``cutoff`` on."""
    known = searches.where(F.col("date_time").isNotNull() & F.col("is_booking").isNotNull())
    model = fit_booking_model(known.where(_before(cutoff)))
    model.write().overwrite().save(model_path)
    return score_bookings(PipelineModel.load(model_path), known.where(~_before(cutoff)))


def booking_propensity_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the booking model on searches before mid-2014, save it, and score the later rows."""
    return booking_propensity(read_searches(spark, tables_dir), new_work_dir(spark, "booking-model"))


# ---- hotel cluster prediction -----------------------------------------------------------

# Candidate fallback chains of keys; the first is the destination-popularity baseline.
CLUSTER_CHAINS = [
    [["srch_destination_id"]],
    [["srch_destination_id", "hotel_market"], ["srch_destination_id"]],
    [["srch_destination_id"], ["hotel_market"]],
    [["srch_destination_id", "hotel_market"], ["srch_destination_id"], ["hotel_country", "hotel_market"]],
]


def cluster_lists(train: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Per key value, its k most frequent clusters (count descending, cluster ascending) as an array."""
    rows = train.where(F.col("hotel_cluster").isNotNull())
    for c in keys:
        rows = rows.where(F.col(c).isNotNull())
    counts = group_count(rows, [*keys, "hotel_cluster"], "n")
    top = top_k_per_group(counts, keys, [F.col("n").desc(), F.col("hotel_cluster").asc()], k, "r")
    return top.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "hotel_cluster"))), lambda s: s["hotel_cluster"]).alias("_top")
    )


def global_top_clusters(train: DataFrame, k: int = 5) -> list[int]:
    counts = group_count(train.where(F.col("hotel_cluster").isNotNull()), ["hotel_cluster"], "n")
    return [r["hotel_cluster"] for r in top_k(counts, k, ["hotel_cluster"], value="n").collect()]


def predict_clusters(rows: DataFrame, train: DataFrame, chain: list[list[str]], k: int = 5) -> DataFrame:
    """Add ``predicted``: k distinct clusters from the chain's lists in order, then global favourites."""
    out = rows
    parts = []
    for i, keys in enumerate(chain):
        lists = cluster_lists(train, keys, k).withColumnRenamed("_top", f"_l{i}")
        out = out.join(lists, on=keys, how="left")
        parts.append(F.coalesce(F.col(f"_l{i}"), F.array().cast("array<int>")))
    fallback = F.array(*[F.lit(c) for c in global_top_clusters(train, k)]).cast("array<int>")
    predicted = F.slice(F.array_distinct(F.concat(*parts, fallback)), 1, k)
    return out.withColumn("predicted", predicted).drop(*[f"_l{i}" for i in range(len(chain))])


def mean_reciprocal_rank(predicted: DataFrame) -> float:
    pos = F.array_position(F.col("predicted"), F.col("hotel_cluster"))
    score = F.when(pos > 0, 1.0 / pos).otherwise(0.0)
    value = predicted.agg(F.avg(score)).first()[0]
    return float(value or 0.0)


def cluster_test_rows(searches: DataFrame, start: dt.datetime, end: dt.datetime | None = None) -> DataFrame:
    cond = (F.col("is_booking") == 1) & F.col("hotel_cluster").isNotNull() & (F.col("date_time") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date_time") < F.lit(end))
    return searches.where(cond)


def choose_chain(train: DataFrame, cutoff: dt.datetime, validation_days: int = 182) -> list[list[str]]:
    """Pick the chain with the best score on the last ``validation_days`` of the training period."""
    start = cutoff - dt.timedelta(days=validation_days)
    fit = train.where(_before(start))
    check = cluster_test_rows(train, start, cutoff)
    scores = [mean_reciprocal_rank(predict_clusters(check, fit, chain)) for chain in CLUSTER_CHAINS]
    return CLUSTER_CHAINS[max(range(len(scores)), key=lambda i: (scores[i], -i))]


def hotel_cluster_prediction(searches: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """For each booking from ``cutoff`` on, five clusters in order of likelihood."""
    train = searches.where(_before(cutoff))
    chain = choose_chain(train, cutoff)
    test = cluster_test_rows(searches, cutoff)
    return predict_clusters(test, train, chain).select(*SEARCH_FIELDS, "predicted")


def hotel_cluster_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five predicted hotel clusters for every booking from mid-2014 on."""
    return hotel_cluster_prediction(read_searches(spark, tables_dir))


# ---- recommendations ----------------------------------------------------------------------

def interactions(searches: DataFrame, booking_weight: float = 5.0) -> DataFrame:
    """Implicit feedback per (user, cluster): searches plus extra weight for bookings."""
    rows = searches.where(F.col("user_id").isNotNull() & F.col("hotel_cluster").isNotNull())
    weight = F.when(F.col("is_booking") == 1, F.lit(booking_weight)).otherwise(F.lit(1.0))
    return rows.groupBy("user_id", "hotel_cluster").agg(F.sum(weight).cast("float").alias("strength"))


def recommend_clusters(searches: DataFrame, k: int = 5, rank: int = 8, seed: int = 7) -> DataFrame:
    """Top k clusters per user from latent factors: (user_id, rank, hotel_cluster, score).

    Strong regularisation (regParam 1, alpha 1) held up best on later bookings;
    weakly regularised factors overfit the few clusters each user has seen.
    """
    als = ALS(
        userCol="user_id", itemCol="hotel_cluster", ratingCol="strength", implicitPrefs=True,
        rank=rank, maxIter=10, regParam=1.0, alpha=1.0, coldStartStrategy="drop", seed=seed,
    )
    model = als.fit(interactions(searches))
    recs = model.recommendForAllUsers(k)
    exploded = recs.select("user_id", F.posexplode("recommendations").alias("pos", "rec"))
    return exploded.select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.hotel_cluster").alias("hotel_cluster"), F.col("rec.rating").cast("double").alias("score"),
    )


def user_hotel_cluster_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five recommended hotel clusters per user from implicit-feedback ALS over all searches and bookings."""
    return recommend_clusters(read_searches(spark, tables_dir))
