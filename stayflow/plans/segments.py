"""Dividing users into segments of similar search behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.sources.tables import read_searches
from stayflow.workspace import new_work_dir

FEATURES = ["searches", "booking", "mobile", "package", "guests", "nights"]


def user_features(searches: DataFrame) -> DataFrame:
    """Each user's logarithm of rows, shares of bookings, mobile and package searches, and mean guests and nights; null if unknown."""
    nights = F.date_diff("srch_co", "srch_ci")
    return searches.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.log(F.count("*")).alias("searches"), F.avg("is_booking").alias("booking"), F.avg("is_mobile").alias("mobile"),
        F.avg("is_package").alias("package"),
        F.avg(F.col("srch_adults_cnt").cast("int") + F.col("srch_children_cnt")).alias("guests"),
        F.avg(F.when(nights > 0, nights)).alias("nights"),
    )


def standardised(users: DataFrame, features: list[str]) -> DataFrame:
    """``features`` less their mean, in standard deviations; 0 where missing or the same for all."""
    measures = {"mean": F.avg, "deviation": F.stddev_pop, "least": F.min, "most": F.max}
    found = users.agg(*[measure(f).alias(f"{f}_{name}") for f in features for name, measure in measures.items()]).first()
    scaled = {}
    for f in features:
        varies = found[f"{f}_least"] != found[f"{f}_most"]
        scaled[f] = F.coalesce((F.col(f) - found[f"{f}_mean"]) / found[f"{f}_deviation"], F.lit(0.0)) if varies else F.lit(0.0)
    return users.withColumns(scaled)


def user_segments(searches: DataFrame, path: str, k: int = 8, starts: int = 5, seed: int = 11) -> DataFrame:
    """A ``segment`` from 0 to ``k`` - 1 for every user, so that users of one segment are alike in all features.

    Of several starts the closest segments count. ``path`` is a new folder: ``users`` in it holds the standardised
    features, ``segments`` the size and the mean features of each segment.
    """
    spark = searches.sparkSession
    user_features(searches).write.parquet(f"{path}/features")
    standardised(spark.read.parquet(f"{path}/features"), FEATURES).write.parquet(f"{path}/users")
    users = spark.read.parquet(f"{path}/users").withColumn("_at", array_to_vector(F.array(*FEATURES)))
    if users.isEmpty():
        return users.select("user_id", F.lit(0).alias("segment"))
    points = users.select("_at").persist()
    models = [KMeans(k=k, featuresCol="_at", predictionCol="segment", seed=seed + n, maxIter=50).fit(points) for n in range(starts)]
    points.unpersist()
    found = min(models, key=lambda model: model.summary.trainingCost).transform(users)
    sizes = found.groupBy("segment").agg(F.count("*").alias("users"), *[F.avg(f).alias(f) for f in FEATURES])
    sizes.write.parquet(f"{path}/segments")
    return found.select("user_id", "segment")


def user_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight segments of users by how they search, how often they book, and for whom."""
    return user_segments(read_searches(spark, tables_dir), new_work_dir(spark, "user-segments"))
