import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayflow.plans import models as M
from stayflow.sources.tables import read_searches


def auc(labels, scores):
    """Area under the ROC curve with ties counted half (rank-sum form)."""
    df = pd.DataFrame({"y": labels, "s": scores})
    df["r"] = df["s"].rank(method="average")
    pos = df[df.y == 1]
    n1, n0 = len(pos), len(df) - len(pos)
    return (pos["r"].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booking_model_beats_bar(spark, data_root, folder, scratch):
    searches = read_searches(spark, f"{data_root}/{folder}")
    scored = M.booking_propensity(searches, f"{scratch}/model").toPandas()
    test = searches.where(F.col("date_time").isNotNull() & F.col("is_booking").isNotNull()
                          & (F.col("date_time") >= F.lit(M.CUTOFF)))
    assert len(scored) == test.count()
    assert scored["p_booking"].between(0, 1).all()
    assert auc(scored["is_booking"], scored["p_booking"]) >= 0.65


def baseline_score(spark, searches):
    train = searches.where(F.col("date_time") < F.lit(M.CUTOFF))
    test = M.cluster_test_rows(searches, M.CUTOFF)
    return M.mean_reciprocal_rank(M.predict_clusters(test, train, M.CLUSTER_CHAINS[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_prediction_not_below_baseline(spark, data_root, folder):
    searches = read_searches(spark, f"{data_root}/{folder}")
    got = M.hotel_cluster_prediction(searches)
    rows = got.collect()
    assert len(rows) == M.cluster_test_rows(searches, M.CUTOFF).count()
    assert all(len(r.predicted) == 5 and len(set(r.predicted)) == 5 for r in rows)
    assert M.mean_reciprocal_rank(got) >= baseline_score(spark, searches) - 0.02


def test_baseline_lists_follow_counts(spark):
    # destination 1: cluster 7 three times, cluster 3 twice; destination 2 only cluster 9
    rows = [(1, 7)] * 3 + [(1, 3)] * 2 + [(2, 9)]
    train = spark.createDataFrame(rows, "srch_destination_id int, hotel_cluster int")
    lists = {r[0]: r[1] for r in M.cluster_lists(train, ["srch_destination_id"]).collect()}
    assert lists == {1: [7, 3], 2: [9]}


def test_recommendations_beat_chance_on_held_out_bookings(spark, data_root):
    searches = read_searches(spark, f"{data_root}/sf0.01")
    train = searches.where(F.col("date_time") < F.lit(M.CUTOFF))
    later = searches.where((F.col("date_time") >= F.lit(M.CUTOFF)) & (F.col("is_booking") == 1)).select(
        "user_id", "hotel_cluster").distinct()
    recs = M.recommend_clusters(train)
    assert recs.groupBy("user_id").count().where("count > 5").count() == 0
    hits = later.join(recs, ["user_id", "hotel_cluster"], "left_semi").count()
    users = later.join(recs.select("user_id").distinct(), "user_id", "left_semi").count()
    clusters = train.select("hotel_cluster").distinct().count()
    chance = users * 5 / clusters
    assert users > 0 and hits >= 1.5 * chance


def test_training_rows_are_dealt_by_their_number(spark, sf0001, monkeypatch):
    rows = read_searches(spark, sf0001).where("is_booking IS NOT NULL").coalesce(1)
    monkeypatch.setattr(M, "ROWS_A_TASK", 50)
    dealt = M.training_rows(rows)
    sizes = dealt.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == rows.count() and max(sizes) <= 60
