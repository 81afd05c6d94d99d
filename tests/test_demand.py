"""Forecasts and hotels booked together."""

import datetime as dt
import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stayflow.plans import together
from stayflow.plans.forecasting import daily_demand_forecast, hotel_demand_forecast_job
from stayflow.plans.together import HOTELS_BOOKED_TOGETHER_SQL, hotels_booked_together, hotels_booked_together_job
from tests.oracle import assert_same, duck

CUT, END = dt.date(2014, 10, 1), dt.date(2014, 12, 31)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booked_together_equals_sql(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(together, "HOTELS_PER_TASK", 7)
    tables = f"{data_root}/{folder}"
    assert_same(hotels_booked_together_job(spark, tables), tables, HOTELS_BOOKED_TOGETHER_SQL)


def test_a_very_active_user_is_split_and_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(together, "HOTELS_PER_TASK", 10)
    booked = {0: range(70), **{u: range(u, u + 4) for u in range(1, 30)}}
    rows = [(u, 1, h % 3, h, 1) for u, hotels in booked.items() for h in hotels]
    table = spark.createDataFrame(rows, "user_id int, hotel_continent int, hotel_country int, hotel_market int, is_booking int")
    common = {}
    for hotels in booked.values():
        for a, b in combinations(hotels, 2):
            common[a, b] = common[b, a] = common.get((a, b), 0) + 1
    want = set()
    for a in {h for hotels in booked.values() for h in hotels}:
        others = sorted((-n, b % 3, b) for (x, b), n in common.items() if x == a)[:5]
        want |= {(a, rank, b, -n) for rank, (n, _, b) in enumerate(others, 1)}
    found = hotels_booked_together(table.unionByName(table)).collect()
    assert {(r.hotel_market, r.rank, r.other_market, r.common_users) for r in found} == want and len(found) == len(want)


def errors(rows, actual, baseline):
    miss = [(f - actual.get((g, d), 0)) ** 2 for g, d, f in rows]
    plain = [(baseline[g] - actual.get((g, d), 0)) ** 2 for g, d, _ in rows]
    return math.sqrt(sum(miss) / len(miss)), math.sqrt(sum(plain) / len(plain))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_forecast_is_no_worse_than_the_mean(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    counts = con.execute("""SELECT hotel_country, CAST(date_time AS DATE), count(*) FROM hotel_searches
                            WHERE hotel_country IS NOT NULL AND date_time IS NOT NULL GROUP BY 1, 2""").fetchall()
    days = [d for _, d, _ in counts if d < CUT]
    length, baseline = (max(days) - min(days)).days + 1, {}
    for g, d, n in counts:
        if d < CUT:
            baseline[g] = baseline.get(g, 0) + n / length
    rows = [tuple(r) for r in hotel_demand_forecast_job(spark, f"{data_root}/{folder}").collect()]
    assert len(rows) == 92 * len(baseline) and {g for g, _, _ in rows} == set(baseline) and all(f >= 0 for *_, f in rows)
    own, plain = errors(rows, {(g, d): n for g, d, n in counts}, baseline)
    assert own <= 1.01 * plain


def test_forecast_learns_weekdays_and_seasons(spark):
    """Made-up demand: twice as much at weekends, half as much again from October to December."""
    day = F.date_add(F.lit("2013-01-01"), F.col("id").cast("int"))
    busy = F.when(F.dayofweek(day).isin(1, 7), 40).otherwise(20) * F.when(F.month(day) >= 10, 1.5).otherwise(1.0)
    rows = spark.range(730).select(day.alias("day"), busy.cast("int").alias("n"))
    log = rows.select(F.lit(7).alias("hotel_country"), F.explode(F.sequence(F.lit(1), "n")), F.to_timestamp("day").alias("date_time"))
    found = daily_demand_forecast(log, CUT, END).collect()
    actual = {(7, r.day): r.n for r in rows.collect()}
    mean = sum(n for (_, d), n in actual.items() if d < CUT) / sum(d < CUT for _, d in actual)
    own, plain = errors([tuple(r) for r in found], actual, {7: mean})
    assert own < 0.4 * plain
    assert daily_demand_forecast(log.limit(0), CUT, END).count() == 0
