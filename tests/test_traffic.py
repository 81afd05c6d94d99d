import datetime as dt

import pytest
from pyspark.sql import functions as F

from stayflow.operators.sessions import sessionize
from stayflow.plans import traffic as TR
from tests.oracle import assert_same

CASES = [
    (TR.hotel_popularity_by_month_job, TR.HOTEL_POPULARITY_BY_MONTH_SQL),
    (TR.daily_search_volume_job, TR.DAILY_SEARCH_VOLUME_SQL),
    (TR.hotel_rank_by_month_job, TR.HOTEL_RANK_BY_MONTH_SQL),
    (TR.stay_length_distribution_job, TR.STAY_LENGTH_DISTRIBUTION_SQL),
    (TR.booking_lead_time_by_channel_job, TR.BOOKING_LEAD_TIME_BY_CHANNEL_SQL),
    (TR.searches_per_user_stats_job, TR.SEARCHES_PER_USER_STATS_SQL),
    (TR.families_interested_never_booked_job, TR.FAMILIES_INTERESTED_NEVER_BOOKED_SQL),
    (TR.searches_before_first_booking_job, TR.SEARCHES_BEFORE_FIRST_BOOKING_SQL),
    (TR.user_search_sessions_job, TR.USER_SEARCH_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def brute_sessions(rows, gap):
    out = []
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return sorted(out)


def test_sessions_cross_midnight_and_equal_times(spark):
    base = dt.datetime(2014, 3, 1, 23, 40, 0)
    offsets = [0, 0, 900, 1800 + 900, 1800 + 900 + 1801, 86400, 86400 + 10]
    rows = [(1, base + dt.timedelta(seconds=o)) for o in offsets] + [(2, base), (2, base - dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, "user_id int, date_time timestamp")
    got = sessionize(df, "user_id", "date_time", 1800, {"n": F.lit(1)})
    got = sorted(tuple(r) for r in got.collect())
    assert got == brute_sessions(rows, 1800)
