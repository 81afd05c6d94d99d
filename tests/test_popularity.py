import pytest
from pyspark.sql import types as T

from stayflow.plans import popularity as P
from stayflow.schema import SEARCH_SCHEMA
from stayflow.sources.tables import read_searches
from tests.oracle import assert_same

CASES = [
    (P.top_hotels_for_couples_job, P.TOP_HOTELS_FOR_COUPLES_SQL),
    (P.top_domestic_countries_with_ties_job, P.TOP_DOMESTIC_COUNTRIES_WITH_TIES_SQL),
    (P.top_domestic_country_job, P.TOP_DOMESTIC_COUNTRY_SQL),
    (P.top_hotels_families_not_booked_job, P.TOP_HOTELS_FAMILIES_NOT_BOOKED_SQL),
    (P.hotel_search_counts_job, P.HOTEL_SEARCH_COUNTS_SQL),
    (P.domestic_country_counts_job, P.DOMESTIC_COUNTRY_COUNTS_SQL),
    (P.top_booked_hotels_job, P.TOP_BOOKED_HOTELS_SQL),
    (P.top_hotels_for_couples_with_ties_job, P.TOP_HOTELS_FOR_COUPLES_WITH_TIES_SQL),
    (P.top_hotels_per_country_job, P.TOP_HOTELS_PER_COUNTRY_SQL),
    (P.domestic_share_by_user_country_job, P.DOMESTIC_SHARE_BY_USER_COUNTRY_SQL),
    (P.booking_rate_by_hotel_job, P.BOOKING_RATE_BY_HOTEL_SQL),
    (P.top_destinations_per_user_country_job, P.TOP_DESTINATIONS_PER_USER_COUNTRY_SQL),
    (P.popular_clusters_per_destination_job, P.POPULAR_CLUSTERS_PER_DESTINATION_SQL),
    (P.distance_stats_by_hotel_country_job, P.DISTANCE_STATS_BY_HOTEL_COUNTRY_SQL),
    (P.mobile_share_by_site_job, P.MOBILE_SHARE_BY_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


# Golden sample: 99 search rows reduced to the seven columns the rankings read, as
# (user country, adults, children, is_booking, hotel continent, country, market, rows).
SAMPLE_TALLY = [
    (195, 2, 0, 0, 0, 195, 185, 1), (195, 2, 0, 1, 0, 195, 185, 1),
    (66, 2, 0, 0, 2, 50, 191, 8), (66, 2, 0, 1, 2, 50, 191, 1), (66, 2, 0, 0, 2, 50, 214, 4),
    (66, 1, 0, 0, 2, 50, 406, 2), (66, 1, 1, 0, 2, 50, 406, 1), (66, 1, 0, 0, 2, 50, 628, 1),
    (66, 2, 0, 0, 2, 50, 628, 2), (66, 2, 0, 1, 2, 50, 628, 1), (66, 2, 0, 0, 2, 50, 641, 1),
    (66, 2, 0, 0, 2, 50, 675, 6), (66, 1, 0, 0, 2, 50, 680, 3), (66, 2, 0, 0, 2, 50, 680, 7),
    (66, 2, 0, 1, 2, 50, 680, 2), (66, 2, 5, 0, 2, 50, 680, 1), (66, 3, 0, 0, 2, 50, 680, 6),
    (66, 3, 0, 1, 2, 50, 680, 1), (66, 4, 1, 0, 2, 50, 680, 1), (66, 2, 0, 0, 2, 50, 1457, 3),
    (195, 2, 0, 0, 3, 151, 69, 33), (195, 2, 0, 1, 3, 151, 69, 1), (195, 2, 1, 0, 3, 151, 69, 3),
    (195, 2, 0, 0, 3, 151, 1197, 3), (195, 2, 0, 0, 3, 151, 1236, 5), (195, 2, 0, 0, 6, 204, 27, 1),
]


def sample(spark, tally=SAMPLE_TALLY):
    idx = {n: i for i, n in enumerate(SEARCH_SCHEMA.names)}
    cols = ["user_location_country", "srch_adults_cnt", "srch_children_cnt", "is_booking",
            "hotel_continent", "hotel_country", "hotel_market"]
    rows = []
    for t in tally:
        r = [None] * 24
        for c, v in zip(cols, t[:7]):
            r[idx[c]] = v
        rows.extend([tuple(r)] * t[7])
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def test_sample_rankings(spark):
    df = sample(spark)
    assert df.count() == 99
    assert [tuple(r) for r in P.top_hotels_for_couples(df).collect()] == [
        (3, 151, 69, 37), (2, 50, 680, 10), (2, 50, 191, 9)]
    assert [tuple(r) for r in P.top_domestic_countries_with_ties(df).collect()] == [(195, 2)]
    assert [tuple(r) for r in P.top_domestic_country(df).collect()] == [(195, 2)]
    assert [tuple(r) for r in P.top_hotels_families_not_booked(df).collect()] == [
        (3, 151, 69, 3), (2, 50, 680, 2), (2, 50, 406, 1)]


def test_ties_nulls_and_empty(spark):
    # two hotels tied at the cut-off, a null key part, both countries null, null is_booking
    tally = [(1, 2, 0, 0, None, 5, 7, 2), (1, 2, 0, 0, 1, 5, 7, 2), (None, 2, 1, None, 1, None, 8, 3)]
    df = sample(spark, tally)
    top = [tuple(r) for r in P.top_hotels_for_couples(df, k=2).collect()]
    assert top == [(1, None, 8, 3), (None, 5, 7, 2)]
    ties = {tuple(r) for r in P.top_hotels_for_couples_with_ties(df, k=2).collect()}
    assert ties == {(1, None, 8, 3, 1), (None, 5, 7, 2, 2), (1, 5, 7, 2, 2)}
    assert P.top_domestic_country(df).count() == 0
    fam = [tuple(r) for r in P.top_hotels_families_not_booked(df).collect()]
    assert fam == []
    empty = spark.createDataFrame([], SEARCH_SCHEMA)
    assert P.top_hotels_for_couples(empty).count() == 0
    assert P.top_domestic_countries_with_ties(empty).count() == 0


def test_plans_prune_and_push_down(spark, sf001):
    q = P.top_hotels_for_couples(read_searches(spark, sf001))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(srch_adults_cnt), EqualTo(srch_adults_cnt,2)]" in plan
    assert "ReadSchema: struct<srch_adults_cnt:tinyint,hotel_continent:tinyint,hotel_country:int,hotel_market:int>" in plan
    assert "Python" not in plan
