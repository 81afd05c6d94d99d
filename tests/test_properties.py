from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stayflow.plans import popularity as P
from stayflow.schema import SEARCH_SCHEMA

IDX = {n: i for i, n in enumerate(SEARCH_SCHEMA.names)}
small = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
row = st.tuples(small, small, small, small, small, small)  # adults, user country, hotel continent/country/market, children


def frame(spark, rows):
    out = []
    for adults, ucountry, cont, country, market, children in rows:
        r = [None] * 24
        r[IDX["srch_adults_cnt"]] = adults
        r[IDX["user_location_country"]] = ucountry
        r[IDX["hotel_continent"]] = cont
        r[IDX["hotel_country"]] = country
        r[IDX["hotel_market"]] = market
        r[IDX["srch_children_cnt"]] = children
        out.append(tuple(r))
    return spark.createDataFrame(out, SEARCH_SCHEMA)


def nulls_first(key):
    return tuple((v is not None, v if v is not None else 0) for v in key)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=40), st.integers(min_value=0, max_value=4))
def test_couples_top_k_matches_brute_force(spark, rows, k):
    counts = Counter((c, co, m) for a, _, c, co, m, _ in rows if a == 2)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], nulls_first(kv[0])))[:k]
    got = [tuple(r) for r in P.top_hotels_for_couples(frame(spark, rows), k).collect()]
    assert got == [(*key, n) for key, n in want]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=40))
def test_domestic_variants_agree(spark, rows):
    df = frame(spark, rows)
    counts = Counter(u for _, u, _, co, _, _ in rows if u is not None and u == co)
    ties = {tuple(r) for r in P.top_domestic_countries_with_ties(df).collect()}
    one = [tuple(r) for r in P.top_domestic_country(df).collect()]
    if not counts:
        assert ties == set() and one == []
        return
    best = max(counts.values())
    assert ties == {(u, n) for u, n in counts.items() if n == best}
    assert one == [(min(u for u, n in counts.items() if n == best), best)]
    assert one[0] in ties
