import pytest

from stayflow.plans import cubes as C
from stayflow.plans import quality as Q
from stayflow.sources.tables import read_searches
from tests.oracle import assert_same

CASES = [
    (C.rollup_hotel_counts_job, C.ROLLUP_HOTEL_COUNTS_SQL),
    (C.party_size_cube_job, C.PARTY_SIZE_CUBE_SQL),
    (C.continent_flow_matrix_job, C.CONTINENT_FLOW_MATRIX_SQL),
    (Q.dedupe_searches_job, Q.DEDUPE_SEARCHES_SQL),
    (Q.search_column_profile_job, Q.SEARCH_COLUMN_PROFILE_SQL),
    (Q.invalid_stay_dates_quarantine_job, Q.INVALID_STAY_DATES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_quarantine_and_clean_rows_partition_the_input(spark, odd, scratch):
    searches = read_searches(spark, odd)
    clean, quarantined = Q.split_by_stay_dates(searches, f"{scratch}/split")
    assert clean.count() + quarantined.count() == searches.count()
    both = clean.unionByName(quarantined.drop("reason"))
    assert both.exceptAll(searches).count() == 0 and searches.exceptAll(both).count() == 0
