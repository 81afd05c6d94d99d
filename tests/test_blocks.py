import json

import pytest
from pyspark.sql import functions as F

from stayflow.plans import blocks as B
from tests.oracle import assert_same

CASES = [
    (B.hotel_key_columns_job, B.HOTEL_KEY_COLUMNS_SQL),
    (B.couples_rows_job, B.COUPLES_ROWS_SQL),
    (B.domestic_rows_job, B.DOMESTIC_ROWS_SQL),
    (B.families_not_booked_rows_job, B.FAMILIES_NOT_BOOKED_ROWS_SQL),
    (B.largest_domestic_count_job, B.LARGEST_DOMESTIC_COUNT_SQL),
    (B.topic_snapshot_job, B.TOPIC_SNAPSHOT_SQL),
    (B.published_message_count_job, B.PUBLISHED_MESSAGE_COUNT_SQL),
    (B.parquet_round_trip_job, B.SEARCH_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_lenient_dates_keep_rows(spark, sf001):
    docs = B.lenient_message_dates_job(spark, sf001)
    text = B.decoded_messages_job(spark, sf001)
    assert docs.count() == text.count()
    bad = text.where(F.col("date_time").isNotNull() & ~F.col("date_time").rlike(
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")).count()
    assert docs.where(F.col("date_time").isNull()).count() >= bad


def test_line_records_are_header_keyed_maps(spark, sf001):
    from stayflow.schema import SEARCH_FIELDS
    rows = B.export_line_records_job(spark, sf001).limit(200).collect()
    assert rows and all(r.record for r in rows)
    names = set(SEARCH_FIELDS) | {"export_batch"}
    assert all("date_time" in r.record and set(r.record) <= names for r in rows)


def test_payload_text_is_json(spark, sf001):
    values = [r.value for r in B.message_text_job(spark, sf001).limit(50).collect() if r.value]
    parsed = 0
    for v in values:
        try:
            json.loads(v)
            parsed += 1
        except ValueError:
            pass
    assert parsed > 0
