import pytest

from stayflow.plans import topic_sql as S
from stayflow.plans import topics as TP
from stayflow.streaming import runs as R
from tests.oracle import assert_same

CASES = [
    (TP.typed_messages_job, S.TYPED_MESSAGES_SQL),
    (TP.topic_to_json_batch_job, S.TOPIC_TO_JSON_BATCH_SQL),
    (TP.malformed_message_quarantine_job, S.MALFORMED_MESSAGE_QUARANTINE_SQL),
    (TP.topic_schema_discovery_job, S.TOPIC_SCHEMA_DISCOVERY_SQL),
    (TP.late_messages_report_job, S.LATE_MESSAGES_REPORT_SQL),
    (R.stream_hotel_running_counts_job, S.STREAM_HOTEL_RUNNING_COUNTS_SQL),
    (R.stream_domestic_country_counts_job, S.STREAM_DOMESTIC_COUNTRY_COUNTS_SQL),
    (R.stream_top_hotels_for_couples_job, S.STREAM_TOP_HOTELS_FOR_COUPLES_SQL),
    (R.stream_hourly_search_counts_job, S.STREAM_HOURLY_SEARCH_COUNTS_SQL),
    (R.stream_user_sessions_job, S.STREAM_USER_SESSIONS_SQL),
    (R.stream_dedup_messages_job, S.STREAM_DEDUP_MESSAGES_SQL),
    (R.stream_validated_archive_job, S.TYPED_MESSAGES_SQL),
    (R.topic_to_json_stream_job, S.TOPIC_TO_JSON_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_index_stream_matches_sql(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert_same(R.topic_to_index_stream_job(spark, tables), tables, S.TOPIC_TO_INDEX_STREAM_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_matches_sql(spark, data_root, folder):
    from stayflow.plans.indexing import index_topic_reconciliation_job
    tables = f"{data_root}/{folder}"
    assert_same(index_topic_reconciliation_job(spark, tables), tables, S.INDEX_TOPIC_RECONCILIATION_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_late_messages_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(R.stream_late_messages_report_job(spark, tables), tables, S.LATE_MESSAGES_REPORT_SQL)
