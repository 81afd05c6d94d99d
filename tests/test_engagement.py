"""Bookings, returning users and credited channels against SQL over the same tables."""

import pytest

from stayflow.plans import engagement, topic_sql, topics
from tests.oracle import assert_same

CASES = [
    (engagement.booked_room_nights_job, engagement.BOOKED_ROOM_NIGHTS_SQL),
    (engagement.user_retention_by_month_job, engagement.USER_RETENTION_BY_MONTH_SQL),
    (engagement.booking_credit_by_channel_job, engagement.BOOKING_CREDIT_BY_CHANNEL_SQL),
    (topics.hotel_search_counts_from_topic_job, topic_sql.HOTEL_SEARCH_COUNTS_FROM_TOPIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)
