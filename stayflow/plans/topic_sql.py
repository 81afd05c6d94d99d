"""Reference SQL (DuckDB, views named after the tables) for the message jobs.

The decoding rules are rendered per search column from the schema: the member
with exactly the column's name, as text; for typed columns the text must match
the type's pattern and convert (``TRY_CAST``), else null.
"""

from __future__ import annotations

from stayflow.schema import SEARCH_COLUMNS

_PATTERNS = {
    "tinyint": ("[+-]?[0-9]+", "TINYINT"),
    "int": ("[+-]?[0-9]+", "INTEGER"),
    "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"),
    "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
}


def _member(name: str, doc: str) -> str:
    return f"(CASE WHEN json_valid({doc}) THEN json_extract_string({doc}, '$.\"{name}\"') END)"


def _typed(name: str, type_name: str, doc: str) -> str:
    text = _member(name, doc)
    if type_name == "timestamp":
        return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_CAST({text} || '+00' AS TIMESTAMPTZ) END AS {name}")
    pattern, sql_type = _PATTERNS[type_name]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END AS {name}"


def _is_object(doc: str) -> str:
    return f"coalesce(CASE WHEN json_valid({doc}) THEN json_type({doc}) = 'OBJECT' END, false)"


TEXT_FIELDS = ", ".join(_member(n, "doc") + f" AS {n}" for n, _ in SEARCH_COLUMNS)
TYPED_FIELDS = ", ".join(_typed(n, t.simpleString(), "doc") for n, t in SEARCH_COLUMNS)

# Every record of the search topic with its payload as text (``doc``).
SEARCH_RECORDS = """
SELECT "partition", "offset", "timestamp", CASE WHEN value IS NOT NULL THEN decode(value) END AS doc
FROM topic_records WHERE topic = 'hotel-searches'
"""

TYPED_MESSAGES_SQL = f"""
SELECT "partition", "offset", {TYPED_FIELDS}
FROM ({SEARCH_RECORDS}) WHERE doc IS NOT NULL AND {_is_object('doc')}
"""

TOPIC_TO_JSON_BATCH_SQL = f"""
SELECT {", ".join(f"CASE WHEN doc IS NOT NULL AND {_is_object('doc')} THEN {_member(n, 'doc')} END AS {n}" for n, _ in SEARCH_COLUMNS)}
FROM ({SEARCH_RECORDS})
"""

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_json_object' END AS reason
FROM topic_records
WHERE value IS NULL OR NOT {_is_object('decode(value)')}
"""

TOPIC_SCHEMA_DISCOVERY_SQL = f"""
WITH first AS (
  SELECT doc FROM ({SEARCH_RECORDS}) WHERE doc IS NOT NULL AND {_is_object('doc')}
  ORDER BY "partition", "offset" LIMIT 1)
SELECT CAST(k.position AS INTEGER) AS position, k.name, 'string' AS type
FROM first, (SELECT unnest(json_keys(doc)) AS name, generate_subscripts(json_keys(doc), 1) AS position FROM first) k
"""

LATE_MESSAGES_REPORT_SQL = f"""
WITH t AS (SELECT "partition", "offset", date_time FROM ({TYPED_MESSAGES_SQL}) WHERE date_time IS NOT NULL),
m AS (SELECT *, max(date_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier FROM t)
SELECT "partition", "offset", date_time, max_earlier,
       CAST(epoch(max_earlier) - epoch(date_time) AS BIGINT) AS lag_seconds
FROM m WHERE epoch(max_earlier) - epoch(date_time) > 3600
"""

STREAM_HOTEL_RUNNING_COUNTS_SQL = f"""
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
FROM ({TYPED_MESSAGES_SQL}) GROUP BY ALL
"""

STREAM_DOMESTIC_COUNTRY_COUNTS_SQL = f"""
SELECT user_location_country, count(*) AS count FROM ({TYPED_MESSAGES_SQL})
WHERE user_location_country = hotel_country GROUP BY ALL
"""

STREAM_TOP_HOTELS_FOR_COUPLES_SQL = f"""
SELECT hotel_continent, hotel_country, hotel_market, count(*) AS count
FROM ({TYPED_MESSAGES_SQL}) WHERE srch_adults_cnt = 2 GROUP BY ALL
ORDER BY count DESC, hotel_continent ASC NULLS FIRST, hotel_country ASC NULLS FIRST,
         hotel_market ASC NULLS FIRST LIMIT 3
"""

STREAM_HOURLY_SEARCH_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, date_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, date_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM ({TYPED_MESSAGES_SQL}) WHERE date_time IS NOT NULL GROUP BY ALL
"""

STREAM_USER_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, date_time, is_booking FROM ({TYPED_MESSAGES_SQL})
           WHERE user_id IS NOT NULL AND date_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(date_time) OVER w IS NULL
                      OR epoch(date_time) - epoch(lag(date_time) OVER w) > 1800 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY date_time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY date_time, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM s GROUP BY user_id, sid
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT decode(value) AS value FROM topic_records
WHERE topic = 'hotel-searches' AND value IS NOT NULL
"""


def _decoded_text(doc: str) -> str:
    """The 24 fields as topic_to_json_batch decodes them (all null unless one JSON object)."""
    return ", ".join(
        f"CASE WHEN {doc} IS NOT NULL AND {_is_object(doc)} THEN {_member(n, doc)} END AS {n}"
        for n, _ in SEARCH_COLUMNS
    )


def _document_fields(doc: str) -> str:
    """Document fields: date_time mapped leniently to a timestamp, the rest as text."""
    out = []
    for n, t in SEARCH_COLUMNS:
        text = f"CASE WHEN {doc} IS NOT NULL AND {_is_object(doc)} THEN {_member(n, doc)} END"
        if t.simpleString() == "timestamp":
            out.append(f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                       f"THEN TRY_CAST({text} || '+00' AS TIMESTAMPTZ) END AS {n}")
        else:
            out.append(f"{text} AS {n}")
    return ", ".join(out)


_RECORD_DOCS = f"""
SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS doc_id,
       {_document_fields("doc")}
FROM (SELECT topic, "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS doc
      FROM topic_records WHERE topic = 'hotel-searches')
"""

TOPIC_TO_INDEX_STREAM_SQL = f"SELECT * EXCLUDE (doc_id) FROM ({_RECORD_DOCS})"

INDEX_UPSERT_BY_ID_SQL = f"""
WITH rec AS ({_RECORD_DOCS}),
old AS (SELECT doc_id, {_document_fields("source")} FROM index_documents WHERE index_name = 'hotel-searches')
SELECT * FROM rec
UNION ALL
SELECT * FROM old WHERE doc_id NOT IN (SELECT doc_id FROM rec)
"""

INDEX_TOPIC_RECONCILIATION_SQL = f"""
WITH rec AS (
  SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS doc_id,
         {_decoded_text("doc")}
  FROM (SELECT topic, "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS doc
        FROM topic_records WHERE topic = 'hotel-searches')),
idx AS (SELECT doc_id, {_decoded_text("source")} FROM index_documents WHERE index_name = 'hotel-searches')
SELECT coalesce(idx.doc_id, rec.doc_id) AS doc_id,
       CASE WHEN idx.doc_id IS NULL THEN 'missing' WHEN rec.doc_id IS NULL THEN 'stale' ELSE 'changed' END AS status
FROM idx FULL OUTER JOIN rec ON idx.doc_id = rec.doc_id
WHERE idx.doc_id IS NULL OR rec.doc_id IS NULL OR {" OR ".join(f"idx.{n} IS DISTINCT FROM rec.{n}" for n, _ in SEARCH_COLUMNS)}
"""

HOTEL_SEARCH_COUNTS_FROM_TOPIC_SQL = f"""
WITH sent AS ({TYPED_MESSAGES_SQL}),
b AS (SELECT hotel_continent, hotel_country, hotel_market, 1 AS sent FROM sent
      UNION ALL SELECT hotel_continent, hotel_country, hotel_market, 0 FROM hotel_searches)
SELECT hotel_continent, hotel_country, hotel_market, count(*) FILTER (WHERE sent = 1) AS count,
       count(*) FILTER (WHERE sent = 0) AS log_count,
       count(*) FILTER (WHERE sent = 1) = count(*) FILTER (WHERE sent = 0) AS agrees
FROM b GROUP BY ALL
"""

_DATED = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

REINDEX_WITH_DATE_MAPPING_SQL = f"""
SELECT doc_id, CASE WHEN regexp_full_match(t, {_DATED}) THEN TRY_CAST(t || '+00' AS TIMESTAMPTZ) END AS date_time, source
FROM (SELECT *, {_member("date_time", "source")} AS t FROM index_documents WHERE {_is_object("source")})
"""

INDEX_STRICT_DATES_SQL = f"""
WITH r AS (SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS doc_id,
                  CASE WHEN value IS NOT NULL THEN decode(value) END AS doc
           FROM topic_records WHERE topic = 'hotel-searches'),
t AS (SELECT doc_id, CASE WHEN doc IS NOT NULL AND {_is_object("doc")} THEN {_member("date_time", "doc")} END AS t FROM r),
d AS (SELECT *, CASE WHEN regexp_full_match(t, {_DATED}) THEN TRY_CAST(t || '+00' AS TIMESTAMPTZ) END AS date_time FROM t)
SELECT doc_id, CASE WHEN t IS NOT NULL AND date_time IS NULL THEN 'rejected' ELSE 'indexed' END AS status, date_time,
       CASE WHEN date_time IS NULL THEN t END AS rejected_text
FROM d
"""

STREAM_LATEST_SEARCH_PER_USER_SQL = f"""
SELECT * FROM ({TYPED_MESSAGES_SQL}) WHERE user_id IS NOT NULL AND date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_time DESC, "partition" DESC, "offset" DESC) = 1
"""

STREAM_SEARCH_OUTCOMES_SQL = f"""
WITH m AS (SELECT * FROM ({TYPED_MESSAGES_SQL}) WHERE user_id IS NOT NULL AND date_time IS NOT NULL
           AND hotel_continent IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL)
SELECT s."partition", s."offset", s.user_id, s.hotel_continent, s.hotel_country, s.hotel_market,
       s.date_time AS searched_at, min(b.date_time) AS booked_at
FROM m s LEFT JOIN m b ON b.is_booking = 1 AND b.user_id = s.user_id AND b.hotel_continent = s.hotel_continent
 AND b.hotel_country = s.hotel_country AND b.hotel_market = s.hotel_market
 AND b.date_time BETWEEN s.date_time AND s.date_time + INTERVAL 168 HOUR
WHERE s.is_booking = 0 GROUP BY ALL
"""

SHARED_INDEX_WRITERS_SQL = f"""
SELECT topic AS writer, topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS source_id,
       {_document_fields("doc")}
FROM (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS doc FROM topic_records)
UNION ALL
SELECT 'bulk', doc_id, {_document_fields("source")} FROM index_documents
"""
