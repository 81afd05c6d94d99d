import json

import pytest
from pyspark.sql import functions as F

from stayflow.functions.messages import decode_columns, string_schema
from stayflow.plans import topics as TP
from stayflow.schema import TOPIC_RECORD_SCHEMA
from tests.oracle import assert_same, duck

CASES = [
    (TP.topic_offset_ranges_job, TP.TOPIC_OFFSET_RANGES_SQL),
    (TP.message_duplicates_report_job, TP.MESSAGE_DUPLICATES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def records(spark, values):
    rows = [(None, None if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


# Made-up payloads covering each malformed shape.
PAYLOADS = ['{"a":"x","b":""}', '{"a":1.50,"b":true}', '{"a":{"z": 1},"b":[1, 2]}', '{"a":"x","c":"y"}',
            '{"A":"x"}', "nope", '{"a":"x",', '[{"a":"x"}]', "", None, "null", "5", '"s"']


def test_decoding_is_permissive(spark):
    df = decode_columns(records(spark, PAYLOADS), F.col("value").cast("string"), string_schema(["a", "b"]))
    got = [tuple(r) for r in df.collect()]
    assert got[:5] == [("x", ""), ("1.50", "true"), ('{"z":1}', "[1,2]"), ("x", None), (None, None)]
    assert all(r == (None, None) for r in got[5:])


def test_malformed_reasons(spark):
    got = {r["offset"]: r["reason"] for r in TP.malformed_messages(records(spark, PAYLOADS)).collect()}
    assert got == {5: "not_json_object", 6: "not_json_object", 7: "not_json_object", 8: "not_json_object",
                   9: "null_value", 10: "not_json_object", 11: "not_json_object", 12: "not_json_object"}


def test_schema_discovery_takes_first_object_by_partition_and_offset(spark):
    df = records(spark, ["nope", '{"z":"1","Y":"2"}', '{"a":"1"}'])
    got = [tuple(r) for r in TP.discovered_fields(df).collect()]
    assert got == [(1, "z", "string"), (2, "Y", "string")]
    with pytest.raises(Exception, match="no well-formed"):
        TP.discovered_fields(records(spark, ["nope", None])).collect()


def test_discovery_on_topic_gives_search_fields(spark, sf001):
    from stayflow.schema import SEARCH_FIELDS
    got = [r["name"] for r in TP.topic_schema_discovery_job(spark, sf001).orderBy("position").collect()]
    assert got == SEARCH_FIELDS


def brute_typed(tables):
    """Python decoding of every well-formed search message, used as the expected result."""
    import datetime as dt
    import re
    from stayflow.schema import SEARCH_COLUMNS
    con = duck(tables)
    out = []
    for part, off, val in con.execute(
            "SELECT \"partition\", \"offset\", value FROM topic_records WHERE topic='hotel-searches'").fetchall():
        try:
            text = bytes(val).decode("utf-8")
            obj = json.loads(text)
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        row = [part, off]
        for name, t in SEARCH_COLUMNS:
            v = obj.get(name)
            if isinstance(v, bool):
                v = "true" if v else "false"
            elif v is not None and not isinstance(v, str):
                v = json.dumps(v)
            tn = t.simpleString()
            res = None
            if v:
                if tn in ("tinyint", "int") and re.fullmatch(r"[+-]?[0-9]+", v):
                    n = int(v)
                    lim = 127 if tn == "tinyint" else 2**31 - 1
                    res = n if -lim - 1 <= n <= lim else None
                elif tn == "double" and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
                    res = float(v)
                elif tn == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    try:
                        res = dt.date.fromisoformat(v)
                    except ValueError:
                        pass
                elif tn == "timestamp" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
                    try:
                        res = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
                    except ValueError:
                        pass
            row.append(res)
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_messages_match_python_decoding(spark, data_root, folder):
    from collections import Counter
    from tests.oracle import norm
    tables = f"{data_root}/{folder}"
    got = Counter(tuple(norm(x) for x in r) for r in TP.typed_messages_job(spark, tables).collect())
    want = Counter(tuple(norm(x) for x in r) for r in brute_typed(tables))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_messages_match_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    typed = brute_typed(tables)
    want = set()
    by_part = {}
    for r in typed:
        if r[2] is not None:
            by_part.setdefault(r[0], []).append((r[1], r[2]))
    for p, rows in by_part.items():
        rows.sort()
        best = None
        for off, ts in rows:
            if best is not None and (best - ts).total_seconds() > 3600:
                want.add((p, off, ts, best, int((best - ts).total_seconds())))
            best = ts if best is None else max(best, ts)
    got = {tuple(r) for r in TP.late_messages_report(TP.recorded_topic(tables).read(spark)).collect()}
    assert got == want
    # a small block size exercises the carry across blocks
    from stayflow.operators.ordered import max_before
    typed_df = TP.typed_messages(TP.recorded_topic(tables).read(spark)).where(F.col("date_time").isNotNull())
    small = max_before(typed_df.select("partition", "offset", "date_time"), ["partition"], "offset",
                       "date_time", "m", block_size=7)
    big = max_before(typed_df.select("partition", "offset", "date_time"), ["partition"], "offset",
                     "date_time", "m")
    assert small.exceptAll(big).count() == 0


def test_json_archive_round_trip(spark, sf001, scratch):
    from stayflow.schema import SEARCH_FIELDS
    schema = string_schema(SEARCH_FIELDS)
    src = TP.recorded_topic(sf001)
    out = TP.topic_to_json_batch(spark, src, schema, f"{scratch}/archive")
    expected = TP.decode_messages(src.read(spark), schema)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    with pytest.raises(Exception):
        TP.topic_to_json_batch(spark, src, schema, f"{scratch}/archive")
    import glob
    lines = [l for f in glob.glob(f"{scratch}/archive/*.json") for l in open(f)]
    assert "{}\n" in lines  # all-null rows are written as empty objects
