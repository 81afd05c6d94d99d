from collections import Counter

import pytest

from stayflow.plans import exports as EX
from stayflow.schema import SEARCH_COLUMNS
from stayflow.sources.exports import read_exports
from tests.brute import export_files, split_quoted, strip_cr, typed, typed_row
from tests.oracle import norm


def expected_scan(tables):
    rows = []
    for fid, (sep, _, lines) in export_files(tables).items():
        for no, line in lines:
            text = strip_cr(line)
            if no > 1 and text != "":
                rows.append(typed_row(split_quoted(text, sep)))
    return Counter(tuple(norm(x) for x in r) for r in rows)


def expected_rejections(tables):
    out = {}
    for fid, (sep, _, lines) in export_files(tables).items():
        header = [strip_cr(l) for n, l in lines if n == 1]
        width = len(split_quoted(header[0], sep)) if header else 0
        for no, line in lines:
            text = strip_cr(line)
            if no <= 1 or text == "":
                continue
            fields = split_quoted(text, sep)
            if len(fields) != width:
                out[(fid, no)] = "field_count"
            elif any(f and typed(f, t.simpleString()) is None for f, (_, t) in zip(fields, SEARCH_COLUMNS)):
                out[(fid, no)] = "bad_value"
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_scan_matches_python_parsing(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = Counter(tuple(norm(x) for x in r) for r in EX.search_export_typed_scan_job(spark, tables).collect())
    assert got == expected_scan(tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_python_validation(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    clean, rejected = EX.validate_exports(*read_exports(spark, tables), f"{scratch}/v")
    got = {(r.file_id, r.line_no): r.reason for r in rejected.collect()}
    assert got == expected_rejections(tables)
    total = sum(1 for _, (_, _, ls) in export_files(tables).items() for n, l in ls if n > 1 and strip_cr(l) != "")
    assert clean.count() + len(got) == total


def test_load_by_month_replaces_only_batch_months(spark, sf001, scratch):
    from pyspark.sql import functions as F
    from stayflow.functions.time import utc_month
    from stayflow.sources.tables import read_searches
    table = f"{scratch}/by_month"
    current = read_searches(spark, sf001)
    batch = EX.search_export_typed_scan(*read_exports(spark, sf001))
    EX.replace_months(current, table)
    EX.replace_months(batch, table)
    first = Counter(tuple(norm(x) for x in r) for r in EX.read_month_table(spark, table).collect())
    EX.replace_months(batch, table)
    again = Counter(tuple(norm(x) for x in r) for r in EX.read_month_table(spark, table).collect())
    assert first == again
    months = batch.select(utc_month(F.col("date_time")).alias("m")).distinct()
    kept = current.withColumn("month", utc_month(F.col("date_time"))).join(
        months, F.col("month").eqNullSafe(F.col("m")), "left_anti")
    want = kept.unionByName(batch.withColumn("month", utc_month(F.col("date_time"))))
    assert Counter(tuple(norm(x) for x in r) for r in want.collect()) == first
