import json
from collections import Counter

import pytest

from stayflow.plans import publishing as PB
from stayflow.plans.topics import typed_messages
from stayflow.schema import SEARCH_FIELDS, SEARCH_SCHEMA, TOPIC_RECORD_SCHEMA
from stayflow.sinks.topic import TopicSink, publish
from stayflow.sources.exports import read_exports
from stayflow.sources.tables import read_searches
from tests.brute import export_files, split_quoted, strip_cr
from tests.oracle import norm


def canon(topic, value):
    return (topic, json.dumps(json.loads(value), sort_keys=False))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quoted_publisher_matches_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = Counter()
    for fid, (sep, topic, lines) in export_files(tables).items():
        header = split_quoted(strip_cr(lines[0][1]), sep)
        for no, line in lines:
            text = strip_cr(line)
            if no > 1 and text != "":
                vals = split_quoted(text, sep)
                rec = {}
                for i, name in enumerate(header):
                    rec[name] = vals[i] if i < len(vals) else ""
                want[(topic, json.dumps(rec))] += 1
    got = Counter(canon(r.topic, r.value) for r in PB.csv_to_topic_job(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_literal_publisher_matches_line_splitting(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = Counter()
    for fid, (sep, topic, lines) in export_files(tables).items():
        header = lines[0][1].rstrip().split(sep)
        for no, line in lines[1:]:
            want[(topic, json.dumps(dict(zip(header, line.rstrip().split(sep)))))] += 1
    got = Counter(canon(r.topic, r.value) for r in PB.csv_to_topic_literal_job(spark, tables).collect())
    assert got == want


def test_literal_cases(spark):
    # made-up three-column file covering short, long, blank, quoted and padded lines
    files = spark.createDataFrame([(1, "f.csv", ",", "t")], "file_id long, path string, sep string, topic string")
    lines = ["a,b,c", "1,2,3", "1,,", "1", "1,2,3,4", "", '"x,y",2', " 1,2,3 \t"]
    lines_df = spark.createDataFrame([(1, i + 1, l) for i, l in enumerate(lines)], "file_id long, line_no long, line string")
    got = [json.loads(r.value) for r in PB.literal_export_messages(files, lines_df).orderBy("value").collect()]
    want = [{"a": "1", "b": "2", "c": "3"}, {"a": "1", "b": "", "c": ""}, {"a": "1"}, {"a": "1", "b": "2", "c": "3"},
            {"a": ""}, {"a": '"x', "b": 'y"', "c": "2"}, {"a": " 1", "b": "2", "c": "3"}]
    assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, want))
    quoted = [json.loads(r.value) for r in PB.export_messages(files, lines_df).collect()]
    assert {"a": "x,y", "b": "2", "c": ""} in quoted and {"a": "1", "b": "", "c": ""} in quoted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_messages_round_trip(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    searches = read_searches(spark, tables)
    path = f"{scratch}/topic"
    sent = publish(PB.search_messages(searches), TopicSink(recorded_path=path), topic="hotel-searches")
    assert sent == searches.count()
    recorded = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
    values = [json.loads(r.value) for r in recorded.selectExpr("CAST(value AS STRING) AS value").limit(50).collect()]
    assert all(list(v) == SEARCH_FIELDS and all(isinstance(x, str) for x in v.values()) for v in values)
    back = typed_messages(recorded).drop("partition", "offset")
    got = Counter(tuple(norm(x) for x in r) for r in back.collect())
    want = Counter(tuple(norm(x) for x in r) for r in searches.collect())
    assert got == want
