"""Message payloads, quoted lines and repeated loads at their edges. All payloads are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.delimited import quoted_fields, strip_line_ending
from stayflow.functions.messages import decode_object, is_json_object
from stayflow.plans.quality import split_by_stay_dates, search_column_profile
from stayflow.schema import SEARCH_FIELDS, SEARCH_SCHEMA
from stayflow.sinks.index import IndexSink
from stayflow.streaming.indexing import write_documents

WHOLE = ['{"a":"x"}', ' {"a":"x"}\n', '{"a":"x"}\t', "{}", '{"a":{"b":[1,2]}}', '{"a":"}{"}']
BROKEN = [
    "", "nope", "null", "[1]", "1", '{"a":"x"', '{"a":"x"}{"b":"y"}', '{"a":"x"}}', "{'a':'x'}", '{"a":"x\ty"}',
    '{"a":"x"} junk', "{},0] x", "{},0]}", '{},{"b":1}', '{},"b":{}', '{"a":NaN}',
]


def test_only_one_whole_object_counts(spark):
    rows = spark.createDataFrame([(t,) for t in WHOLE + BROKEN], "t string")
    got = {r.t: r.ok for r in rows.select("t", is_json_object(F.col("t")).alias("ok")).collect()}
    assert {t for t, ok in got.items() if ok} == set(WHOLE)


def test_invalid_utf8_is_no_object(spark):
    rows = spark.createDataFrame([(bytearray(b'{"a":"\xff"}'),)], "v binary")
    assert not rows.select(is_json_object(F.col("v").cast("string"))).first()[0]


def test_text_after_an_object_decodes_to_nulls(spark):
    rows = spark.createDataFrame([('{"a":"x"} junk',), ('{"a":"x"}\n',)], "t string")
    schema = T.StructType([T.StructField("a", T.StringType())])
    assert [r[0] for r in rows.select(decode_object(F.col("t"), schema)["a"]).collect()] == [None, "x"]


@pytest.mark.parametrize(
    "line, fields",
    [
        ('"' + "y" * 100_000 + '",b', ["y" * 100_000, "b"]),
        ("z" * 100_000 + ",b", ["z" * 100_000, "b"]),
        ("a\rb,c", ["a\rb", "c"]),
        ("a b,c", ["a b", "c"]),
        ('"a\rb,""q""",c', ['a\rb,"q"', "c"]),
        (",,", ["", "", ""]),
    ],
)
def test_quoted_fields_lose_nothing(spark, line, fields):
    row = spark.createDataFrame([(line, ",")], "line string, sep string")
    assert row.select(quoted_fields(F.col("line"), F.col("sep"))).first()[0] == fields


def test_one_final_carriage_return_ends_a_line(spark):
    row = spark.createDataFrame([("a\r\r",)], "line string")
    assert row.select(strip_line_ending(F.col("line"))).first()[0] == "a\r"


def test_bulk_loads_keep_earlier_documents(spark, scratch):
    sink = IndexSink(root=scratch)
    schema = T.StructType([T.StructField("a", T.StringType())])
    write_documents(sink, spark.createDataFrame([("1",), ("2",)], schema), "loads")
    write_documents(sink, spark.createDataFrame([("3",)], schema), "loads")
    assert sorted(r.a for r in sink.read(spark, "loads", schema).collect()) == ["1", "2", "3"]


def test_streams_with_own_checkpoints_keep_each_others_documents(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType())])
    spark.createDataFrame([("1",), ("2",)], schema).write.parquet(f"{scratch}/in")
    sink = IndexSink(root=scratch)
    for name in ("one", "two", "two"):  # the third run finds nothing new
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in").writeStream
        stream = stream.foreachBatch(lambda batch, epoch: sink.write_batch(batch, epoch, "shared"))
        stream.option("checkpointLocation", f"{scratch}/{name}").trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.a for r in sink.read(spark, "shared", schema).collect()) == ["1", "1", "2", "2"]


def test_profile_of_an_empty_log_and_of_zeros(spark):
    empty = search_column_profile(spark.createDataFrame([], SEARCH_SCHEMA)).collect()
    assert len(empty) == len(SEARCH_FIELDS) and {r.rows for r in empty} == {0}
    zeros = spark.createDataFrame([(0.0,), (-0.0,)], "orig_destination_distance double")
    zeros = zeros.select(*(F.col(f.name) if f.name in zeros.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SEARCH_SCHEMA))
    found = {r.column_name: r.distinct_values for r in search_column_profile(zeros).collect()}
    assert found["orig_destination_distance"] == 1


@pytest.mark.parametrize("nights, clean, bad", [(2, 1, 0), (-2, 0, 1)])
def test_stay_dates_all_clean_or_all_bad(spark, scratch, nights, clean, bad):
    given = {"srch_ci": F.to_date(F.lit("2014-03-05")), "srch_co": F.date_add(F.lit("2014-03-05"), nights)}
    row = spark.range(1).select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SEARCH_SCHEMA))
    found = split_by_stay_dates(row, f"{scratch}/stays")
    assert [d.count() for d in found] == [clean, bad]
