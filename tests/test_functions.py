import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.functions.delimited import literal_fields, quoted_fields
from stayflow.functions.values import parse_utc_timestamp, typed_value


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_timestamps(spark):
    got = one(spark, ["2020-01-02 03:04:05", "", "bad", "2020-02-30 00:00:00", "2020-01-02",
                      "2020-01-02 03:04:05.123", " 2020-01-02 03:04:05", None], parse_utc_timestamp)
    assert got[0] == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * 7


def test_strict_numbers(spark):
    ints = one(spark, ["12", "+5", "-3", " 5", "5 ", "twelve", "9999999999", "1e3", "", "NULL", "NA"],
               lambda c: typed_value(c, T.IntegerType()))
    assert ints == [12, 5, -3, None, None, None, None, None, None, None, None]
    bytes_ = one(spark, ["127", "128", "-128", "-129"], lambda c: typed_value(c, T.ByteType()))
    assert bytes_ == [127, None, -128, None]
    doubles = one(spark, ["1.5", "1e3", ".5", "5.", "NaN", "Infinity", "1,5", "-2.5E-2"],
                  lambda c: typed_value(c, T.DoubleType()))
    assert doubles == [1.5, 1000.0, 0.5, 5.0, None, None, None, -0.025]
    dates = one(spark, ["2014-02-28", "2014-02-30", "2014-2-3", "2014-02-28 "], lambda c: typed_value(c, T.DateType()))
    assert dates == [dt.date(2014, 2, 28), None, None, None]


def test_quoted_and_literal_splitting(spark):
    df = spark.createDataFrame([
        ('a,"b,c",d', ","), (',40,4', ","), ('x\ty\t\t', "\t"), ('p|q', "|"), ('1,"x""y",3', ","),
        ('a;b;', ";"), ('ab"c,d', ","),
    ], "line string, sep string")
    got = [r[0] for r in df.select(quoted_fields(F.col("line"), F.col("sep"))).collect()]
    assert got == [["a", "b,c", "d"], ["", "40", "4"], ["x", "y", "", ""], ["p", "q"], ["1", 'x"y', "3"],
                   ["a", "b", ""], ['ab"c', "d"]]
    lit = [r[0] for r in df.select(literal_fields(F.col("line"), F.col("sep"))).collect()]
    assert lit[0] == ["a", '"b', 'c"', "d"] and lit[2] == ["x", "y"]
