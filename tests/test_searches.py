"""Scans of delimited search files."""

from stayflow.sources.searches import read_delimited_strings


def test_delimited_scan_keeps_every_value_as_text(spark, tmp_path):
    lines = ['a|b|"c d"', '007|"x|y"|', '1.50|"say ""hi"""| z ', '|2014-02-30|é', '"two\\n lines"|b|c', "short"]
    (tmp_path / "part-1.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    found = read_delimited_strings(spark, str(tmp_path), sep="|")
    assert found.dtypes == [("a", "string"), ("b", "string"), ("c d", "string")]
    rows = [("007", "x|y", ""), ("1.50", 'say "hi"', " z "), ("", "2014-02-30", "é"), ("two\\n lines", "b", "c"), ("short", "", "")]
    assert [tuple(r) for r in found.collect()] == rows


def test_delimited_scan_of_a_header_alone(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("a,b\n")
    found = read_delimited_strings(spark, str(tmp_path))
    assert found.columns == ["a", "b"] and found.count() == 0
