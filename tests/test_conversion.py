import os

from stayflow.plans.conversion import convert_csv_folder, dataset_schemas, read_csv_inferred


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def statuses(df):
    return {os.path.basename(r.path): (r.status, r.rows, r.error is None) for r in df.collect()}


def test_types_round_trip_and_failures(spark, scratch):
    src = f"{scratch}/in"
    write(f"{src}/test.csv", b"one,two,three\n-1.0,foo,True\n7.0,bar,False\n2.5,baz,True\n")
    write(f"{src}/bad.csv", b"\xff\xfe,x\n1,2\n")
    write(f"{src}/empty.csv", b"")
    write(f"{src}/header_only.csv", b"a,b\n")
    write(f"{src}/_hidden.csv", b"a\n1\n2\n")
    write(f"{src}/quoted.csv", b'a,b\n"x, y","line\nbreak"\n"say ""hi""",2\n')
    # entries that are not candidates
    write(f"{src}/a.txt", b"a\n1\n")
    write(f"{src}/b.CSV", b"a\n1\n")
    os.makedirs(f"{src}/c.csv", exist_ok=True)
    write(f"{src}/sub/d.csv", b"a\n1\n")
    out = f"{scratch}/out/nested"
    got = statuses(convert_csv_folder(spark, f"file:{src}", f"file:{out}"))
    assert got == {
        "test.csv": ("converted", 3, True), "bad.csv": ("failed", None, False),
        "empty.csv": ("failed", None, False), "header_only.csv": ("converted", 0, True),
        "_hidden.csv": ("converted", 2, True), "quoted.csv": ("converted", 2, True),
    }
    rows = spark.read.parquet(f"{out}/test.parquet")
    assert dict(rows.dtypes) == {"one": "double", "two": "string", "three": "boolean"}
    assert sorted(tuple(r) for r in rows.collect()) == [(-1.0, "foo", True), (2.5, "baz", True), (7.0, "bar", False)]
    q = sorted(tuple(r) for r in spark.read.parquet(f"{out}/quoted.parquet").collect())
    assert q == [("say \"hi\"", "2"), ("x, y", "line\nbreak")] or q == [("say \"hi\"", 2), ("x, y", "line\nbreak")]
    schemas = dataset_schemas(spark, f"file:{out}", convert_csv_folder(spark, f"file:{src}", f"file:{out}"))
    assert {r.dataset for r in schemas.collect()} == {"test.parquet", "header_only.parquet", "_hidden.parquet",
                                                      "quoted.parquet"}


def test_missing_output_folder_is_created(spark, scratch):
    os.makedirs(f"{scratch}/in", exist_ok=True)
    got = convert_csv_folder(spark, f"file:{scratch}/in", f"file:{scratch}/a/b/c")
    assert got.count() == 0 and os.path.isdir(f"{scratch}/a/b/c")


def test_rerun_replaces_output(spark, scratch):
    write(f"{scratch}/in/x.csv", b"a\n1\n")
    convert_csv_folder(spark, f"file:{scratch}/in", f"file:{scratch}/out").collect()
    write(f"{scratch}/in/x.csv", b"a\n1\n2\n")
    got = statuses(convert_csv_folder(spark, f"file:{scratch}/in", f"file:{scratch}/out"))
    assert got == {"x.csv": ("converted", 2, True)}
    assert spark.read.parquet(f"{scratch}/out/x.parquet").count() == 2


def test_single_line_mode_splits_records_at_newlines(spark, scratch):
    write(f"{scratch}/in/q.csv", b'a,b\n"x","y"\n1,2\n')
    got = statuses(convert_csv_folder(spark, f"file:{scratch}/in", f"file:{scratch}/out", multi_line=False))
    assert got == {"q.csv": ("converted", 2, True)}


def test_a_failed_copy_does_not_stop_the_others(spark, scratch, monkeypatch):
    def refuse(*_):
        raise OSError("no such store")

    monkeypatch.setattr("stayflow.plans.conversion.copy_files", refuse)
    write(f"{scratch}/in/_hidden.csv", b"a\n1\n")
    write(f"{scratch}/in/x.csv", b"a\n1\n")
    got = statuses(convert_csv_folder(spark, f"file:{scratch}/in", f"file:{scratch}/out"))
    assert got == {"_hidden.csv": ("failed", None, False), "x.csv": ("converted", 1, True)}


def test_many_small_files_convert_together_as_each_would_alone(spark, scratch):
    odd = ["1,234", "1e5", " 12", "5.", "+7", "007", "0x1p3", "NaN", "Inf", "12:30", "2014-02-30", "2014-2-3", "2014-02-28", "2014-02-28 10:00:00",
           "2014-02-28T10:00:00Z", "TRUE", "12345678901", "123456789012345678901234", "said \"\"hi\"\"", "0.5", "-.5", "1d", "٣", "555-1234", ""]
    os.makedirs(f"{scratch}/in")
    values = [(v, w) for i, v in enumerate(odd) for w in (odd[i], odd[(i + 1) % len(odd)], "3")]
    for i, (v, w) in enumerate(values):
        with open(f"{scratch}/in/it's 1%20 = {i}.csv", "w", encoding="utf-8") as f:
            f.write(f'a,"b c",a\n"{v}",x,1\n"{w}","two\nlines",\n')
    for i in range(len(values), len(values) + 300):
        values.append((str(i), "1.5"))
        with open(f"{scratch}/in/it's 1%20 = {i}.csv", "w") as f:
            f.write(f'a,"b c",a\n"{i}",x,1\n"1.5","two\nlines",\n')
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    for _ in range(2):  # the second run replaces the outputs of the first
        found = convert_csv_folder(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert jobs() - before < 2 * len(values)
    assert [(r["status"], r["rows"]) for r in found] == [("converted", 2)] * len(values)
    for i in range(80):
        alone = read_csv_inferred(spark, f"{scratch}/in/it's 1%20 = {i}.csv")
        together = spark.read.parquet(f"{scratch}/out/it's 1%20 = {i}.parquet")
        assert together.schema == alone.schema, values[i]
        assert str(together.collect()) == str(alone.collect())


def test_words_that_hold_nan_or_inf_take_no_jobs_of_their_own(spark, scratch):
    names = ["Infantes", "Lonan", "San Fernando", "Trueba", "Tinfa", "Ğnan"]  # made up for the test
    for i in range(60):
        write(f"{scratch}/in/50%25 {i}.csv", f"id,name,mixed\n{i},{names[i % 6]},1e5\n2,,{names[i % 6]}\n".encode())
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    for _ in range(2):  # the second run replaces the outputs of the first
        before = jobs()
        assert {r["rows"] for r in convert_csv_folder(spark, f"{scratch}/in", f"{scratch}/50% out").collect()} == {2}
        assert jobs() - before < 60
    assert sorted(os.listdir(f"{scratch}/50% out")) == sorted(f"50%25 {i}.parquet" for i in range(60))
    for i in range(6):
        alone, together = read_csv_inferred(spark, f"{scratch}/in/50%25 {i}.csv"), spark.read.parquet(f"{scratch}/50% out/50%25 {i}.parquet")
        assert together.schema == alone.schema and together.collect() == alone.collect()
