"""Converting a landing folder of CSV files to Parquet, one dataset per file.

Candidates are the regular files directly in the folder whose name ends in
lower-case ``.csv``. Each is read alone (header line, double-quote quoting with
fields that may span lines, types inferred per file) and written as its own
Parquet dataset ``<name>.parquet``, replacing earlier output; files are never
combined. A failing file (empty, invalid UTF-8, unreadable) is reported and does
not stop the others. Small files with the same columns are converted together, up to
``TOGETHER`` of them by a few Spark jobs; all others by concurrent jobs of their own,
each distributed over its file's input.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stayflow.sources.folders import Entry, copy_files, is_hidden, list_folder, make_dirs, make_missing_dirs
from stayflow.workspace import new_work_dir

STATUS_SCHEMA = "path string, status string, rows bigint, error string"
#: Files up to this many bytes are converted together.
SMALL_FILE = 16 << 20
#: So many files at most are converted by the same jobs. Spark puts the files of a job in place one by one, those of
#: concurrent jobs at the same time.
TOGETHER = 500
#: Values whose type depends on what stands before them in the file.
UNUSUAL = "unusual"
#: Values that are nothing but text, which makes their column text whatever else is in it.
TEXT = "text"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def candidates(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> list[Entry]:
    """Regular files directly in ``folder`` named ``*.csv`` (lower case), modified at or after ``since``."""
    found = [e for e in list_folder(spark, folder) if not e.is_dir and e.name.endswith(".csv")]
    if since is not None:
        found = [e for e in found if e.modified >= since]
    return sorted(found, key=lambda e: e.name)


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return (
        spark.read.option("header", "true")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read one CSV file with a header, quoting and per-file type inference."""
    return _csv_reader(spark, multi_line).option("inferSchema", "true").csv(path)


def has_invalid_utf8(spark: SparkSession, path: str) -> bool:
    """True when some line of the file is not valid UTF-8 (checked by Spark tasks, line by line)."""
    bad = spark.read.text(path).where(~F.expr("is_valid_utf8(value)"))
    return bad.limit(1).count() > 0


def output_name(name: str) -> str:
    return name[: -len(".csv")] + ".parquet"


def convert_file(
    spark: SparkSession, entry: Entry, readable_path: str, output_dir: str, multi_line: bool = True
) -> tuple:
    """Convert one file; returns its status row (path, status, rows, error)."""
    if entry.length == 0:
        return (entry.path, "failed", None, "empty file")
    try:
        if has_invalid_utf8(spark, readable_path):
            return (entry.path, "failed", None, "invalid UTF-8")
        seen = Observation(f"rows-{entry.name}")
        df = read_csv_inferred(spark, readable_path, multi_line).observe(seen, F.count(F.lit(1)).alias("rows"))
        df.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{output_name(entry.name)}")
        return (entry.path, "converted", int(seen.get["rows"]), None)
    except Exception as exc:  # a bad file must not stop the folder
        return (entry.path, "failed", None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}")


def visible_paths(spark: SparkSession, entries: list[Entry]) -> dict[str, str]:
    """Where to read each entry from: names starting with '_' or '.', which Spark's readers skip, need a copy
    under a visible name in this run's own folder (see ``copy_files``)."""
    staging = new_work_dir(spark, "visible-copies")
    hidden = [e for e in entries if is_hidden(e.name) and e.length > 0]
    copies = {e.path: f"{staging}/{uuid.uuid4().hex}-{i}.csv" for i, e in enumerate(hidden)}
    return {e.path: copies.get(e.path, e.path) for e in entries}


@contextmanager
def _paths_listed_in_few_tasks(spark: SparkSession):
    """Meanwhile, Spark looks up the paths that it is given in a few tasks per core instead of one task per path."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _kind_of_value(value: Column) -> Column:
    """A value of which Spark's type inference says the same as of ``value``, so that a few stand for a whole column.

    Null for an empty one, ``UNUSUAL`` for numbers such as 1e5 or beyond 64 bits.
    """
    fits = lambda kind: value.try_cast(kind).isNotNull()
    time = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    whole = value.rlike(r"^[+-]?[0-9]+$")
    # No number, date or time starts with a letter, but for NaN, Infinity and times such as T10:30.
    word = value.rlike(r"^(?!(?i:nan|inf|true|false|t[0-9]))\p{L}")
    no_type = ~fits("double") & ~fits("date") & ~fits("timestamp") & ~value.rlike(r"(?i)^\s*[+-]?(nan|inf|infinity|true|false)\s*$")
    return (
        F.when(value.isNull() | (value == ""), None)
        .when(word, TEXT)
        .when(whole & fits("int"), "1")
        .when(whole & fits("bigint"), "3000000000")
        .when(value.rlike(r"^[+-]?[0-9]*\.[0-9]+([eE]-[0-9]+)?$"), "1.5")
        .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & fits("date"), "2000-01-01")
        .when(value.rlike(time + "$") & fits("timestamp"), "2000-01-01 00:00:00")
        .when(value.rlike(time + "(Z|[+-][0-9]{2}:[0-9]{2})$") & fits("timestamp"), "2000-01-01 00:00:00Z")
        .when(F.lower(value).isin("true", "false"), "true")
        .when(no_type & value.rlike(r"[^\p{Nd}\s+\-.,eE]|[0-9.]-"), TEXT)
        .otherwise(UNUSUAL)
    )


def _inferred_types(spark: SparkSession, columns: set[tuple[str, ...]]) -> dict:
    """The type that Spark infers for a column of each of these sets of values."""
    types, todo = {}, sorted(columns)
    for first in range(0, len(todo), 1000):
        some = todo[first : first + 1000]
        cell = lambda values, i: values[i] if i < len(values) else ""
        # The first cell keeps lines from being empty.
        lines = [",".join(["0", *(cell(c, i) for c in some)]) for i in range(max(1, *map(len, some)))]
        table = spark.read.csv(spark.sparkContext.parallelize(lines, 1), inferSchema=True)
        types |= {c: f.dataType for c, f in zip(some, table.schema.fields[1:], strict=True)}
    return types


def _write_datasets(rows: DataFrame, file_name: Column, outputs: dict[str, str], replace: bool) -> None:
    """Write the rows of each file (a key of ``outputs``) as a dataset at its place, replacing what is there if asked to.

    The datasets are the partitions of a table that exists only meanwhile, each with a location of its own.
    """
    spark = rows.sparkSession
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    table, part = f"converted_{uuid.uuid4().hex}", f"file_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    root = new_work_dir(spark, "converted-table")
    make_dirs(spark, root)  # Spark replaces nothing in a table whose folder is missing
    spark.sql(f"CREATE TABLE {table} ({columns}, {part} STRING) USING parquet PARTITIONED BY ({part}) LOCATION {quoted(root)}")
    try:
        places = [f"PARTITION ({part} = {quoted(name)}) LOCATION {quoted(path)}" for name, path in outputs.items()]
        for first in range(0, len(places), 500):
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(places[first : first + 500])}")
        rows.select("*", file_name.alias(part)).write.insertInto(table, overwrite=replace)
    finally:
        spark.sql(f"DROP TABLE {table}")  # the files stay, since the table has a location


def _convert_alike(spark: SparkSession, paths: dict[str, str], multi_line: bool, new: set[str]) -> dict[str, int]:
    """Convert files with the same header line, given by path with their outputs; returns the rows of those converted.

    Outputs whose names are in ``new`` are empty folders, with nothing to replace.
    """
    # Spark gives file names in the form that they have in a URL.
    reader, by_name = _csv_reader(spark, multi_line), {p.rsplit("/", 1)[-1]: p for p in paths}
    names = reader.csv(next(iter(paths))).columns
    as_text = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
    file_name = F.col("_metadata.file_name")
    kinds = [F.array_sort(F.collect_set(_kind_of_value(F.col(c)))).alias(c) for c in as_text.names]
    files = reader.schema(as_text).csv(list(paths)).groupBy(file_name.alias("file")).agg(F.count("*").alias("rows"), *kinds)
    settled = [F.when(F.array_contains(c, TEXT), F.array(F.lit(TEXT))).otherwise(F.col(c)).alias(c) for c in as_text.names]
    usual = ~F.array_contains(F.flatten(F.array(*as_text.names)), UNUSUAL)
    files = files.select("file", "rows", *settled).where(usual)
    found = [(r["file"], r["rows"], tuple(tuple(r[c]) for c in as_text.names)) for r in files.collect()]
    types = _inferred_types(spark, {column for _, _, columns in found for column in columns}) if found else {}
    alike, converted = defaultdict(dict), {}
    for name, rows, columns in found:
        replace = paths[by_name[unquote(name)]].rsplit("/", 1)[-1] not in new
        alike[tuple(types[c] for c in columns), replace][name] = rows
    for (column_types, replace), rows in alike.items():
        schema = StructType([StructField(n, t) for n, t in zip(names, column_types)])
        typed = _csv_reader(spark, multi_line).schema(schema).csv([by_name[unquote(n)] for n in rows])
        _write_datasets(typed, file_name, {n: paths[by_name[unquote(n)]] for n in rows}, replace)
        converted |= {by_name[unquote(n)]: count for n, count in rows.items()}
    return converted


def convert_small_files(
    spark: SparkSession, entries: list[Entry], readable: dict[str, str], output_dir: str, parallelism: int, multi_line: bool
) -> list[tuple]:
    """Convert small files together; returns the status rows of those that are settled.

    Left for jobs of their own are files without rows, with unusual numbers, or that can't be read along with others.
    """
    by_name = {readable[e.path].rsplit("/", 1)[-1]: e for e in entries}
    first_line = F.substring_index("value", "\n", 1)
    # A quote that is still open, or an empty line, means that the header goes on.
    plain = (F.length(F.regexp_replace(first_line, '[^"]', "")) % 2 == 0) & (F.trim(F.regexp_replace(first_line, "\r", "")) != "")
    contents = spark.read.format("binaryFile").load([readable[e.path] for e in entries])
    looked_at = contents.select(F.col("_metadata.file_name").alias("file"), F.col("content").cast("string").alias("value")).select(
        "file", F.expr("is_valid_utf8(value)").alias("valid"), F.when(plain, F.sha2(first_line, 256)).alias("header")
    )
    statuses, headers = [], defaultdict(dict)
    for r in looked_at.collect():
        entry = by_name[unquote(r["file"])]
        if not r["valid"]:
            statuses.append((entry.path, "failed", None, "invalid UTF-8"))
        elif r["header"]:
            headers[r["header"]][readable[entry.path]] = f"{output_dir.rstrip('/')}/{output_name(entry.name)}"

    alike = [list(paths.items()) for paths in headers.values() if len(paths) > 1]
    together = [dict(paths[first : first + TOGETHER]) for paths in alike for first in range(0, len(paths), TOGETHER)]
    try:
        new = make_missing_dirs(spark, output_dir, [place.rsplit("/", 1)[-1] for paths in together for place in paths.values()])
    except Exception:  # a store that tasks can't make folders in; Spark makes them as it replaces outputs
        new = set()

    def convert(paths: dict[str, str]) -> dict[str, int]:
        try:
            return _convert_alike(spark, paths, multi_line, new)
        except Exception:  # one of them is at fault; by themselves, the others convert
            return {}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        converted = {path: rows for found in pool.map(convert, together) for path, rows in found.items()}
    return statuses + [(e.path, "converted", converted[readable[e.path]], None) for e in entries if readable[e.path] in converted]


def convert_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    since: dt.datetime | None = None,
    parallelism: int = 8,
    multi_line: bool = True,
) -> DataFrame:
    """Convert every candidate of ``input_dir`` into ``output_dir``; one status row per candidate.

    With ``since``, only candidates modified at or after it are processed; the
    outputs of older files are left in place and they are not reported.
    ``parallelism`` files are converted at once. ``multi_line`` lets quoted
    fields span lines; switching it off lets Spark split a large file over
    many tasks, for files known to keep each record on one line.
    """
    make_dirs(spark, output_dir)
    todo = candidates(spark, input_dir, since)
    readable = visible_paths(spark, todo)
    small = [e for e in todo if 0 < e.length <= SMALL_FILE]
    copied, settled = set(), {}
    try:
        copies = [(e.path, readable[e.path]) for e in small if readable[e.path] != e.path]
        copy_files(spark, copies)
        copied = {path for path, _ in copies}
        if len(small) > 1:
            with _paths_listed_in_few_tasks(spark):
                settled = {s[0]: s for s in convert_small_files(spark, small, readable, output_dir, parallelism, multi_line)}
    except Exception:  # a file that can't be read must not stop the folder; each is tried by itself
        settled = {}

    def convert(entry: Entry) -> tuple:
        if entry.path in settled:
            return settled[entry.path]
        if readable[entry.path] != entry.path and entry.path not in copied:
            try:
                copy_files(spark, [(entry.path, readable[entry.path])])
            except Exception as exc:  # a file that can't be copied must not stop the folder
                return (entry.path, "failed", None, f"copy failed: {str(exc).splitlines()[0][:500]}")
        return convert_file(spark, entry, readable[entry.path], output_dir, multi_line)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        statuses = list(pool.map(convert, todo))
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def _written_schemas(batches):
    """The schema that Spark noted in each Parquet file."""
    for pdf in batches:
        notes = [pq.read_schema(pa.BufferReader(content)).metadata[b"org.apache.spark.sql.parquet.row.metadata"] for content in pdf["content"]]
        yield pd.DataFrame({"dataset": pdf["dataset"], "noted": [n.decode() for n in notes]})


def dataset_schemas(spark: SparkSession, output_dir: str, statuses: DataFrame) -> DataFrame:
    """Column names and inferred types of each converted dataset: (path, dataset, position, column_name, data_type)."""
    paths = [r["path"] for r in statuses.where(F.col("status") == "converted").select("path").collect()]
    places = {p: f"{output_dir.rstrip('/')}/{output_name(p.rstrip('/').rsplit('/', 1)[-1])}" for p in paths}
    schemas = {}
    if places:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        small = files.load(sorted(set(places.values()))).where(F.col("length") <= SMALL_FILE)
        small = small.select(F.element_at(F.split("path", "/"), -2).alias("dataset"), "content")
        noted = small.mapInPandas(_written_schemas, "dataset string, noted string").distinct()
        schemas = {r["dataset"]: StructType.fromJson(json.loads(r["noted"])) for r in noted.collect()}
    rows = []
    for path, place in places.items():
        name = place.rsplit("/", 1)[-1]
        for i, f in enumerate((schemas.get(name) or spark.read.parquet(place).schema).fields):
            rows.append((path, name, i + 1, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "path string, dataset string, position int, column_name string, data_type string")
