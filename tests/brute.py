"""Plain-Python versions of the parsing rules, used as expected results."""

from __future__ import annotations

import csv
import datetime as dt
import re

from stayflow.schema import SEARCH_COLUMNS

from tests.oracle import duck

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def typed(v, type_name):
    if not v:
        return None
    if type_name in ("tinyint", "int") and _INT.fullmatch(v):
        n = int(v)
        lim = 127 if type_name == "tinyint" else 2**31 - 1
        return n if -lim - 1 <= n <= lim else None
    if type_name == "double" and _DEC.fullmatch(v):
        return float(v)
    if type_name == "date" and _DATE.fullmatch(v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    if type_name == "timestamp" and _TS.fullmatch(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def typed_row(fields):
    return tuple(typed(fields[i] if i < len(fields) else None, t.simpleString())
                 for i, (_, t) in enumerate(SEARCH_COLUMNS))


def split_quoted(text, sep):
    return next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True, strict=False))


def export_files(tables):
    """{file_id: (sep, topic, [lines in line_no order])}."""
    con = duck(tables)
    files = {fid: (sep, topic) for fid, sep, topic in con.execute(
        "SELECT file_id, sep, topic FROM export_files").fetchall()}
    out = {fid: (sep, topic, []) for fid, (sep, topic) in files.items()}
    for fid, no, line in con.execute("SELECT file_id, line_no, line FROM export_lines ORDER BY 1, 2").fetchall():
        if fid in out:
            out[fid][2].append((no, line))
    return out


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line
