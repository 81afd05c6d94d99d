"""Splitting delimited text lines into fields, per line, with the file's separator.

Two dialects are offered:

* quote-aware: a field wrapped in double quotes may hold the separator, and a
  doubled quote inside it stands for one quote;
* literal: the line is cut at every separator and quotes are ordinary characters.

The separator is a column, so files with different separators are split in one
pass without grouping them first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted_regex_literal(sep: Column) -> Column:
    return F.concat(F.lit("\\Q"), sep, F.lit("\\E"))


def strip_line_ending(line: Column) -> Column:
    """Drop a carriage return that ends a line (CRLF files)."""
    return F.regexp_replace(line, "\r\\z", "")


def quoted_fields(line: Column, sep: Column) -> Column:
    """Fields of a line with double-quote quoting, unquoted; array<string>."""
    s = _quoted_regex_literal(sep)
    # Every field is matched together with the separator before it (the line is
    # prefixed with one), so no match is empty and leading empty fields survive.
    # Possessive repeats keep long fields from exhausting the stack.
    field = F.concat(F.lit("(?s)"), s, F.lit('("(?:[^"]++|"")*+"(?='), s, F.lit('|\\z)|(?:(?!'), s, F.lit(').)*+)'))
    raw = F.regexp_extract_all(F.concat(sep, line), field, 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike('(?s)^"(?:[^"]++|"")*+"\\z'),
            F.regexp_replace(F.regexp_extract(f, '(?s)^"(.*)"\\z', 1), '""', '"'),
        ).otherwise(f),
    )


def literal_fields(line: Column, sep: Column) -> Column:
    """Pieces of a line cut at every literal separator, after trailing white space is removed."""
    trimmed = F.regexp_replace(line, "\\s+$", "")
    return F.split(trimmed, _quoted_regex_literal(sep), -1)


def paired_record(names: Column, values: Column, pad: bool) -> Column:
    """A map pairing header names with a line's values, in header order.

    With ``pad`` a short line fills missing values with ``""`` and every name is
    present; without it the pairing stops at the shorter list. Values beyond the
    names are dropped. A repeated name keeps its last value at its first place.

    Pass plain column references: parse the arrays into columns first, so the
    parsing is not repeated inside the per-element functions.
    """
    n = F.size(names)
    v = F.size(values)
    if pad:
        keys = names
        vals = F.slice(F.concat(values, F.array_repeat(F.lit(""), F.greatest(n - v, F.lit(0)))), 1, n)
    else:
        width = F.least(n, v)
        keys = F.slice(names, 1, width)
        vals = F.slice(values, 1, width)
    distinct = F.array_distinct(keys)
    last_pos = F.transform(distinct, lambda k: F.size(keys) - F.array_position(F.reverse(keys), k) + 1)
    deduplicated = F.map_from_arrays(
        distinct, F.transform(last_pos, lambda p: F.try_element_at(vals, p.cast("int")))
    )
    return F.when(F.size(distinct) == F.size(keys), F.map_from_arrays(keys, vals)).otherwise(deduplicated)
