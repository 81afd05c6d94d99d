"""Message payloads: binary to text, JSON objects to columns and back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_text(value: Column) -> Column:
    """The message payload bytes read as UTF-8 text."""
    return value.cast("string")


#: Of an element that the parser must find right after a text, the member that holds the text's hash.
_END = "~end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
#: A number outside quotes, with all before it since the last one. Whole numbers only, and no names of members.
_BARE_NUMBER = (
    r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9a-zA-Z.+\-]|\s*+:)"
)
_MAY_HOLD_NUMBERS = r'(?:"\s*+:|[,\[])\s*+-?[0-9]'
#: Stands before numbers that were put in quotes; no published text starts with this control character.
_NUMBER_MARK = "\x01#"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _parsed(text: Column, schema: T.StructType, use: Callable[[Column], Column]) -> Column:
    """``use`` of the object that ``text`` is, or null unless it is one complete JSON object in valid UTF-8.

    Spark's parsers stop after the first value. So the text is parsed as the first of two elements, the second of
    which holds the text's own hash: no text can close the list early and still end with that.
    """
    ending = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), ending, F.lit('"}]'))
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())]))
    possible = F.btrim(text, F.lit(" \t\r\n")).startswith("{") & F.is_valid_utf8(text)

    def checked(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.try_element_at(found, F.lit(2))[_END] == ending)
        return F.when(whole, use(found[0]))

    return F.when(possible, _with(F.from_json(listed, elements, _STRICT), checked))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object in valid UTF-8, with nothing but white space around it."""
    return F.coalesce(_parsed(text, T.StructType(), lambda _: F.lit(True)), F.lit(False))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object in the order written; null for anything else."""
    return F.when(is_json_object(text), F.json_object_keys(text))


def decode_object(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a struct of ``schema``; null for anything that is not one whole object.

    Members are matched by exact name; unknown members are ignored, missing
    members and JSON null give null. String fields take numbers exactly as written,
    booleans as their JSON text and nested values as compact JSON.
    """
    as_is = lambda found: F.struct(*(found[f.name].alias(f.name) for f in schema.fields))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if len(texts) < len(schema.fields):
        return _parsed(text, schema, as_is)

    def unmarked(value: Column) -> Column:
        nested = F.regexp_replace(value, r'"\\u0001#([^"]*+)"', "$1")
        return F.when(value.startswith(_NUMBER_MARK), F.substring(value, 3, 1 << 30)).when(value.rlike(r"^[\[{]"), nested).otherwise(value)

    # The parser would turn 1.50 into 1.5 and cut long numbers, so numbers are put in quotes first.
    quoted = F.regexp_replace(text, _BARE_NUMBER, '$1"\\\\u0001#$2"')
    exact = _parsed(quoted, schema, lambda found: F.struct(*(unmarked(found[n]).alias(n) for n in texts)))
    return F.when(text.rlike(_MAY_HOLD_NUMBERS), exact).otherwise(_parsed(text, schema, as_is))


def decode_columns(
    df: DataFrame, text: Column, schema: T.StructType, keep: list[str] | None = None, objects_only: bool = False
) -> DataFrame:
    """Decode ``text`` and promote the schema's fields to top-level columns.

    A null or malformed payload yields a row of nulls, or no row with ``objects_only``.
    """
    keep = keep or []
    message = decode_object(text, schema)
    if objects_only:  # as a filter, this would parse every payload a second time
        message = F.explode(F.filter(F.array(message), lambda m: m.isNotNull()))
    decoded = df.select(*keep, message.alias("_msg"))
    return decoded.select(*keep, *[F.col("_msg")[f.name].alias(f.name) for f in schema.fields])


def string_schema(names: list[str]) -> T.StructType:
    """An all-string schema over ``names``, the form of every published message."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def decode_search_columns(
    df: DataFrame, text: Column, keep: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Decode search messages into typed search columns (all 24, or just ``fields``); other payloads give no row.

    Each field takes the member with exactly its name; a missing member, JSON
    null, empty string or text that is not wholly valid for the column's type
    gives null. A bad field never drops its row. Naming ``fields`` parses only
    those members.
    """
    from stayflow.functions.values import typed_value
    from stayflow.schema import SEARCH_COLUMNS

    keep = keep or []
    wanted = [(n, t) for n, t in SEARCH_COLUMNS if fields is None or n in fields]
    decoded = decode_columns(df, text, string_schema([n for n, _ in wanted]), keep, objects_only=True)
    return decoded.select(*keep, *[typed_value(F.col(n), t).alias(n) for n, t in wanted])
