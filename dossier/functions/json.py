"""JSON column helpers built on ``from_json``.

A line is usable only when it is one JSON object. ``from_json`` with a
corrupt-record field flags truncated text, scalars, arrays, a leading
byte-order mark and type mismatches against the schema; a second object or
other text after the first is caught by ``is_one_value``. Numbers read as text
are plain decimals, never in exponent form. Both rules hold for nested text too.
Each helper returns a Column, so it works unchanged on streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
# White space around a line or a value (the characters Java regex \s matches).
WHITE_SPACE = " \t\n\r\f\u000b"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def trimmed(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text (null counts as blank)."""
    return F.coalesce(F.length(trimmed(text)) == 0, F.lit(True))


def strip_trailing_cr(text: Column) -> Column:
    """Drop one trailing carriage return, as a text-file reader would."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


# The rules below are SQL text: one expression for each level of a document, however long, is cheap to build. $ is the text read.
# A number without an exponent keeps its digits; one too long for 38 digits stays as it is.
PLAIN_DECIMAL = r"""
  CASE WHEN p NOT RLIKE '[eE]' THEN p
  WHEN try_cast(p AS DECIMAL(38, 18)) IS NOT NULL THEN regexp_replace(CAST(CAST(p AS DECIMAL(38, 18)) AS STRING), r'\.?0+$', '')
  ELSE coalesce(CAST(try_cast(p AS DECIMAL(38, 0)) AS STRING), p) END"""
# Only texts that hold a fraction or an exponent are rewritten, with numbers as strings: a JSON reader would turn them
# into binary fractions. Whole numbers read right as they are. The pieces are strings, what may be a number, and the rest.
PLAIN_NUMBERS = r"""
  CASE WHEN $ RLIKE r'[:,\[]\s*-?[0-9]+(?:\.[0-9]|[eE][0-9+-])' THEN array_join(transform(
    regexp_extract_all($, r'"(?:[^"\\]|\\.)*+"|[0-9.eE+-]+|[^"0-9.eE+-]+|"', 0),
    p -> CASE WHEN p RLIKE r'^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?([eE][+-]?[0-9]+)?$' THEN concat('"', """ + PLAIN_DECIMAL + r""", '"') ELSE p END), '')
  ELSE $ END"""
# The text must be the only element of an array put around it. Text that closes that array itself, as in {"a": 1}] more,
# must also be the only value of an object: no text closes both.
ONE_VALUE = r"""
  coalesce(json_array_length(concat('[', $, ']')) = 1
    AND ($ NOT RLIKE r'\}\s*\]' OR size(json_object_keys(concat('{"x":', $, '}'))) = 1), false)"""


def _rule(sql: str, text: str) -> Column:
    return F.expr(sql.replace("$ ", f"{text} ").replace("$,", f"{text},"))


def parse(text: Column, fields_ddl: str) -> Column:
    """``from_json`` of an object with the given fields plus a corrupt marker."""
    return F.from_json(text, f"STRUCT<{fields_ddl}, `{CORRUPT}`: STRING>", JSON_OPTIONS)


def parse_as_text(text: str, names: list[str]) -> Column:
    """``parse`` of a column (or field) with every field as text, numbers as plain decimals."""
    return parse(_rule(PLAIN_NUMBERS, text), text_fields(names))


def is_one_value(text: str) -> Column:
    """True when the column (or field) ``text`` is one JSON value and nothing else."""
    return _rule(ONE_VALUE, text)


def parsed_ok(text: str, parsed: Column) -> Column:
    """True when ``parsed``, parsed from the column ``text``, is one well-typed object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & is_one_value(text)


def is_json_object(text: str) -> Column:
    """True when the column ``text`` is one JSON object, whatever its keys."""
    return F.coalesce(parsed_ok(text, parse(F.col(text), "`_`: STRING")), F.lit(False))


def text_fields(names: list[str]) -> str:
    return ", ".join(f"`{n}`: STRING" for n in names)


def level(text: str, keys: list[str]) -> Column:
    """Parse one nesting level that may be an object or text holding one.

    Reading a value as STRING gives an object's JSON text and a string's
    content alike, so one ``from_json`` handles both spellings. Returns the
    struct of ``keys`` (as text); it or its fields are null when the level is
    absent or is not one object (see ``bad_level``).
    """
    return F.when(is_one_value(text), parse_as_text(text, keys))


def text_map(text: str) -> Column:
    """An object (or JSON text of one) as a map of key -> value text; null otherwise. A repeated key keeps its last value."""
    decoded = F.from_json(F.when(is_one_value(text), _rule(PLAIN_NUMBERS, text)), "MAP<STRING, STRING>", JSON_OPTIONS)

    def last_values(pairs: Column) -> Column:
        keys = F.array_distinct(F.map_keys(pairs))
        last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(pairs), lambda e: e["key"] == k), -1)["value"])
        return F.when(F.size(keys) < F.size(F.map_keys(pairs)), F.map_from_arrays(keys, last)).otherwise(pairs)

    # Bound to a lambda's argument, the decoded map is computed once for all its uses.
    return F.get(F.transform(F.array(decoded), last_values), 0)


def bad_level(text: str, parsed_level: Column) -> Column:
    """True when a present, non-null level is neither an object nor text holding one."""
    return F.col(text).isNotNull() & (parsed_level.isNull() | parsed_level[CORRUPT].isNotNull())


def last_match(arr: Column, label: str, label_field: str = "slice_name") -> Column:
    """The last element whose label equals ``label`` exactly, or null if none.

    Null labels never match. A null list counts as empty.
    """
    return F.try_element_at(F.filter(arr, lambda x: x[label_field] == F.lit(label)), F.lit(-1))


def lookup_or_blank(arr: Column, label: str, field: str, label_field: str = "slice_name") -> Column:
    """Field of the last matching element as text: '' when nothing matches, null when the match holds null."""
    m = last_match(arr, label, label_field)
    return F.when(m.isNull(), F.lit("")).otherwise(m[field].cast("string"))


def any_null_field(arr: Column, label: str, field: str, label_field: str = "slice_name") -> Column:
    """True when some element labelled ``label`` has a null or absent ``field``."""
    return F.coalesce(F.exists(arr, lambda x: (x[label_field] == F.lit(label)) & x[field].isNull()), F.lit(False))


def decimal_int(text: Column) -> Column:
    """A 64-bit integer when the text is a decimal integer, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def decode_once(df, **columns: Column):
    """Add ``columns`` so that each is computed exactly once per row.

    The optimizer pushes filters through projections by substituting column
    definitions, and merges projections the same way; with a JSON decode in
    the definition, a later ``reason IS NULL`` filter would decode every line
    again. Producing the columns from a one-element ``inline`` gives them
    their own operator, which filters and projections above only read.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
