"""Strict JSON checks.

Spark's JSON reader is lenient (single quotes, NaN, trailing text).  A value
is standard JSON here when, parsed with the strict options, wrapping it in
``[...]`` yields exactly one element and appending ``,0`` yields exactly two;
the second test rejects text after the value that would close the array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# JSON white space: space, tab, line feed, carriage return.
_OBJECT_START = r"^[ \t\n\r]*\{"


def is_strict_json(text: Column) -> Column:
    """True when ``text`` holds exactly one standard JSON value (null when text is null)."""
    one = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_OPTIONS))
    two = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_OPTIONS))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def is_strict_json_object(text: Column) -> Column:
    """True when ``text`` holds exactly one standard JSON object (false when null).

    The same two bracket tests as :func:`is_strict_json`, with the elements
    read as empty structs: the parser checks every token but skips the
    object's content instead of copying it into a string.
    """
    one = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<>>", STRICT_OPTIONS))
    two = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<struct<>>", STRICT_OPTIONS))
    return F.coalesce((one == 1) & (two == 2) & is_json_object(text), F.lit(False))


def is_json_object(text: Column) -> Column:
    """For strict JSON text: whether the value is an object."""
    return text.rlike(_OBJECT_START)


def numbers_as_strings(text: Column) -> Column:
    """Strict JSON text with every number put in quotes, so that a parser keeps ``1.50`` or ``1e3`` as written.

    Each match goes on where the last one ended and steps over whole strings, so digits inside them stay.
    """
    return F.regexp_replace(text, r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')
