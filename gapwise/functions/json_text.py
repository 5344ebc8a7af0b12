"""Helpers for type-preserving JSON parsing.

With string fields, ``from_json`` parses ``{"a":1}`` and ``"{\\"a\\":1}"`` to the same text and
rounds decimals to double precision. Where that matters, the JSON is first rewritten so that the
first character of each value identifies its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substr,
    substring,
    substring_index,
    when,
)

# Spark's parser accepts single quotes and NaN by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_TAG = "s"
NUMBER_TAG = "n"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_STRING = rf'\G([^"]*+")({_STRING_BODY}")'
_NUMBER = r"(-?)(\d+)\.?(\d*)[eE](.*)"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)(-?\d[\d.eE+-]*+)'


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including field names, with ``STRING_TAG``."""
    return regexp_replace(text, _NEXT_STRING, f"$1{STRING_TAG}$2")


def tag_numbers(text: Column) -> Column:
    """Quote every number in valid JSON, prefixing its original text with ``NUMBER_TAG``."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{NUMBER_TAG}$2"')


def strip_tag(value: Column) -> Column:
    """Remove the type tag from a field name or value parsed from tagged JSON."""
    has_tag = substring(value, 1, 1).isin(STRING_TAG, NUMBER_TAG)
    return when(has_tag, substr(value, lit(2))).otherwise(value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a value parsed from JSON with tagged strings."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def truncate_json_number(number: Column) -> Column:
    """Parse a JSON number as a bigint, truncating the fraction; return null on overflow."""
    magnitude = F.abs(number.try_cast("double"))
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER, n) for n in (1, 2, 3, 4)
    )
    digits = rpad(
        concat(integer_part, fraction),
        length(integer_part) + exponent.try_cast("int"),
        "0",
    )
    return (
        when(~number.rlike("[eE]"), substring_index(number, ".", 1).try_cast("bigint"))
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, concat(sign, lit("0"), digits).try_cast("bigint"))
    )
