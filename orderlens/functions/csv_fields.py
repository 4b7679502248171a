"""Column expressions for splitting CSV lines into fields and parsing typed values.

Spark's CSV reader cannot distinguish a line with too many fields from one with too few, and which
lines it flags as malformed depends on column pruning. The loader needs that distinction, so it
splits lines with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

# Field values treated as null. `NA` is also a country code, so callers can override
# the list.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d++)?)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed strings.

    A quote opens a quoted field only at the field's start, a doubled quote inside it is an escaped
    quote, and an unclosed field extends to the end of the line. Backslashes are literal.
    """
    unquoted = transform(_extract_raw_fields(line), _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def field_count(line: Column) -> Column:
    """Count the fields `split_fields` would return, without splitting lines that have no quotes."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(_extract_raw_fields(line))).otherwise(
        comma_count + 1
    )


def has_unescaped_quote(line: Column) -> Column:
    """Return whether a line contains a quote that is not escaped by doubling."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"')


def ends_in_quoted_field(line: Column) -> Column:
    """Return whether a line ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z')


def closes_quoted_field(line: Column) -> Column:
    """Return whether the first unescaped quote could close a field opened on an earlier line."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)')


def null_if_missing(value: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    return when(~value.isin(*tokens), value)


def is_number(value: Column) -> Column:
    """Return whether a string is a decimal number with an optional exponent."""
    return value.rlike(_DECIMAL_PATTERN)


def parse_strict(value: Column, data_type: str) -> Column:
    """Parse a string strictly as `data_type`, returning null for invalid values.

    A plain cast would also accept padded numbers, ``Infinity`` or a bare year.
    """
    if data_type == "string":
        return value
    if data_type in ("date", "timestamp_ntz"):
        return when(
            value.rlike(_TIMESTAMP_PATTERN),
            value.try_cast("timestamp_ntz").cast(data_type),
        )
    is_valid = (
        value.rlike(_INTEGER_PATTERN)
        if data_type in ("int", "bigint")
        else is_number(value)
    )
    return when(is_valid, value.try_cast(data_type))


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
