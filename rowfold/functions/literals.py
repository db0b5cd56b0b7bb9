"""Serialization and parsing of the SQL literals used in dump files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    char_length,
    coalesce,
    concat,
    create_map,
    lit,
    regexp_extract_all,
    replace,
    transform,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from rowfold.functions.dates import try_parse_date

# Maps each escape sequence in a quoted string to its unescaped character. Any other character that follows a
# backslash is taken literally.
ESCAPES = {
    "\\\\": "\\",
    "''": "'",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\0": "\0",
    "\\b": "\b",
    "\\Z": "\x1a",
}
# Escapes required to keep a statement on one line. Backslashes must be escaped first.
OUTPUT_ESCAPES = ("\\\\", "''", "\\n", "\\r")

# Possessive quantifiers keep matching linear and non-recursive, regardless of input length.
QUOTED_STRING_PATTERN = r"'(?:[^'\\]++|''|\\[\s\S])*+'"
LITERAL_PATTERN = rf"(?:{QUOTED_STRING_PATTERN}|[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+|(?i:NULL|TRUE|FALSE))"
STRING_TOKEN_PATTERN = r"[^'\\]++|''|\\[\s\S]"


def to_literal(value: Column, data_type: DataType) -> Column:
    """Format ``value`` as a single-line SQL literal."""
    text = value.cast("string")
    if not isinstance(data_type, (IntegralType, DecimalType)):
        for escape in OUTPUT_ESCAPES:
            text = replace(text, lit(ESCAPES[escape]), lit(escape))
        text = concat(lit("'"), text, lit("'"))
    return coalesce(text, lit("NULL"))


def literal_text(literal: Column) -> Column:
    """Return the string value of a SQL literal. NULL becomes null, and quoted strings are unquoted and unescaped."""
    body = literal.substr(lit(2), char_length(literal) - 2)
    escape_map = create_map(*[lit(text) for pair in ESCAPES.items() for text in pair])
    unescaped_tokens = transform(
        regexp_extract_all(body, lit(STRING_TOKEN_PATTERN), 0),
        lambda token: coalesce(
            try_element_at(escape_map, token), replace(token, lit("\\"))
        ),
    )
    return (
        when(~literal.startswith("'"), when(upper(literal) != "NULL", literal))
        .when(literal.contains("\\"), array_join(unescaped_tokens, ""))
        .otherwise(replace(body, lit("''"), lit("'")))
    )


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    return (
        try_parse_date(text)
        if isinstance(data_type, DateType)
        else text.try_cast(data_type)
    )
