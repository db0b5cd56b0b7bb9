"""Parsing of manually entered dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike, translate, when

# Accepted formats: yyyy-mm-dd, and yyyy/m/d with optional zero padding. Year 0 is invalid.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{1,2}/[0-9]{1,2})\z"


def try_parse_date(text: Column | str) -> Column:
    """Parse ``text`` as a date, returning null unless the entire string is a valid date in an accepted format.

    The regex is needed because Spark's cast also accepts partial dates, surrounding whitespace and trailing times.
    """
    return when(
        rlike(text, lit(DATE_PATTERN)), translate(text, "/", "-").try_cast("date")
    )
