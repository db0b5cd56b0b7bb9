"""Row-over-row comparisons and gap filling for an ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    nullif,
    sequence,
    zeroifnull,
)

from rowfold.functions.branching import trend_direction
from rowfold.operators.measures import earliest, lead_row, latest, lag_row
from rowfold.operators.series import Series

# Trend labels for up, flat and down.
ARROWS = ("↑", "→", "↓")
SIGNS = ("+", "=", "-")


def with_trend(
    series: Series, value: str, labels: Sequence[str] = ARROWS, name: str = "trend"
) -> DataFrame:
    """Label ``value`` as up, flat or down relative to the previous row, regardless of gaps; null on the first row."""
    df = series.add(__before=lag_row(value)).rows
    return df.withColumn(
        name, trend_direction(col(value), col("__before")[value], labels)
    ).drop("__before")


def decumulate(series: Series, total_column: str, name: str) -> DataFrame:
    """Convert running totals to per-period amounts. A missing or null previous total counts as 0."""
    df = series.add(__before=lag_row(total_column)).rows
    return df.withColumn(
        name, col(total_column) - zeroifnull(col("__before")[total_column])
    ).drop("__before")


def fill_forward(series: Series, value: str) -> DataFrame:
    """Forward-fill nulls in ``value`` with the last non-null value. Leading nulls are preserved."""
    df = series.add(__latest=latest(value)).rows
    return df.withColumn(value, col("__latest")).drop("__latest")


def fill_from_first(series: Series, value: str) -> DataFrame:
    """Fill nulls in ``value`` with the first non-null value of the series. Leading nulls are preserved."""
    df = series.add(__first=earliest(value)).rows
    return df.withColumn(value, coalesce(value, "__first")).drop("__first")


def suppress_repeats(series: Series, value: str) -> DataFrame:
    """Set ``value`` to null where it equals the previous row's. ``fill_forward`` undoes this if there were no nulls."""
    df = series.add(__before=lag_row(value)).rows
    return df.withColumn(value, nullif(value, col("__before")[value])).drop("__before")


def fill_calendar(series: Series, name: str) -> DataFrame:
    """Forward-fill a series of distinct dates to one row per day, storing the day in column ``name``."""
    date_column = series.order[0]
    df = series.add(__after=lead_row(date_column)).rows
    end_date = coalesce(date_sub(col("__after")[date_column], 1), date_column)
    return df.withColumn(name, explode(sequence(date_column, end_date))).drop("__after")
