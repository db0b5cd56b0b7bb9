"""Exact medians that, unlike the built-in ``median``, never buffer an entire group in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, when

from rowfold.operators.measures import running_sum, series_sum
from rowfold.operators.series import Series
from rowfold.plans.workspace import materialize

FREQUENCY = "__frequency"


def median_of_series(
    series: Series, *aggregates: Column, weight: str | None = None, name: str = "median"
) -> DataFrame:
    """Return one row per key with ``aggregates`` and the median of the first sort column, ignoring nulls.

    The median is the middle value, or the mean of the two middle values. ``weight`` is an optional frequency column.
    """
    value = col(series.order[0])
    frequency = when(value.isNull(), 0).otherwise(col(weight) if weight else 1)
    with_counts = series.add(
        __through=running_sum(frequency), __total=series_sum(frequency)
    ).rows
    cumulative = col("__through")
    total = col("__total")
    is_middle = (
        (2 * cumulative >= total)
        & (2 * (cumulative - frequency) <= total)
        & (frequency > 0)
    )
    return with_counts.groupBy(*series.keys).agg(
        *aggregates, avg(when(is_middle, value)).alias(name)
    )


def exact_median(
    rows: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
    name: str = "median",
) -> DataFrame:
    """Compute the median of ``value_col`` per key from value counts, scanning the input once.

    ``aggregates`` are evaluated over one row per distinct value, with its count in the ``FREQUENCY`` column.
    """
    counts = materialize(
        rows.groupBy(*keys, value_col).agg(count("*").alias(FREQUENCY)), "value-counts"
    )
    return median_of_series(
        Series.of(counts, keys, [value_col]), *aggregates, weight=FREQUENCY, name=name
    )
