"""Gaps-and-islands analysis and streak detection over an ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by

from rowfold.functions.branching import trend_direction
from rowfold.operators.measures import lead_row, lag_row, row_number, running_sum
from rowfold.operators.series import Series
from rowfold.operators.trends import ARROWS


def find_gaps(series: Series) -> DataFrame:
    """Return the missing ranges, ``gap_start`` to ``gap_end``, in a series of distinct integers."""
    number = col(series.order[0])
    next_number = col("__after")[series.order[0]]
    return (
        series.add(__after=lead_row(series.order[0]))
        .rows.filter(next_number - 1 > number)
        .select(
            *series.keys,
            (number + 1).alias("gap_start"),
            (next_number - 1).alias("gap_end"),
        )
    )


def find_islands(series: Series) -> DataFrame:
    """Return the maximal consecutive runs, ``run_start`` to ``run_end``, in a series of distinct integers."""
    order_column = series.order[0]
    # Value and row number increase together within a run, so their difference identifies the run.
    run_id = col(order_column) - (col("__place") - 1)
    return (
        series.add(__place=row_number())
        .rows.groupBy(*series.keys, run_id.alias("__run"))
        .agg(
            F.min(order_column).alias("run_start"), F.max(order_column).alias("run_end")
        )
        .filter(isnotnull("__run"))
        .drop("__run")
    )


def streaks(series: Series, value: str, labels: Sequence[str] = ARROWS) -> DataFrame:
    """Return the maximal runs of rows over which a non-null ``value`` is increasing, flat or decreasing.

    Each run has the order values ``run_start`` and ``run_end``, a ``trend``, a ``row_count``, the preceding
    ``value_before`` and its ``last_value``. The first row of a series has no trend and belongs to no run.
    """
    order_column = series.order[0]
    current = col(value)
    previous = col("__before")[value]
    # The running count of rows with any other trend is constant within a run and increases between runs of one trend.
    trend_counts = series.add(__before=lag_row(value)).add(
        __not_up=running_sum((current <= previous).cast("int")),
        __not_flat=running_sum((current != previous).cast("int")),
        __not_down=running_sum((current >= previous).cast("int")),
    )
    run_id = trend_direction(
        current, previous, [col("__not_up"), col("__not_flat"), col("__not_down")]
    )
    return (
        trend_counts.rows.filter(previous.isNotNull())
        .groupBy(
            *series.keys,
            trend_direction(current, previous, labels).alias("trend"),
            run_id.alias("__run"),
        )
        .agg(
            F.min(order_column).alias("run_start"),
            F.max(order_column).alias("run_end"),
            count("*").alias("row_count"),
            min_by(previous, order_column).alias("value_before"),
            max_by(current, order_column).alias("last_value"),
        )
        .drop("__run")
    )
