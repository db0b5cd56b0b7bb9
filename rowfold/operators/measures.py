"""Window functions in a form that can be computed slice by slice. ``Series.add`` evaluates them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into a slice-local result and a value carried over from other slices.

    Attributes:
        local: computes the result within a slice, given that slice's ordered window.
        summary: computes the partial aggregate for a slice, given each row's position.
        carry: computes the value carried into a slice, given the summary column and an ordered window over all slices.
        combine: merges the local and carried values into the final result.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> Measure:
    """Return the 1-based row number within the series, as a long."""
    return Measure(
        local=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda position: F.count("*"),
        carry=lambda count, window: F.sum(count).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=_add_ignoring_nulls,
    )


def lag_row(*columns: str) -> Measure:
    """Return a struct of the previous row's ``columns``, or null for the first row."""
    return _offset_measure(columns, lag, max_by)


def lead_row(*columns: str) -> Measure:
    """Return a struct of the next row's ``columns``, or null for the last row."""
    return _offset_measure(columns, lead, min_by)


def latest(value: Column | str) -> Measure:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return Measure(
        local=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(*RUNNING_FRAME)
        ),
        summary=lambda position: max_by(value, when(isnotnull(value), position)),
        carry=lambda last, window: F.last(last, ignorenulls=True).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=coalesce,
    )


def earliest(value: Column | str) -> Measure:
    """Return the first non-null ``value`` up to and including the current row."""
    return Measure(
        local=lambda window: F.first(value, ignorenulls=True).over(
            window.rowsBetween(*RUNNING_FRAME)
        ),
        summary=lambda position: min_by(value, when(isnotnull(value), position)),
        carry=lambda first, window: F.first(first, ignorenulls=True).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=_prefer_carried,
    )


def running_sum(value: Column | str) -> Measure:
    """Return the sum of ``value`` up to and including the current row."""
    return _running_measure(F.sum, _add_ignoring_nulls, value, RUNNING_FRAME)


def running_min(value: Column | str) -> Measure:
    """Return the minimum ``value`` up to and including the current row."""
    return _running_measure(F.min, least, value, RUNNING_FRAME)


def running_max(value: Column | str, *, include_current: bool = True) -> Measure:
    """Return the maximum ``value`` up to the current row, including it if ``include_current`` is true."""
    return _running_measure(
        F.max, greatest, value, RUNNING_FRAME if include_current else PRECEDING_FRAME
    )


def series_sum(value: Column | str) -> Measure:
    """Return the sum of ``value`` over the entire series, repeated on every row."""
    return Measure(
        local=lambda window: F.sum(value).over(window.rowsBetween(*UNBOUNDED_FRAME)),
        summary=lambda position: F.sum(value),
        carry=lambda total, window: F.sum(total).over(
            window.rowsBetween(*UNBOUNDED_FRAME)
        ),
        combine=_prefer_carried,
    )


def series_size() -> Measure:
    """Return the row count of the entire series, repeated on every row."""
    return series_sum(lit(1))


def _offset_measure(
    columns: Sequence[str], offset_fn: Callable, boundary_fn: Callable
) -> Measure:
    return Measure(
        local=lambda window: offset_fn(struct(*columns)).over(window),
        summary=lambda position: struct(
            *[boundary_fn(name, position).alias(name) for name in columns]
        ),
        carry=lambda boundary_row, window: offset_fn(boundary_row).over(window),
        combine=coalesce,
    )


def _running_measure(
    agg_fn: Callable, combine_fn: Callable, value: Column | str, frame: tuple[int, int]
) -> Measure:
    return Measure(
        local=lambda window: agg_fn(value).over(window.rowsBetween(*frame)),
        summary=lambda position: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=combine_fn,
    )


def _add_ignoring_nulls(local: Column, carried: Column) -> Column:
    """Add two columns, ignoring nulls as SUM does."""
    return coalesce(local + carried, local, carried)


def _prefer_carried(local: Column, carried: Column) -> Column:
    return coalesce(carried, local)
