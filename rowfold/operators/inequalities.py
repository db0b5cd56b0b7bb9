"""Aggregate over an inequality join without materializing the matching pairs.

``a JOIN b ON b.x < a.x AND b.y > a.y ... GROUP BY a`` has no equi-join key, so Spark uses a nested loop join. Here
both tables are reduced to their distinct values, which become query events (``a``) and data events (``b``) on one
sorted axis per inequality. A query matches exactly the data events that precede it on every axis. With one axis, this
is a running aggregate.

Two axes are range-partitioned into the same number of equal-sized stripes and bands (following Tao, Lin and Xiao):

1. A task sweeps each stripe for local matches, and sends each band a partial aggregate of the events below that band.
2. A task sweeps each band, starting from those partial aggregates, for the matches in all preceding stripes.

The events are shuffled twice, and the cost is O(n log n) regardless of how many pairs match.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from rowfold.functions.predicates import all_not_null
from rowfold.operators.joins import attach
from rowfold.operators.numbering import encode_as_numeric
from rowfold.operators.range_frames import with_running_aggregates
from rowfold.operators.series import Series
from rowfold.operators.totals import AggregateSpec, max_of, min_of
from rowfold.plans.shipping import ship_package
from rowfold.plans.slicing import MAX_SLICES, find_even_cut_points, get_min_slice_rows
from rowfold.plans.workspace import materialize

COMPARISONS = ("<", "<=", ">", ">=")
# Minimum stripe size, as a multiple of the minimum series slice size. Amortizes the fixed Python overhead of a sweep.
SLICES_PER_STRIPE = 8
ASKS = "__asks"
STRIPE = "__stripe"
BAND = "__band"
LONGS = np.iinfo(np.int64)


@dataclass(frozen=True)
class Inequality:
    """The join condition ``theirs <comparison> own``, where ``theirs`` is a right column and ``own`` a left column."""

    theirs: str
    comparison: str
    own: str

    def __post_init__(self):
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"The comparison must be one of {COMPARISONS}, not {self.comparison!r}"
            )

    @property
    def descending(self) -> bool:
        return self.comparison.startswith(">")

    def tie_breaker(self) -> Column:
        """Return a sort key that breaks ties so that, along the axis, a query follows the data events it matches."""
        return col(ASKS) if self.comparison in ("<=", ">") else ~col(ASKS)


def with_match_aggregates(
    rows: DataFrame,
    other: DataFrame,
    conditions: Sequence[Inequality],
    aggregates: Mapping[str, AggregateSpec],
    on: Sequence[str] = (),
) -> DataFrame:
    """Add ``aggregates`` to each row, computed over the rows of ``other`` that satisfy one or two ``conditions``.

    Nulls never match. Compared columns and min/max inputs can have any orderable type. With two conditions, an integer
    sum or an unscaled decimal sum that might exceed 64 bits raises ``OverflowError``.

    Args:
        on: additional equi-join keys, present in both tables.

    Example::

        overlaps = [Inequality("start", "<", "end"), Inequality("end", ">", "start")]
        with_match_aggregates(stays, stays, overlaps, {"guests_met": count_of()}, on=["hotel"])
    """
    if len(conditions) not in (1, 2) or not aggregates:
        raise ValueError(
            "There must be one or two inequalities, and at least one total"
        )
    keys = [f"__equal{i}" for i in range(len(on))]
    axes = [f"__axis{i}" for i in range(len(conditions))]
    join_cols = [*keys, *axes]
    specs = {f"__total{i}": spec for i, spec in enumerate(aggregates.values())}
    left = rows.withColumns(
        dict(
            zip(
                join_cols, map(col, [*on, *(condition.own for condition in conditions)])
            )
        )
    )
    right = other.withColumns(
        dict(
            zip(
                join_cols,
                map(col, [*on, *(condition.theirs for condition in conditions)]),
            )
        )
    )
    # Cast to the common type before grouping, because type coercion can make distinct values equal.
    common_schema = left.select(*join_cols).union(right.select(*join_cols)).schema
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in common_schema
    }
    left = left.withColumns(casts)
    right = right.withColumns(casts)

    data_events = right.groupBy(*join_cols).agg(
        *[spec.of_rows().alias(name) for name, spec in specs.items()]
    )
    decoders = []
    if len(conditions) == 2:
        for name, spec in specs.items():
            data_events, decode = encode_as_numeric(
                data_events, name, for_sums=spec.kind == "sum"
            )
            decoders.append(decode)
    query_events = left.select(*join_cols).distinct().withColumn(ASKS, lit(True))
    events = data_events.withColumn(ASKS, lit(False)).unionByName(
        query_events, allowMissingColumns=True
    )
    ties = {
        f"{axis}_tie": condition.tie_breaker()
        for axis, condition in zip(axes, conditions)
    }
    events = materialize(
        events.filter(all_not_null(join_cols)).withColumns(ties), "events"
    )

    orders = [
        _SortOrder([axis, tie], condition.descending)
        for axis, tie, condition in zip(axes, ties, conditions)
    ]
    if len(orders) == 1:
        results = with_running_aggregates(
            Series.of(events, keys, orders[0].columns), specs, orders[0].descending
        ).filter(ASKS)
    else:
        results = _aggregate_2d(events, keys, *orders, specs)
    for decode in decoders:
        results = decode(results)
    outputs = {
        name: spec.finished(temp_col)
        for (name, spec), temp_col in zip(aggregates.items(), specs)
    }
    return (
        attach(left, results.select(*join_cols, *specs), join_cols)
        .withColumns(outputs)
        .drop(*join_cols, *specs)
    )


def with_first_match(
    rows: DataFrame,
    other: DataFrame,
    conditions: Sequence[Inequality],
    order: Sequence[str],
    values: Mapping[str, str],
    on: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add columns to each row from its first matching row in ``other``, sorted by ``order``.

    Equivalent to a correlated subquery with ORDER BY and LIMIT 1. Nulls sort lowest, and ties are broken by the value
    columns. Unmatched rows get nulls. See ``with_match_aggregates`` for the conditions.

    Args:
        values: maps each output column to its source column in ``other``.
    """
    sort_cols = [col(name).alias(f"__order{i}") for i, name in enumerate(order)]
    candidate = struct(
        *sort_cols,
        *[col(source_col).alias(name) for name, source_col in values.items()],
    )
    matched = with_match_aggregates(
        rows,
        other,
        conditions,
        {"__partner": (max_of if descending else min_of)(candidate)},
        on,
    )
    return matched.withColumns({name: col("__partner")[name] for name in values}).drop(
        "__partner"
    )


class _SortOrder(NamedTuple):
    columns: list[str]
    descending: bool

    def with_slices(
        self, events: DataFrame, name: str, event_count: int, num_slices: int
    ) -> DataFrame:
        """Add a zero-based slice number that increases in the sort direction."""
        cut_points = find_even_cut_points(
            events.select(*self.columns), event_count, num_slices
        )
        sliced = cut_points.with_slice_numbers(events, name)
        return (
            sliced.withColumn(name, len(cut_points.points) - col(name))
            if self.descending
            else sliced
        )

    def place_within(self, partition_col: str) -> Column:
        direction = desc if self.descending else asc
        return (
            row_number().over(
                Window.partitionBy(partition_col).orderBy(*map(direction, self.columns))
            )
            - 1
        )


class _Reducer(NamedTuple):
    """The NumPy ufunc that aggregates a column, and its identity element."""

    combine: np.ufunc
    neutral: int | float

    @classmethod
    def of(cls, total: AggregateSpec, value_type: DataType) -> _Reducer:
        """Return the reducer for an aggregate and data type. As in Spark, NaN is greater than any number."""
        if isinstance(value_type, DoubleType):
            return cls(
                *{
                    "sum": (np.add, 0.0),
                    "min": (np.fmin, math.nan),
                    "max": (np.maximum, -math.inf),
                }[total.kind]
            )
        return cls(
            *{
                "sum": (np.add, 0),
                "min": (np.minimum, LONGS.max),
                "max": (np.maximum, LONGS.min),
            }[total.kind]
        )

    def of_earlier_and_lower(self, values: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """For each position, aggregate the preceding values that have a lower rank. ``ranks`` must be a permutation.

        Uses divide and conquer, repeatedly halving the rank range. Each block is scanned in position order, and the
        running aggregate of its lower half is merged into the results for its upper half.
        """
        width = 1 << (len(ranks) - 1).bit_length()
        padded_ranks = np.r_[ranks, np.arange(len(ranks), width)]
        inputs, results = (np.full(width, self.neutral, values.dtype) for _ in range(2))
        inputs[ranks] = values
        while width > 1:
            is_upper = padded_ranks & (width >> 1) != 0
            lower_values = np.where(
                is_upper, self.neutral, inputs[padded_ranks]
            ).reshape(-1, width)
            running = self.combine.accumulate(lower_values, axis=1).ravel()
            upper_ranks = padded_ranks[is_upper]
            results[upper_ranks] = self.combine(results[upper_ranks], running[is_upper])
            padded_ranks, width = (
                np.r_[padded_ranks[~is_upper], upper_ranks],
                width >> 1,
            )
        return results[ranks]


def _aggregate_2d(
    events: DataFrame,
    on: Sequence[str],
    x_order: _SortOrder,
    y_order: _SortOrder,
    specs: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Aggregate over two inequalities. Tasks see only non-null numbers; non-null counts restore null results."""
    folds, inputs, outputs = {}, {}, {}
    for name, spec in specs.items():
        folds[name], count_col = (
            _Reducer.of(spec, events.schema[name].dataType),
            f"{name}_present",
        )
        inputs[name] = coalesce(name, lit(folds[name].neutral))
        if not spec.is_count:
            folds[count_col], inputs[count_col] = _Reducer(np.add, 0), isnotnull(
                name
            ).cast("long")
            outputs[name] = when(col(count_col) > 0, col(name))
    events = events.withColumns(inputs)
    int_sums = [
        name
        for name, fold in folds.items()
        if fold.combine is np.add and isinstance(fold.neutral, int)
    ]
    event_count, *sum_bounds = events.agg(
        count("*"), *[expr(f"sum(abs(double({c})))") for c in int_sums]
    ).first()
    if max(filter(None, sum_bounds), default=0) >= LONGS.max:
        raise OverflowError("A sum over the matches might not fit 64 bits")

    # Use the other axis as the last sort key, so that a skewed value is spread across several slices.
    x_cols = [*x_order.columns, y_order.columns[0]]
    y_cols = [*y_order.columns, x_order.columns[0]]
    if on:
        # Sort the join keys in opposite directions on the two axes, so only events with the same key precede on both.
        key_ids = materialize(
            events.select(*on)
            .distinct()
            .withColumn("__key", monotonically_increasing_id()),
            "keys",
        )
        reversed_key = (
            -col("__key") if x_order.descending == y_order.descending else col("__key")
        )
        events = materialize(
            attach(events, key_ids, on).withColumn("__opposed_key", reversed_key),
            "events",
        )
        x_cols = ["__key", *x_cols]
        y_cols = ["__opposed_key", *y_cols]
    results = _sweep(
        events,
        event_count,
        x_order._replace(columns=x_cols),
        y_order._replace(columns=y_cols),
        folds,
    )
    return results.withColumns(outputs)


def _sweep(
    events: DataFrame,
    event_count: int,
    x_order: _SortOrder,
    y_order: _SortOrder,
    folds: dict[str, _Reducer],
) -> DataFrame:
    """Return each query event with aggregates over the data events that precede it in both sort orders."""
    spark = events.sparkSession
    ship_package(spark)
    # Each (stripe, band) pair has a partial aggregate, and these must not outnumber the events.
    num_slices = min(
        event_count // (SLICES_PER_STRIPE * get_min_slice_rows(spark)),
        math.isqrt(event_count),
        MAX_SLICES,
    )
    cells = y_order.with_slices(
        x_order.with_slices(events, STRIPE, event_count, num_slices),
        BAND,
        event_count,
        num_slices,
    )
    schema = cells.schema.toNullable()

    def sweep_groups(rows: DataFrame, group_col: str, sweep_fn: partial) -> DataFrame:
        ranked = rows.withColumn("__upward", y_order.place_within(group_col))
        return ranked.groupBy(group_col).applyInArrow(
            lambda table: sweep_fn(table.sort_by("__upward")), schema
        )

    stripes = cells.withColumn("__across", x_order.place_within(STRIPE))
    bands = sweep_groups(
        stripes, STRIPE, partial(_sweep_stripe, folds=folds, bands=num_slices)
    )
    return sweep_groups(bands, BAND, partial(_sweep_band, folds=folds))


def _sweep_stripe(events: pa.Table, folds: dict[str, _Reducer], bands: int) -> pa.Table:
    event_bands = events[BAND].to_numpy()
    higher_bands = np.arange(event_bands[0] + 1, bands, dtype=event_bands.dtype)
    prefix_ends = np.searchsorted(event_bands, higher_bands) - 1
    prefix_aggs = {
        name: fold.combine.accumulate(events[name].to_numpy())[prefix_ends]
        for name, fold in folds.items()
    }
    partial_aggs = pa.table(
        {
            STRIPE: pa.repeat(events[STRIPE][0], len(higher_bands)),
            BAND: higher_bands,
            **prefix_aggs,
        }
    )
    local_results = _answer_queries(
        events, events["__across"].to_numpy(), folds
    ).drop_columns("__across")
    return pa.concat_tables([local_results, partial_aggs], promote_options="default")


def _sweep_band(events: pa.Table, folds: dict[str, _Reducer]) -> pa.Table:
    """Aggregate a band's matches from preceding stripes only. Partial aggregates (null ``ASKS``) are sorted first."""
    events = events.take(np.argsort(events[ASKS].is_valid().to_numpy(), kind="stable"))
    is_query = events[ASKS].fill_null(False).to_numpy()
    ranks = np.argsort(np.argsort(2 * events[STRIPE].to_numpy() - is_query))
    return _answer_queries(events, ranks, folds).filter(is_query)


def _answer_queries(
    events: pa.Table, ranks: np.ndarray, folds: dict[str, _Reducer]
) -> pa.Table:
    """Merge the values of preceding, lower-ranked non-query events into each query's partial result."""
    is_query = events[ASKS].fill_null(False).to_numpy()
    for name, fold in folds.items():
        values = events[name].to_numpy()
        match_aggs = fold.of_earlier_and_lower(
            np.where(is_query, fold.neutral, values), ranks
        )
        column = pa.array(np.where(is_query, fold.combine(values, match_aggs), values))
        events = events.set_column(events.column_names.index(name), name, column)
    return events.drop_columns("__upward")
