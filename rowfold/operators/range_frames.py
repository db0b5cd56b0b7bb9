"""Window aggregates over a RANGE frame, where peer rows (ties in the ordering) share the same result.

The result depends only on a row's keys and order value. Peer rows are therefore pre-aggregated in each task before
the shuffle, frames are evaluated over the distinct order values, and the results are joined back to the input. The
input rows are never sorted, and neither a hot key nor a very large peer group ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from rowfold.operators.joins import attach
from rowfold.operators.series import Series
from rowfold.operators.totals import AggregateSpec
from rowfold.plans.sizing import broadcast_if_small, measure_table_size
from rowfold.plans.slicing import get_min_slice_rows
from rowfold.plans.workspace import materialize

FIXED_SIZE_TYPES = (NumericType, DateType)
# Spark recomputes a sliding frame for every row, so wider frames are built from two running aggregates.
MAX_SLIDING_FRAME_WIDTH = 64
# A frame starts at an offset within a block and covers that block's suffix (TAIL) and the next block's prefix (HEAD).
START, TAIL, HEAD = range(3)


@dataclass(frozen=True)
class RangeFrame:
    """Named aggregates (``totals``) over a RANGE frame partitioned by ``keys`` and ordered by ``order``.

    The default frame is UNBOUNDED PRECEDING to CURRENT ROW. Null keys are grouped like any other key. Null order
    values are peers, sort below all other values, and never fall within a bounded range of a non-null value.

    Attributes:
        reach: inclusive distances below and above the current value, overriding the default frame. Use integers for
            date (in days) or integer columns and ``timedelta`` for timestamps. (6, 0) is a trailing 7-day window.
        descending: aggregate from the largest value down to the current row's value.
    """

    order: str
    totals: Mapping[str, AggregateSpec]
    keys: Sequence[str] = ()
    reach: tuple[int, int] | tuple[timedelta, timedelta] | None = None
    descending: bool = False

    def __post_init__(self):
        if self.reach and (
            self.descending or any(distance != abs(distance) for distance in self.reach)
        ):
            raise ValueError(
                "A reach is two distances that are not negative, and has no direction"
            )


def with_range_aggregates(df: DataFrame, *frames: RangeFrame) -> DataFrame:
    """Add each frame's aggregate columns. ``df`` is re-read once per frame, so it should be a plain scan."""
    result = df
    for frame in frames:
        result = attach(
            result.drop(*frame.totals),
            _aggregate_by_order_value(df, frame),
            [*frame.keys, frame.order],
        )
    return result


def with_running_aggregates(
    series: Series, aggregates: Mapping[str, AggregateSpec], descending: bool = False
) -> DataFrame:
    """Replace each partial aggregate column named in ``aggregates`` with its running aggregate."""
    measures = {
        f"__so_far_{name}": spec.running(name) for name, spec in aggregates.items()
    }
    if descending:
        measures = {
            name: series.backwards(measure) for name, measure in measures.items()
        }
    return (
        series.add(**measures)
        .rows.drop(*aggregates)
        .withColumnsRenamed(dict(zip(measures, aggregates)))
    )


def _aggregate_by_order_value(df: DataFrame, frame: RangeFrame) -> DataFrame:
    partial_aggs = [spec.of_rows().alias(name) for name, spec in frame.totals.items()]
    peer_groups_df = materialize(
        df.groupBy(*frame.keys, frame.order).agg(*partial_aggs), "tied-rows"
    )
    size = measure_table_size(peer_groups_df)
    if frame.reach:
        value, below, above = _to_integer_range(peer_groups_df, frame)
        aggregate_fn = (
            _aggregate_by_sliding_window
            if below + above < MAX_SLIDING_FRAME_WIDTH
            else _aggregate_by_prefix_suffix
        )
        aggregated_df = aggregate_fn(peer_groups_df, frame, value, below, above)
    else:
        series = Series.of(
            peer_groups_df, frame.keys, [frame.order], row_count=size.row_count
        )
        aggregated_df = with_running_aggregates(series, frame.totals, frame.descending)
    # A string min or max can be longer than the values it replaces, so variable-size results are measured again.
    has_fixed_size = all(
        isinstance(aggregated_df.schema[name].dataType, FIXED_SIZE_TYPES)
        for name in frame.totals
    )
    return broadcast_if_small(aggregated_df, size if has_fixed_size else None)


def _to_integer_range(places: DataFrame, frame: RangeFrame) -> tuple[Column, int, int]:
    """Return the order column as a long, with the frame's preceding and following distances in the same units."""
    order_col = col(frame.order)
    order_type = places.schema[frame.order].dataType
    are_durations = [isinstance(distance, timedelta) for distance in frame.reach]
    if isinstance(order_type, (DateType, IntegralType)) and not any(are_durations):
        return (
            unix_date(order_col) if isinstance(order_type, DateType) else order_col
        ).cast("long"), *frame.reach
    if not isinstance(order_type, (TimestampType, TimestampNTZType)) or not all(
        are_durations
    ):
        raise ValueError(
            "A reach needs dates or whole numbers, or timestamps if it is given as durations, "
            f"but {frame.order} is {order_type.simpleString()}"
        )
    if isinstance(order_type, TimestampNTZType):
        seconds = (order_col - lit("1970-01-01").cast(order_type)).cast(
            "decimal(19, 6)"
        )
        microseconds = (seconds * 1_000_000).cast("long")
    else:
        microseconds = unix_micros(order_col)
    return microseconds, *(
        distance // timedelta(microseconds=1) for distance in frame.reach
    )


def _aggregate_by_prefix_suffix(
    places: DataFrame, frame: RangeFrame, value: Column, below: int, above: int
) -> DataFrame:
    """Split order values into frame-width blocks and merge one block's suffix with the next one's prefix per frame.

    Both are running aggregates (van Herk's algorithm), so the cost is independent of the frame width. Large blocks
    are split into slices.
    """
    width = below + above + 1
    group_cols = [*frame.keys, frame.order]
    offset = pmod(value, width)
    block = call_function("div", value, lit(width)) - (value % width < 0).cast("long")

    def build_event(role: int, event_block: Column, event_offset: Column) -> Column:
        return struct(
            lit(role).alias("__role"),
            event_block.alias("__block"),
            event_offset.alias("__offset"),
        )

    start_event = build_event(
        START, block - (offset < below).cast("long"), pmod(offset - below, width)
    )
    event_cols = inline(
        array(
            start_event,
            build_event(TAIL, block, offset),
            build_event(HEAD, block - 1, offset),
        )
    )
    columns_by_role = {
        role: {name: f"__half{role}_{name}" for name in frame.totals}
        for role in (TAIL, HEAD)
    }
    events_df = places.filter(isnotnull(frame.order)).select("*", event_cols)
    for role, columns in columns_by_role.items():
        events_df = events_df.withColumns(
            {columns[name]: when(col("__role") == role, col(name)) for name in columns}
        )

    series = Series.of(events_df, [*frame.keys, "__block"], ["__offset", "__role"])
    measures = {}
    for name, spec in frame.totals.items():
        measures[f"__tail_{name}"] = series.backwards(
            spec.running(columns_by_role[TAIL][name])
        )
        measures[f"__head_{name}"] = spec.running(columns_by_role[HEAD][name])
    partial_structs = [
        struct(*[col(f"__{side}_{name}").alias(name) for name in frame.totals])
        for side in ("tail", "head")
    ]
    partials_df = (
        series.add(**measures)
        .rows.filter(col("__role") == START)
        .select(*group_cols, inline(array(*partial_structs)))
    )
    grouped = partials_df.unionByName(places.filter(isnull(frame.order))).groupBy(
        *group_cols
    )
    return grouped.agg(
        *[spec.of_parts(name).alias(name) for name, spec in frame.totals.items()]
    )


def _aggregate_by_sliding_window(
    places: DataFrame, frame: RangeFrame, value: Column, below: int, above: int
) -> DataFrame:
    """Evaluate a sliding window over aligned blocks of order values, replicating boundary rows to adjacent blocks.

    Each block is wider than the preceding and following distances. ``places`` has one row per key and order value,
    so block size is bounded regardless of data skew.
    """
    block_bits = max(below, above, get_min_slice_rows(places.sparkSession)).bit_length()
    width = 1 << block_bits
    block_step = col("__step")
    offset = value.bitwiseAND(width - 1)
    block_steps = array_compact(
        array(lit(0), when(offset + below >= width, 1), when(offset < above, -1))
    )
    block_cols = {
        "__block": shiftright(value, block_bits) + block_step,
        "__offset": offset - block_step.cast("long") * width,
    }
    window = (
        Window.partitionBy(*frame.keys, "__block")
        .orderBy("__offset")
        .rangeBetween(-below, above)
    )
    return (
        places.withColumn("__step", explode(block_steps))
        .withColumns(block_cols)
        .withColumns(
            {
                name: spec.of_parts(name).over(window)
                for name, spec in frame.totals.items()
            }
        )
        .filter(block_step == 0)
        .drop("__step", *block_cols)
    )
