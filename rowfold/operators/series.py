"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task, and an unpartitioned window does so for
the whole table. A ``Series`` splits large series into slices, evaluates the window in each slice, and
corrects the result with one summary row per slice, which requires a second scan. Summarizing a column
created by an earlier ``add`` also reshuffles the rows of the split series. If no series needs splitting,
the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lag, struct

from rowfold.functions.positions import position
from rowfold.operators.joins import attach
from rowfold.operators.measures import Measure
from rowfold.plans.slicing import CutPoints, find_cut_points

SLICE = "__slice"
SLICE_HASH = "__slice_hash"


@dataclass(frozen=True)
class Series:
    """A DataFrame viewed as one ascending sequence of rows per key, or as a single sequence if there are no keys.

    Nulls are ordinary key values and sort first. The order columns should be unique within a series: tied rows
    stay in one slice, in no particular order. To give tied rows the same result, see ``RangeFrame``.

    Example::

        Series.of(receipts, ["cust_id"], ["seq"]).add(total=running_sum("price")).rows
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: CutPoints

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Series:
        """Build a ``Series``, sampling the key and order columns of ``df`` to find the series that need splitting.

        Runs a count first unless ``row_count`` is given. ``df`` is read several times, so it should be a plain scan;
        ``materialize`` it if it is expensive to compute.
        """
        return cls._cut(df, keys, order, find_cut_points(df, keys, order, row_count))

    @classmethod
    def of_feed(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Like ``of``, but deduplicate the input. Rows that tie on key and order must be exact duplicates."""
        cut_points = find_cut_points(df, keys, order)
        if cut_points.has_hot_key:
            return cls._cut(df.distinct(), keys, order, cut_points)
        # No key has enough duplicates to justify a separate shuffle, and the window sort makes them adjacent anyway.
        series = cls._cut(df, keys, order, cut_points)
        sort_key = struct(*order)
        flagged_df = df.withColumn(
            "__is_copy", lag(sort_key).over(series.slice_window).eqNullSafe(sort_key)
        )
        return replace(
            series, sliced=flagged_df.filter("NOT __is_copy").drop("__is_copy")
        )

    @classmethod
    def _cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        cut_points: CutPoints,
    ) -> Series:
        if not order:
            raise ValueError("A series needs at least one order column")
        if cut_points.points:
            # Spark sorts by a short prefix of the first column and compares whole rows only on ties, so a leading hash
            # avoids most of the sort cost. Collated keys are excluded because equal values can hash differently.
            hashable_keys = [
                name
                for name in keys
                if "collate" not in cut_points.schema[name].simpleString()
            ]
            df = cut_points.with_slice_numbers(df, SLICE).withColumn(
                SLICE_HASH, F.hash(SLICE, *hashable_keys)
            )
        return cls(df, tuple(keys), tuple(order), cut_points)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice columns."""
        return self.sliced.drop(SLICE, SLICE_HASH)

    @property
    def is_sliced(self) -> bool:
        return bool(self.cuts.points)

    @property
    def slice_window(self) -> WindowSpec:
        """The ordered window over one slice, or over the whole series if it was not split."""
        partition_columns = (
            [SLICE_HASH, SLICE, *self.keys] if self.is_sliced else self.keys
        )
        return Window.partitionBy(*partition_columns).orderBy(*self.order)

    def add(self, **measures: Measure) -> Series:
        """Add one column per measure. Later calls can reference these columns and reuse the window's shuffle."""
        window = self.slice_window
        df = self.sliced.withColumns(
            {name: measure.local(window) for name, measure in measures.items()}
        )
        if self.is_sliced:
            # Safe to broadcast: at most two rows per cut point, and cut points are bounded by MAX_SLICES.
            carry_df = broadcast(self._carries(measures))
            combined = {
                name: measure.combine(col(name), col(_carry_column_name(name)))
                for name, measure in measures.items()
            }
            joined_df = (
                attach(df, carry_df, [SLICE, *self.keys])
                if self.keys
                else df.join(carry_df, SLICE, "left")
            )
            df = joined_df.withColumns(combined).drop(
                *map(_carry_column_name, measures)
            )
        return replace(self, sliced=df)

    def backwards(self, measure: Measure) -> Measure:
        """Reverse a running sum, min or max so that it accumulates from the end of the series.

        The window is sorted descending, since Spark takes quadratic time for a frame ending at UNBOUNDED FOLLOWING.
        """
        return replace(
            measure,
            local=lambda window: measure.local(window.orderBy(*map(desc, self.order))),
            carry=lambda summary, carry_window: measure.carry(
                summary, carry_window.orderBy(desc(SLICE))
            ),
        )

    def per(self, *columns: str) -> Series:
        """Restart the sequence whenever the leading order ``columns`` change, reusing the same shuffle."""
        if self.order[: len(columns)] != columns or len(columns) == len(self.order):
            raise ValueError(
                f"{columns} must be a proper prefix of the order columns {self.order}"
            )
        return replace(self, keys=self.keys + columns, order=self.order[len(columns) :])

    def _carries(self, measures: dict[str, Measure]) -> DataFrame:
        """Return one row per slice of each split series, with the values carried over from its other slices."""
        sort_key = position(self.cuts.schema, self.order)
        carry_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_measures = {
            _carry_column_name(name): measure for name, measure in measures.items()
        }
        # The filter uses only partition columns, so Spark pushes it below the earlier windows and their shuffle.
        df = (
            self.sliced.filter(self.cuts.is_cut(self.keys, col(SLICE)))
            if self.keys
            else self.sliced
        )
        return (
            df.groupBy(SLICE, *self.keys)
            .agg(
                *[
                    measure.summary(sort_key).alias(column)
                    for column, measure in carry_measures.items()
                ]
            )
            .withColumns(
                {
                    column: measure.carry(col(column), carry_window)
                    for column, measure in carry_measures.items()
                }
            )
        )


def _carry_column_name(name: str) -> str:
    return f"__carried_{name}"
