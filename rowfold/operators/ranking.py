"""Ranks, row numbers and sequence IDs, over a whole table or within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, raise_error, when

from rowfold.operators.joins import attach
from rowfold.operators.measures import row_number, running_sum, series_size, series_sum
from rowfold.operators.series import Series
from rowfold.plans.sizing import broadcast_if_small, measure_table_size
from rowfold.plans.workspace import materialize

MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Ranking:
    """A ranking ordered by ``value`` and partitioned by ``keys``. Nulls sort below all other values.

    Attributes:
        rank: optional output column for the rank, which leaves gaps after ties.
        dense_rank: optional output column for the dense rank, which has no gaps.
    """

    value: str
    keys: Sequence[str] = ()
    descending: bool = False
    rank: str | None = None
    dense_rank: str | None = None


def with_ranks(df: DataFrame, *rankings: Ranking) -> DataFrame:
    """Add the output columns of each ranking.

    A rank depends only on the value, so only the distinct values and their counts are sorted. The
    input rows are never sorted, and are not shuffled either if cardinality is low. A tie spanning
    a large part of the table costs no more than any other.
    """
    ranked_df = df
    for ranking in rankings:
        ranked_df = attach(
            ranked_df,
            _rank_distinct_values(df, ranking),
            [*ranking.keys, ranking.value],
        )
    return ranked_df


def _rank_distinct_values(df: DataFrame, ranking: Ranking) -> DataFrame:
    counts_df = materialize(
        df.groupBy(*ranking.keys, ranking.value).agg(count("*").alias("__ties")),
        "value-counts",
    )
    size = measure_table_size(counts_df)
    series = Series.of(
        counts_df, ranking.keys, [ranking.value], row_count=size.row_count
    )
    measures = {"__rows_so_far": running_sum("__ties"), "__place": row_number()}
    if ranking.descending:
        measures |= {"__rows": series_sum("__ties"), "__values": series_size()}
        rank, dense_rank = "__rows - __rows_so_far + 1", "__values - __place + 1"
    else:
        rank, dense_rank = "__rows_so_far - __ties + 1", "__place"
    rank_exprs = [
        expr(sql).alias(name)
        for sql, name in [(rank, ranking.rank), (dense_rank, ranking.dense_rank)]
        if name
    ]
    return broadcast_if_small(
        series.add(**measures).rows.select(*ranking.keys, ranking.value, *rank_exprs),
        size,
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows from 1 within each key. An existing column ``name`` is overwritten and keeps its type."""
    number_type = df.schema[name].dataType if name in df.columns else "long"
    numbered_df = Series.of(df, keys, order).add(__number=row_number()).rows
    return numbered_df.withColumn(name, col("__number").cast(number_type)).drop(
        "__number"
    )


@dataclass(frozen=True)
class IdSequence:
    """A sequence bounded by ``low`` and ``high``. Once exhausted, it wraps if ``cycle`` is set and fails otherwise."""

    start: int = 1
    step: int = 1
    low: int = 1
    high: int = MAX_LONG
    cycle: bool = False

    def __post_init__(self):
        if self.step == 0 or not self.low <= self.start <= self.high:
            raise ValueError(
                "A sequence needs a step other than 0 and a start between its bounds"
            )

    def nth(self, index: Column) -> Column:
        """Return the value at the 1-based ``index``, computed arithmetically to avoid a shared counter."""
        restart, end = (self.low, self.high) if self.step > 0 else (self.high, self.low)
        first_cycle_size, cycle_size = (
            min((end - begin) // self.step + 1, MAX_LONG)
            for begin in (self.start, restart)
        )
        if self.cycle:
            on_overflow = (
                restart + (index - first_cycle_size - 1) % cycle_size * self.step
            )
        else:
            on_overflow = raise_error(f"The sequence ends at {end}")
        return when(
            index <= first_cycle_size, self.start + (index - 1) * self.step
        ).otherwise(on_overflow)


def with_sequence_ids(
    series: Series, sequence: IdSequence, name: str, offset: int = 0
) -> DataFrame:
    """Assign each row the next value of ``sequence`` in series order, skipping the first ``offset`` values."""
    numbered_df = series.add(__draw=row_number()).rows
    return numbered_df.withColumn(name, sequence.nth(col("__draw") + offset)).drop(
        "__draw"
    )
