"""Operators for intervals stored in two columns. Date ranges are end-exclusive; integer ranges are end-inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from rowfold.functions.predicates import all_not_null
from rowfold.operators.joins import attach
from rowfold.operators.measures import latest, running_max
from rowfold.operators.multiway import join_salted
from rowfold.operators.series import Series
from rowfold.plans.sizing import joined_by_shuffle
from rowfold.plans.workspace import materialize

PAIRS_PER_TILE = 250_000


def total_days(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, name: str
) -> DataFrame:
    """Sum span lengths in days per key. Overlapping spans each count in full, and reversed spans are negative."""
    non_null_spans = spans.filter(all_not_null([*keys, start, end]))
    return non_null_spans.groupBy(*keys).agg(F.sum(datediff(end, start)).alias(name))


def merge_spans(spans: Series, end: str) -> DataFrame:
    """Merge overlapping or adjacent spans. The series must contain non-empty spans ordered by start.

    Returns the keys, ``span_start``, ``span_end`` and ``span_count``, the number of spans merged.
    """
    start = col(spans.order[0])
    starts_new_span = isnull("__reach") | (start > col("__reach"))
    return (
        spans.add(__reach=running_max(end, include_current=False))
        .add(span_start=latest(when(starts_new_span, start)))
        .rows.groupBy(*spans.keys, "span_start")
        .agg(F.max(end).alias("span_end"), count("*").alias("span_count"))
    )


def find_overlapping_pairs(
    spans: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str
) -> DataFrame:
    """Return all pairs of overlapping date spans per key, as ``first_id``, ``second_id`` and ``shared_days``.

    Two spans overlap if and only if one contains the other's start date. Each span is decomposed into
    dyadic cells (aligned intervals of 1, 2, 4, ... days), at most two per size. Each start date is joined
    to its enclosing cell at every size, up to the longest span for its key. This equi-join only matches
    overlapping spans, so the cost scales with the output size. Cells with many pairs are salted.

    Args:
        id_col: uniquely identifies a span. Rows with the same ID must be duplicates, and are deduplicated.
    """
    valid_spans = spans.filter(all_not_null(keys) & (col(start) < col(end))).select(
        *keys,
        col(id_col).alias("__id"),
        unix_date(start).alias("__start"),
        unix_date(end).alias("__end"),
    )
    distinct_spans = valid_spans.distinct()
    join_keys = [*keys, "__level", "__cell"]
    aggregates = expr("max(__end - __start) AS __longest"), expr("count(*) AS __spans")
    key_stats = materialize(valid_spans.groupBy(*keys).agg(*aggregates), "span-keys")
    cells = _dyadic_cells(_explode_levels(distinct_spans, "__end - __start")).select(
        *join_keys, "__id", "__start", "__end"
    )
    start_cells = (
        _explode_levels(attach(distinct_spans, key_stats, keys), "__longest")
        .select(
            *keys,
            "__level",
            expr("shiftright(__start, __level)"),
            "__id",
            "__start",
            "__end",
        )
        .toDF(*join_keys, "__later_id", "__later_start", "__later_end")
    )
    (max_spans_per_key,) = key_stats.agg(F.max("__spans")).first()
    may_be_skewed = (max_spans_per_key or 0) ** 2 > PAIRS_PER_TILE
    right = joined_by_shuffle(start_cells)
    joined = (
        join_salted(cells, right, join_keys, PAIRS_PER_TILE)
        if may_be_skewed
        else cells.join(right, join_keys)
    )
    return joined.filter("__start < __later_start OR __id < __later_id").select(
        least("__id", "__later_id").alias("first_id"),
        greatest("__id", "__later_id").alias("second_id"),
        *keys,
        expr("least(__end, __later_end) - __later_start").alias("shared_days"),
    )


def _explode_levels(days: DataFrame, length: str) -> DataFrame:
    """Explode each row into one row per level whose cell size is at most ``length`` days."""
    return days.withColumn(
        "__level", expr(f"explode(sequence(0, length(bin({length})) - 1))")
    )


def _dyadic_cells(span_levels: DataFrame) -> DataFrame:
    """Return the cells contained in a span whose parent cell is not. Only a level's first and last can qualify."""
    return (
        span_levels.selectExpr(
            "*",
            "shiftright(__start - 1, __level) + 1 AS __first",
            "shiftright(__end, __level) - 1 AS __last",
        )
        .filter("__first <= __last")
        .selectExpr(
            "*",
            "explode(array(if(__first & 1 = 1, __first, NULL), if(__last & 1 = 0, __last, NULL))) AS __cell",
        )
        .filter("__cell IS NOT NULL")
    )


def find_keys_with_total_length(
    ranges: DataFrame, keys: Sequence[str], low: str, high: str, size: int
) -> DataFrame:
    """Return the keys whose distinct integer ranges have a total length of ``size``.

    This quick check assumes no overlaps, since an overlap can mask a gap. ``audit_coverage`` handles overlaps.
    """
    length = col(high).cast("long") - col(low) + 1
    totals = (
        ranges.select(*keys, low, high)
        .distinct()
        .groupBy(*keys)
        .agg(F.sum(length).alias("__length"))
    )
    return totals.filter(col("__length") == size).drop("__length")


def audit_coverage(
    ranges: DataFrame, keys: Sequence[str], low: str, high: str, first: int, last: int
) -> DataFrame:
    """Report gaps and overlaps in each key's distinct integer ranges over the domain ``first`` to ``last``.

    Returns ``uncovered`` (count of values in no range), ``overlapped`` (count of values in multiple ranges) and
    ``first_uncovered``. Ranges that are reversed or have a null bound cover nothing. Ranges are aggregated to one
    coverage delta per value before sorting, so the size of a window partition is bounded by the size of the domain.
    """
    start = greatest(low, lit(first))
    stop = least(high, lit(last)) + 1
    is_non_empty = all_not_null([low, high]) & (start < stop)
    deltas = array(
        struct(lit(first).alias("__at"), lit(0).alias("__change")),
        when(is_non_empty, struct(start.alias("__at"), lit(1).alias("__change"))),
        when(is_non_empty, struct(stop.alias("__at"), lit(-1).alias("__change"))),
    )
    window = Window.partitionBy(*keys).orderBy("__at")
    segments = (
        ranges.select(*keys, low, high)
        .distinct()
        .select(*keys, inline(deltas))
        .filter(col("__at") <= last)
        .groupBy(*keys, "__at")
        .agg(F.sum("__change").alias("__change"))
        .withColumns(
            {
                "__depth": F.sum("__change").over(window),
                "__width": lead("__at", default=last + 1).over(window) - col("__at"),
            }
        )
    )
    return segments.groupBy(*keys).agg(
        expr("sum(if(__depth = 0, __width, 0)) AS uncovered"),
        expr("sum(if(__depth > 1, __width, 0)) AS overlapped"),
        expr("min(if(__depth = 0, __at, NULL)) AS first_uncovered"),
    )
