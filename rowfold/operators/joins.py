"""Joins structured so that adaptive query execution (AQE) can split a hot key across many tasks.

Spark splits a skewed join partition only if both sides come directly from a shuffle, no downstream
operator relies on the join's partitioning, and the skewed side is not the null-supplying side of an
outer join. The naive version of each of these joins violates one of those conditions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from rowfold.functions.predicates import all_not_null


def attach(
    rows: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table of per-key results, with null keys matching each other as in GROUP BY.

    The null-safe condition also forces a separate shuffle. The join does not share a stage with the
    aggregation that produced ``per_key`` or with a downstream one, so AQE can split a hot key in ``rows``.
    """
    key_aliases = {name: f"__other_{name}" for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    if not condition:
        raise ValueError("A join needs at least one key column")
    return rows.join(per_key.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def look_up(
    rows: DataFrame, table: DataFrame, on: Mapping[str, str], values: Mapping[str, str]
) -> DataFrame:
    """Add columns from the single matching row of ``table``, like a correlated scalar subquery.

    Unmatched rows get nulls. Evaluating a value that has multiple matches raises an error.

    Args:
        on: maps each join key in ``rows`` to the corresponding column in ``table``.
        values: maps each output column to its source column in ``table``.
    """
    lookup = (
        table.filter(all_not_null(on.values()))
        .groupBy(
            *[col(right_key).alias(left_key) for left_key, right_key in on.items()]
        )
        .agg(
            count("*").alias("__matches"),
            *[first(source_col).alias(name) for name, source_col in values.items()],
        )
    )
    uniqueness_check = when(
        col("__matches") > 1,
        raise_error(concat(lit("More than one row matches "), to_json(struct(*on)))),
    )
    checked_cols = {name: uniqueness_check.otherwise(col(name)) for name in values}
    return attach(rows, lookup, list(on)).withColumns(checked_cols).drop("__matches")


def where_exists(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other`` (semi join), like EXISTS or an IN subquery. Null keys never match."""
    return attach(rows, _distinct_keys(other, on), on, "left_semi")


def where_not_exists(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other`` (anti join), like NOT EXISTS. Rows with a null key are included."""
    return attach(rows, _distinct_keys(other, on), on, "left_anti")


def outer_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], keep: str = "left"
) -> DataFrame:
    """A one-sided outer join whose optional side may have a hot key. ``keep`` is "left" or "right".

    Spark cannot split the optional side of an outer join, because no task would know that a row
    matched nowhere. An inner join plus the unmatched rows has no such limit.
    """
    if keep not in ("left", "right"):
        raise ValueError(f"keep must be 'left' or 'right', not {keep!r}")
    preserved, null_supplying = (left, right) if keep == "left" else (right, left)
    unmatched = where_not_exists(preserved, null_supplying, on)
    matched = attach(
        left.filter(all_not_null(on)), right.filter(all_not_null(on)), on, "inner"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _distinct_keys(table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys. Map-side aggregation reduces a hot key to one row per task."""
    return table.select(*on).filter(all_not_null(on)).distinct()
