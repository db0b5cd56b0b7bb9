"""Single-aggregation pivots. Categories are listed explicitly to avoid an extra pass to discover them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rowfold.functions.branching import recode


def pivot_sums(
    df: DataFrame,
    keys: Sequence[Column | str],
    category: Column,
    columns: Mapping[Any, str],
    value: Column | int = 1,
    fill_value: int | None = 0,
) -> DataFrame:
    """Pivot on ``category`` and sum ``value``, returning one row per key, or a single row if there are no keys.

    Args:
        columns: maps each category to its output column name. Unlisted categories are ignored.
        value: the expression to sum; by default rows are counted.
        fill_value: the result for a category with no values.
    """
    agg_exprs = [
        coalesce(F.sum(when(category == pivot_value, value)), lit(fill_value)).alias(
            name
        )
        for pivot_value, name in columns.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def collapse_rows(
    df: DataFrame,
    keys: Sequence[str],
    type_column: str,
    columns: Mapping[str, tuple[Any, str]],
) -> DataFrame:
    """Merge the rows of each key into one row, with each row type populating its own columns.

    Args:
        columns: maps each output column to the (row type, source column) whose maximum it takes.
    """
    agg_exprs = [
        F.max(when(col(type_column) == row_type, col(source))).alias(name)
        for name, (row_type, source) in columns.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def label_by_group_size(
    df: DataFrame, keys: Sequence[str], value: str, labels: Sequence[str], name: str
) -> DataFrame:
    """Return ``value`` for single-row groups, or the label for size 2, 3 and so on. The last label is open-ended."""
    labels_by_size = {1: F.max(value), **dict(enumerate(labels[:-1], start=2))}
    return df.groupBy(*keys).agg(
        recode(count("*"), labels_by_size, default=labels[-1]).alias(name)
    )
