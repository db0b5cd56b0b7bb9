"""Selective joins that use data skipping in place of an index nested-loop join.

A filter on one side of a join is not pushed down to the other side, which is scanned in full. Here the filtered side
is computed first. Its values then prune the other side's partitions, through dynamic partition pruning, and the row
groups and pages within them, through their statistics and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from rowfold.functions.predicates import all_of, all_not_null
from rowfold.operators.joins import attach
from rowfold.plans.sizing import fits_broadcast
from rowfold.plans.workspace import materialize

# Above this approximate distinct count, a column is filtered by its min/max range instead of an IN list.
MAX_IN_LIST_VALUES = 256
# Types that round-trip through Python unchanged. Timestamps may not, around daylight saving transitions.
LITERAL_TYPES = (IntegralType, DecimalType, StringType, DateType, BooleanType)


def semi_join_with_pruning(
    table_df: DataFrame,
    filter_df: DataFrame,
    on: Sequence[str],
    folders: Sequence[str] = (),
) -> DataFrame:
    """Semi-join ``table_df`` to ``filter_df`` on the join keys ``on``. Null keys never match.

    Args:
        folders: the join keys that are partition columns of ``table_df``. If the keys of ``filter_df`` are too large
            to broadcast, partitions are pruned with literal filters instead and a shuffle join is used.
    """
    keys_df = materialize(
        filter_df.select(*on).filter(all_not_null(on)).distinct(), "selection"
    )
    if not fits_broadcast(keys_df):
        return attach(
            table_df.filter(build_pushdown_filter(table_df, keys_df, on)),
            keys_df,
            on,
            "left_semi",
        )
    predicate = build_pushdown_filter(
        table_df, keys_df, [name for name in on if name not in folders] or on
    )
    # Dynamic partition pruning requires a filter on the broadcast side, even one that every row passes.
    return (
        table_df.filter(predicate)
        .join(broadcast(keys_df.filter(predicate)), list(on), "left_semi")
        .select(*table_df.columns)
    )


def build_pushdown_filter(
    table_df: DataFrame, keys_df: DataFrame, on: Sequence[str], with_nulls: bool = False
) -> Column:
    """Build a literal pushdown predicate for ``table_df`` that keeps at least the rows matching ``keys_df`` on ``on``."""
    columns = [
        name
        for name in on
        if _have_same_ordering(
            table_df.schema[name].dataType, keys_df.schema[name].dataType
        )
    ]
    if not columns:
        return lit(True)
    stat_exprs = [
        struct(F.min(name), F.max(name), approx_count_distinct(name))
        for name in columns
    ]
    stats = dict(zip(columns, keys_df.agg(*stat_exprs).first()))
    predicates = {
        name: col(name).between(min_value, max_value)
        for name, (min_value, max_value, _) in stats.items()
    }
    if in_list_columns := [
        name for name, (*_, count) in stats.items() if 0 < count <= MAX_IN_LIST_VALUES
    ]:
        in_lists = keys_df.agg(*map(collect_set, in_list_columns)).first()
        predicates |= {
            name: col(name).isin(values)
            for name, values in zip(in_list_columns, in_lists)
        }
    return all_of(
        predicate | isnull(name) if with_nulls else predicate
        for name, predicate in predicates.items()
    )


def _have_same_ordering(left: DataType, right: DataType) -> bool:
    """Check that literal bounds carry over between two types. A string range, for example, cannot bound numbers."""
    both_integral = isinstance(left, IntegralType) and isinstance(right, IntegralType)
    return both_integral or (left == right and isinstance(left, LITERAL_TYPES))
