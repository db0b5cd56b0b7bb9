"""UPDATE, DELETE and MERGE as DataFrame transformations that return the full updated table.

Conditions and assignments are evaluated against the original rows. ``StoredTable.overwrite`` writes the result;
``rowfold.sources.changes`` applies these functions to the affected files only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from rowfold.functions.branching import recode
from rowfold.operators.joins import look_up
from rowfold.operators.reshape import collapse_rows


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Set columns to literals or expressions on the rows where ``condition`` is true, preserving column types."""
    schema = rows.schema
    return rows.withColumns(
        {
            name: when(condition, lit(value).cast(schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return rows.filter(~condition.eqNullSafe(True))


def merge_matched(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Update matched target rows with the non-key columns of ``source``, including null values.

    No rows are inserted or deleted. A target row with multiple matches raises an error, as in MERGE.
    """
    update_cols = [name for name in source.columns if name not in on]
    changes = source.select(*on, struct(*update_cols).alias("__change"))
    joined = look_up(
        target, changes, {name: name for name in on}, {"__change": "__change"}
    )
    change = col("__change")
    return update_where(
        joined, change.isNotNull(), {name: change[name] for name in update_cols}
    ).drop("__change")


@dataclass(frozen=True)
class PivotSpec:
    """The mapping between a long table (one row per key and category) and a wide table (one row per key).

    Attributes:
        columns: maps each category to its column in the wide table.
    """

    keys: Sequence[str]
    category: str
    value: str
    columns: Mapping[Any, str]

    def widen(self, long_df: DataFrame, default: Any = None) -> DataFrame:
        """Pivot to one row per key, filling nulls with ``default``. Keys with only unmapped categories are kept."""
        sources = {
            column: (category, self.value) for category, column in self.columns.items()
        }
        wide_df = collapse_rows(long_df, self.keys, self.category, sources)
        return wide_df.withColumns(
            {column: coalesce(column, lit(default)) for column in sources}
        )


def refresh_wide(wide_df: DataFrame, long_df: DataFrame, spec: PivotSpec) -> DataFrame:
    """Overwrite the category columns of every wide row from ``long_df``, using null where there is no match."""
    base_df = wide_df.drop(*spec.columns.values())
    return base_df.join(spec.widen(long_df), list(spec.keys), "left").select(
        *wide_df.columns
    )


def merge_into_wide(
    wide_df: DataFrame, long_df: DataFrame, spec: PivotSpec, default: Any
) -> DataFrame:
    """Update only the wide rows whose key exists in ``long_df``, using ``default`` for missing values."""
    return merge_matched(wide_df, spec.widen(long_df, default), spec.keys)


def refresh_long(
    long_df: DataFrame,
    wide_df: DataFrame,
    spec: PivotSpec,
    default: Any = None,
    *,
    default_for_unknown_keys: bool = True,
) -> DataFrame:
    """Overwrite the value of every long row from the wide column for its category.

    ``default`` is used for null values and unmapped categories. It also applies to keys missing from
    ``wide_df``, unless ``default_for_unknown_keys`` is false, in which case their value is set to null.
    """
    sources = wide_df.select(*spec.keys, struct(*spec.columns.values()).alias("__wide"))
    by_category = {
        category: col("__wide")[column] for category, column in spec.columns.items()
    }
    value = coalesce(recode(col(spec.category), by_category), lit(default))
    if not default_for_unknown_keys:
        value = when(isnotnull("__wide"), value)
    return (
        long_df.join(sources, list(spec.keys), "left")
        .withColumn(spec.value, value)
        .select(*long_df.columns)
    )
