"""Compare keys under a case- and accent-insensitive collation while preserving their original spelling.

See ``to_collation_key`` for the differences that are ignored. Non-string columns are compared as usual.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StringType

from rowfold.functions.predicates import all_not_null
from rowfold.functions.text import to_collation_key
from rowfold.operators.joins import attach
from rowfold.plans.sizing import broadcast_if_small
from rowfold.plans.workspace import materialize

SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def comparison_keys(
    df: DataFrame, key_cols: Sequence[str], loosely: bool = True
) -> list[Column]:
    """Return ``key_cols`` as same-named expressions for grouping and joining. Strings are collated if ``loosely``."""
    collated_cols = {
        name
        for name in key_cols
        if loosely and isinstance(df.schema[name].dataType, StringType)
    }
    return [
        to_collation_key(name).alias(name) if name in collated_cols else col(name)
        for name in key_cols
    ]


def with_canonical_spellings(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add each value's canonical (minimum) spelling across all rows. ``columns`` maps input to output column names.

    Exact comparison of the new columns is equivalent to collated comparison of the originals. This is worthwhile if
    they are compared more than once: all tasks on an executor contend for one Unicode collator, which here processes
    each distinct spelling in a single sort.
    """
    result = df
    for input_col, output_col in columns.items():
        canonical = F.min(input_col).over(
            Window.partitionBy(*comparison_keys(df, [input_col]))
        )
        spellings = df.select(input_col).distinct().withColumn(output_col, canonical)
        variants = materialize(
            spellings.filter(col(input_col) != col(output_col)), "spelling-variants"
        )
        result = attach(result, broadcast_if_small(variants), [input_col]).withColumn(
            output_col, coalesce(output_col, input_col)
        )
    return result


def join_collated(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on collated keys. Null keys never match, and the output keys keep their spelling from ``left``."""
    if how not in SUPPORTED_JOIN_TYPES:
        raise ValueError(f"how must be one of {SUPPORTED_JOIN_TYPES}, not {how!r}")
    return join_on(left, right.filter(all_not_null(on)), on, how, loosely=True)


def join_on(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, loosely: bool
) -> DataFrame:
    """Join with ``attach``, collating the keys if ``loosely``. In both modes a skewed key in ``df`` can be split."""
    if not loosely:
        return attach(df, lookup_df, on, how)
    join_keys = [f"__compared_{name}" for name in on]
    left, right = (
        side.withColumns(dict(zip(join_keys, comparison_keys(side, on))))
        for side in (df, lookup_df)
    )
    return attach(left, right.drop(*on), join_keys, how).drop(*join_keys)
