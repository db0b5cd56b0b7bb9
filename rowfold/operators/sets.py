"""Set operations on whole rows, compared by column position with null-safe equality.

The built-in ``intersect`` and ``subtract`` shuffle every duplicate of a right-side row to one task.
These versions deduplicate within each task first, then shuffle both inputs together once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def intersect_distinct(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames (SQL INTERSECT)."""
    return (
        _compute_membership(left_df, right_df)
        .filter("__in_first AND __in_second")
        .select(*left_df.columns)
    )


def except_distinct(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left_df`` that are not in ``right_df`` (SQL EXCEPT)."""
    return (
        _compute_membership(left_df, right_df)
        .filter("NOT __in_second")
        .select(*left_df.columns)
    )


def _compute_membership(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    tagged_df = left_df.withColumn("__first", lit(True)).union(
        right_df.withColumn("__first", lit(False))
    )
    return tagged_df.groupBy(*left_df.columns).agg(
        expr("bool_or(__first) AS __in_first"),
        expr("bool_or(NOT __first) AS __in_second"),
    )
