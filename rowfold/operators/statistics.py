"""Column profiling: exact statistics from a single scan, and cheap estimates from mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from rowfold.functions.branching import case_when

# Spark's limit for one query with grouping sets.
MAX_GROUPING_COLUMNS = 64
# 2 ** 14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The frequent-items sketch's count error is at most this factor times row count / items tracked.
FREQUENT_ITEMS_ERROR = 3.5
# At this size the quantile sketch has a rank error of about 0.03%.
QUANTILE_SKETCH_SIZE = 16384
MERGE_BUCKETS = 512


def column_statistics(rows: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``row_count``, ``null_count`` and ``distinct_count``.

    ``min_value`` and ``max_value`` are computed in the column's own type, then cast to string.
    """
    columns = rows.columns[:MAX_GROUPING_COLUMNS]
    remaining_columns = rows.columns[MAX_GROUPING_COLUMNS:]
    is_null = _coalesce_as_string([col(name) for name in columns]).isNull()
    counts_df = _value_counts(rows, columns).unionByName(
        _zero_null_counts(rows.sparkSession, columns), allowMissingColumns=True
    )
    stats_df = counts_df.groupBy(col("__column").alias("column_name")).agg(
        F.sum("__frequency").alias("row_count"),
        F.sum(when(is_null, col("__frequency"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        _coalesce_as_string([F.min(name) for name in columns]).alias("min_value"),
        _coalesce_as_string([F.max(name) for name in columns]).alias("max_value"),
    )
    return (
        stats_df.union(column_statistics(rows.select(*remaining_columns)))
        if remaining_columns
        else stats_df
    )


def compute_selectivities(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value of each column as a string ``filter_value``, with its ``frequency`` and ``selectivity``."""
    counts_df = _value_counts(rows, columns)
    row_count = counts_df.agg(F.sum("__frequency") / len(columns)).scalar()
    return counts_df.select(
        col("__column").alias("column_name"),
        _coalesce_as_string([col(name) for name in columns]).alias("filter_value"),
        col("__frequency").alias("frequency"),
        (col("__frequency") / row_count).alias("selectivity"),
    )


def estimated_statistics(rows: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``row_count`` and ``null_count``, and a ``distinct_estimate``.

    Values are hashed first because the HyperLogLog sketch supports few types and would skip empty strings.
    """
    agg_exprs, profiles = [], []
    for index, name in enumerate(rows.columns):
        hash_expr = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        agg_exprs.append(
            f"hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}) AS sketch{index}"
        )
        agg_exprs.append(f"count(`{name}`) AS present{index}")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                expr("zeroifnull(sum(row_count)) AS row_count"),
                expr(f"zeroifnull(sum(row_count - present{index})) AS null_count"),
                expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch{index})) AS distinct_estimate"
                ),
            )
        )
    return (
        _build_partial_sketches(rows, *agg_exprs)
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )


def estimate_percentiles(rows: DataFrame, column: str) -> DataFrame:
    """Return a KLL sketch ``estimate`` for each ``percent`` from 1 to 99. Each estimate is a value in the column."""
    value_type = rows.schema[column].dataType
    sketch_type = "bigint" if isinstance(value_type, IntegralType) else "double"
    fractions = ", ".join(f"{percent / 100}D" for percent in range(1, 100))
    sketch_expr = f"kll_sketch_agg_{sketch_type}({sketch_type}(`{column}`), {QUANTILE_SKETCH_SIZE}) AS sketch"
    return (
        _build_partial_sketches(rows.filter(isnotnull(column)), sketch_expr)
        .selectExpr(
            f"if(count(*) > 0, kll_merge_agg_{sketch_type}(sketch, {QUANTILE_SKETCH_SIZE}), NULL) AS sketch"
        )
        .selectExpr(
            f"posexplode(kll_sketch_get_quantile_{sketch_type}(sketch, array({fractions})))"
        )
        .select(
            expr("pos + 1 AS percent"), col("col").cast(value_type).alias("estimate")
        )
    )


def find_frequent_values(
    rows: DataFrame, column: str, support: float, error: float
) -> DataFrame:
    """Return the non-null values found in at least a ``support`` fraction of rows, each with a ``count_estimate``.

    Estimates are within ``error`` times the row count, and no value below ``support - error`` is reported.
    """
    if not 0 < error < support <= 1:
        raise ValueError("error must be positive and below share")
    max_results = math.ceil(1 / (support - error))
    max_items_tracked = max(max_results, math.ceil(FREQUENT_ITEMS_ERROR / (error / 2)))
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_results})"
    sketch_expr = f"approx_top_k_accumulate(`{column}`, {max_items_tracked}) AS sketch"
    # Spark cannot combine zero sketches, so always include an empty one.
    return (
        _build_partial_sketches(rows, sketch_expr)
        .unionByName(rows.limit(0).selectExpr(sketch_expr), allowMissingColumns=True)
        .agg(expr(f"{top_k_expr} AS top"), F.sum("row_count").alias("row_count"))
        .select("row_count", inline("top"))
        .filter(
            isnotnull("item")
            & (col("count") >= (support - error / 2) * col("row_count"))
        )
        .select(col("item").alias(column), col("count").alias("count_estimate"))
    )


def _build_partial_sketches(rows: DataFrame, *agg_exprs: str) -> DataFrame:
    """Sketch each partition and merge the sketches into at most MERGE_BUCKETS rows, each with its ``row_count``.

    Input rows are not shuffled. Without the buckets, a single task would have to merge every partition's sketches.
    """
    buckets = rows.withColumn("__lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        "__lane"
    )
    return buckets.agg(count("*").alias("row_count"), *map(expr, agg_exprs))


def _coalesce_as_string(columns: Sequence[Column]) -> Column:
    return coalesce(*[column.cast("string") for column in columns])


def _value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value of each column in one scan and one shuffle. In each result row, the other columns are null."""
    column_name = case_when((grouping(name) == 0, name) for name in columns)
    grouped = rows.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(column_name.alias("__column"), count("*").alias("__frequency"))


def _zero_null_counts(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return a null count of 0 for each column, so that the columns of an empty table are still reported."""
    names = explode(lit(columns)).alias("__column")
    return spark.range(1, numPartitions=1).select(names, lit(0).alias("__frequency"))
