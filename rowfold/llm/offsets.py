"""Cumulative offsets per key, computed without requiring a key to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    floor,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

BUCKETS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def with_offsets(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    size: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Add column ``name``: the exclusive running sum of ``size`` per key, ordered by ``sort_key`` and ``tiebreakers``.

    ``sort_key`` is uniformly distributed between 0 and 1, so each key can be split into equal range buckets without
    sampling. Each bucket is summed independently, starting from an extra row that holds the total of the preceding
    buckets. The result does not depend on the number of buckets.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    size_col, sort_col, bucket_col = (
        unique_column_name(df, base_name)
        for base_name in ("__size", "__place", "__bucket")
    )
    bucketed_df = df.withColumns(
        {
            size_col: size.cast("long"),
            sort_col: sort_key,
            bucket_col: floor(sort_key * num_buckets),
        }
    )
    bucket_totals_df = bucketed_df.groupBy(*keys, bucket_col).agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offsets_df = bucket_totals_df.withColumn(
        size_col, exclusive_running_sum(size_col, keys, [bucket_col])
    )
    return (
        bucketed_df.unionByName(bucket_offsets_df, allowMissingColumns=True)
        .withColumn(
            name,
            exclusive_running_sum(
                size_col, [*keys, bucket_col], [asc_nulls_first(sort_col), *tiebreakers]
            ),
        )
        .filter(isnotnull(sort_col))
        .drop(size_col, sort_col, bucket_col)
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def exclusive_running_sum(
    column: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``column`` over the preceding rows of a window partition. Each partition must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))
