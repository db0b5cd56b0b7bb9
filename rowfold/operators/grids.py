"""Build dense grids for reports that must show every combination, including those with no data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, lit, pmod, struct

from rowfold.plans.sizing import broadcast_if_small, measure_table_size
from rowfold.plans.workspace import materialize

CATEGORIES_PER_BUCKET = 1024


def cross_join_categories(
    df: DataFrame,
    observed_df: DataFrame,
    category_col: str,
    bucket_size: int = CATEGORIES_PER_BUCKET,
) -> DataFrame:
    """Cross join ``df`` with the distinct values of ``category_col`` in ``observed_df``.

    Categories are hashed into buckets of about ``bucket_size``, and each row is joined to every bucket by
    bucket id. A few categories fit in one bucket, which is broadcast. Many categories use an evenly distributed
    shuffle join, so neither side ever has to fit in a single task.
    """
    categories = materialize(observed_df.select(category_col).distinct(), "categories")
    size = measure_table_size(categories)
    num_buckets = size.row_count // bucket_size + 1
    buckets = categories.groupBy(
        pmod(F.hash(category_col), lit(num_buckets)).alias("__bundle")
    ).agg(collect_list(struct(category_col)).alias("__categories"))
    # Salt the rows and replicate the buckets per salt, so there are at least as many join keys as shuffle partitions.
    num_salts = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / num_buckets
    )
    salted_buckets = buckets.withColumn(
        "__lane", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    salted_df = df.select(
        "*",
        pmod(F.hash(*df.columns), lit(num_salts)).alias("__lane"),
        expr(f"explode(sequence(0, {num_buckets - 1}))").alias("__bundle"),
    )
    salted_size = size._replace(byte_count=size.byte_count * num_salts)
    joined = salted_df.join(
        broadcast_if_small(salted_buckets, salted_size), ["__bundle", "__lane"]
    )
    return joined.select(*df.columns, inline("__categories"))
