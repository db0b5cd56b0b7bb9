"""Referential integrity checks for unenforced foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from rowfold.functions.predicates import all_not_null


def audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return one row of metrics showing what a join on the keys ``on`` would drop and how skewed it would be.

    Child rows count as ``null_rows``, ``orphan_rows`` or ``matched_rows``. ``childless_parents`` counts unmatched
    parents, and ``max_children`` is the largest fan-out of any parent. Both tables are counted by key in one
    aggregation, so there is no join, and partial aggregation reduces a hot key to one row per task.
    """
    tagged_df = child_df.select(*on, lit(True).alias("__is_child")).union(
        parent_df.select(*on, lit(False))
    )
    counts_df = tagged_df.groupBy(*on).agg(
        expr("count_if(__is_child) AS __own"), expr("count_if(!__is_child) AS __other")
    )
    key_not_null = all_not_null(on)
    child_count = col("__own")
    parent_count = col("__other")
    is_matched = key_not_null & (child_count > 0) & (parent_count > 0)
    metrics = {
        "null_rows": F.sum(when(~key_not_null, child_count)),
        "orphan_rows": F.sum(when(key_not_null & ~is_matched, child_count)),
        "matched_rows": F.sum(when(is_matched, child_count)),
        "childless_parents": F.sum(when(~is_matched, parent_count)),
        "max_children": F.max(when(is_matched, child_count)),
    }
    return counts_df.agg(
        *[zeroifnull(metric).alias(name) for name, metric in metrics.items()]
    )
