"""Validation of incoming rows against a keyed table's constraints, with rejected rows sent to quarantine.

Quarantined rows are deduplicated and carry a rejection ``reason`` and the number of ``copies`` rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr, lit, struct, when

from rowfold.operators.collated import join_on
from rowfold.operators.constraints import DUPLICATE_KEY, Constraints
from rowfold.plans.sizing import broadcast_if_small
from rowfold.plans.workspace import materialize

EXISTING_KEY = "existing_key"


def validate_load(
    source_df: DataFrame, constraints: Constraints
) -> tuple[DataFrame, DataFrame]:
    """Split ``source_df`` into rows to load (the minimum valid row per key) and rows to quarantine (all others).

    All rows are shuffled once. Only invalid rows and rows with duplicate keys are processed further.
    """
    key = list(constraints.key)
    violation = constraints.row_fault()
    valid_df = source_df.filter(violation.isNull())
    min_row = F.min(struct(*source_df.columns)).alias("__row")
    grouped_df = valid_df.groupBy(*constraints.key_of(valid_df)).agg(
        min_row, count("*").alias("__claims")
    )
    deduped_df = materialize(grouped_df.drop(*key), "claims")
    retained_df = deduped_df.filter("__claims > 1").select("__row.*")
    duplicates_df = join_on(
        valid_df,
        broadcast_if_small(retained_df.select(*key)),
        key,
        "left_semi",
        constraints.loose_key,
    )
    flagged_df = source_df.filter(violation.isNotNull()).union(duplicates_df)
    weighted_df = flagged_df.withColumn("copies", lit(1)).union(
        retained_df.withColumn("copies", lit(-1))
    )
    rejected_df = (
        weighted_df.groupBy(*source_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return deduped_df.select("__row.*"), rejected_df.withColumn(
        "reason", coalesce(violation, lit(DUPLICATE_KEY))
    )


def validate_inserts(
    source_df: DataFrame, target_df: DataFrame, constraints: Constraints
) -> DataFrame:
    """Return each distinct source row with its number of ``copies`` and a rejection ``reason``, null if accepted.

    Distinct rows that share a key are all rejected, since there is no way to tell which is correct.
    """
    key = list(constraints.key)
    distinct_df = source_df.groupBy(*source_df.columns).agg(count("*").alias("copies"))
    keys_df = distinct_df.select(*key, lit(False).alias("__stored")).union(
        target_df.select(*key, lit(True))
    )
    conflict_reason = when(bool_or("__stored"), EXISTING_KEY).otherwise(DUPLICATE_KEY)
    conflicts_df = (
        keys_df.groupBy(*constraints.key_of(keys_df))
        .agg(
            conflict_reason.alias("__conflict"),
            expr("count(*) > 1 AND bool_or(NOT __stored) AS __contested"),
        )
        .filter("__contested")
    )
    reason = coalesce(constraints.row_fault(), "__conflict").alias("reason")
    return join_on(
        distinct_df, conflicts_df, key, "left", constraints.loose_key
    ).select(*distinct_df.columns, reason)
