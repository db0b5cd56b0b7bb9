"""Reconciliation of two datasets whose keys may be inconsistently spelled, missing or duplicated.

Both datasets are aggregated to one summary per key, which is joined back to each row. This avoids a many-to-many join,
so a key that is frequent on both sides costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from rowfold.functions.branching import case_when
from rowfold.functions.predicates import all_not_null
from rowfold.operators.collated import with_canonical_spellings
from rowfold.operators.constraints import MISSING_KEY, DUPLICATE_KEY
from rowfold.operators.joins import attach


def reconcile(
    df: DataFrame, in_first: Column, key: str, compared: Sequence[str] = ()
) -> DataFrame:
    """Annotate each row with any ``key`` violation and a comparison against its matches in the other dataset.

    Strings are compared in canonical form, and nulls never match. Adds ``key_fault`` (missing, or duplicated within the
    row's own dataset), ``partner_count``, ``partner_<key>`` (the minimum key spelling among the matches), and for each
    column in ``compared``, ``<column>_agrees``: whether any match has the same value.

    Args:
        in_first: true for rows of the first dataset; all other rows belong to the second.
    """
    canonical = {column: f"__same_{column}" for column in (key, *compared)}
    normalized_df = with_canonical_spellings(df, canonical)
    is_first = in_first.eqNullSafe(True)

    def summarize(in_dataset: Column) -> Column:
        return struct(
            count_if(in_dataset).alias("count"),
            F.min(when(in_dataset, col(key))).alias("spelling"),
        )

    summaries = summarize(is_first).alias("__first"), summarize(~is_first).alias(
        "__second"
    )
    own_summary = when(is_first, col("__first")).otherwise(col("__second"))
    other_summary = when(is_first, col("__second")).otherwise(col("__first"))
    summary_df = (
        normalized_df.filter(isnotnull(key)).groupBy(canonical[key]).agg(*summaries)
    )
    result_df = attach(normalized_df, summary_df, [canonical[key]]).select(
        *normalized_df.columns,
        case_when(
            [(isnull(key), MISSING_KEY), (own_summary["count"] > 1, DUPLICATE_KEY)]
        ).alias("key_fault"),
        zeroifnull(other_summary["count"]).alias("partner_count"),
        other_summary["spelling"].alias(f"partner_{key}"),
    )
    for column in compared:
        flag_name = f"{column}_agrees"
        join_keys = [canonical[key], canonical[column]]
        in_both = (bool_or(is_first) & bool_or(~is_first)).alias(flag_name)
        matched_df = (
            normalized_df.filter(all_not_null([key, column]))
            .groupBy(*join_keys)
            .agg(in_both)
            .filter(col(flag_name))
        )
        result_df = attach(result_df, matched_df, join_keys).fillna(False, [flag_name])
    return result_df.drop(*canonical.values())
