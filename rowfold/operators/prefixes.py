"""Longest prefix matching for postal codes and other keys where nearby values share a prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, explode, struct, zeroifnull

from rowfold.functions.text import prefix_distance, prefixes
from rowfold.operators.extremes import rows_at_extreme
from rowfold.operators.joins import attach
from rowfold.plans.workspace import materialize


def find_longest_prefix_codes(
    lookup: DataFrame, code_col: str, target: str
) -> DataFrame:
    """Return all rows whose code shares the longest prefix with ``target``. At least the first character must match."""
    candidates = lookup.filter(col(code_col).startswith(target[:1]))
    scored = candidates.withColumn("__distance", prefix_distance(col(code_col), target))
    return rows_at_extreme(scored, [], "__distance").drop("__distance")


def match_longest_prefix(
    rows: DataFrame, lookup: DataFrame, code_col: str
) -> DataFrame:
    """Match each row's code to the codes in ``lookup`` that share the longest prefix with it.

    Adds ``shared_length``, ``match_count`` and ``nearest_code`` (the minimum matching code), which are 0,
    0 and null for unmatched rows. The lookup table is pre-aggregated by prefix, so a code joins to at most
    one row per prefix length rather than to individual codes. Each distinct code is matched only once.
    """
    prefix_stats = (
        lookup.select(code_col, explode(prefixes(code_col)).alias("__prefix"))
        .groupBy("__prefix")
        .agg(count("*").alias("match_count"), F.min(code_col).alias("nearest_code"))
    )
    max_lookup_length = lookup.agg(zeroifnull(F.max(char_length(code_col)))).scalar()
    match = struct(
        char_length("__prefix").alias("shared_length"), "match_count", "nearest_code"
    )
    codes = rows.select(code_col).distinct().withColumn("__longest", max_lookup_length)
    code_prefixes = codes.select(
        code_col, explode(prefixes(code_col, col("__longest"))).alias("__prefix")
    )
    best_matches = (
        attach(code_prefixes, prefix_stats, ["__prefix"], "inner")
        .groupBy(code_col)
        .agg(F.max(match).alias("__best"))
        .select(code_col, "__best.*")
    )
    return attach(rows, materialize(best_matches, "prefix-matches"), [code_col]).fillna(
        0, ["shared_length", "match_count"]
    )
