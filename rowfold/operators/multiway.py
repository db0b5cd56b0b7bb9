"""Multiway inner joins on a shared key, with a configurable join strategy."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from rowfold.functions.predicates import all_not_null
from rowfold.operators.joins import attach
from rowfold.plans.sizing import broadcast_if_small, joined_by_shuffle
from rowfold.plans.workspace import materialize

JOIN_STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash", "salted")
RESULT_ROWS_PER_TILE = 1_000_000
SALT_COLUMNS = ["__key_number", "__left_share", "__right_share"]


def join_all(
    tables: Sequence[DataFrame], on: Sequence[str], strategy: str = "auto"
) -> DataFrame:
    """Inner-join ``tables`` on the columns ``on``. The ``strategy`` does not affect the result.

    "auto" lets Spark choose, which handles keys that are skewed in one table. "salted" counts rows
    per key first, and also splits keys that repeat in multiple tables. "broadcast" broadcasts each
    table after the first if its measured size is small enough. "merge" and "shuffle_hash" force a
    sort-merge join and a shuffled hash join, respectively.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {JOIN_STRATEGIES}, not {strategy!r}")
    if not on:
        raise ValueError("A join needs at least one key column")
    joined, *others = [table.filter(all_not_null(on)) for table in tables]
    if (
        strategy == "salted"
        and _max_join_rows_per_key([joined, *others], on) <= RESULT_ROWS_PER_TILE
    ):
        strategy = "auto"
    for step, other in enumerate(others):
        if strategy == "salted":
            joined = join_salted(
                materialize(joined, "partial-join") if step else joined, other, on
            )
        elif step % 2:
            joined = _join_on_packed_key(joined, _apply_join_hint(other, strategy), on)
        else:
            joined = attach(joined, _apply_join_hint(other, strategy), on, "inner")
    return joined


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int = RESULT_ROWS_PER_TILE,
) -> DataFrame:
    """Inner-join two tables, salting any key that produces more than ``tile_rows`` output rows.

    AQE detects skew from input size only, so it misses a key whose few thousand rows per side fan out
    to millions. This join counts rows per key first. Both sides of a hot key are split into salt
    buckets, and each pair of left and right buckets (a tile) becomes a separate join key.
    """
    left, right = (side.filter(all_not_null(on)) for side in (left, right))
    hot_keys = materialize(
        _compute_hot_key_salt_counts(left, right, on, tile_rows), "crowded-keys"
    )
    if hot_keys.isEmpty():
        return attach(left, right, on, "inner")
    unsalted = attach(
        attach(left, hot_keys, on, "left_anti"),
        attach(right, hot_keys, on, "left_anti"),
        on,
        "inner",
    )
    left_salted = _salt_hot_rows(left, hot_keys, on, "left", "right")
    right_salted = _salt_hot_rows(right, hot_keys, on, "right", "left").drop(*on)
    duplicate_index = expr("explode(sequence(1, __left_copies * __right_copies))")
    salted = left_salted.join(joined_by_shuffle(right_salted), SALT_COLUMNS).withColumn(
        "__copy", duplicate_index
    )
    return unsalted.union(salted.select(*unsalted.columns))


def _count_rows_per_key(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Count rows per key in each table as ``__rows0``, ``__rows1``, etc. Uses doubles so products don't overflow."""
    tagged_keys = [
        table.select(*on, lit(i).alias("__table")) for i, table in enumerate(tables)
    ]
    counts = [
        expr(f"double(count_if(__table = {i})) AS __rows{i}")
        for i in range(len(tables))
    ]
    return reduce(DataFrame.union, tagged_keys).groupBy(*on).agg(*counts)


def _max_join_rows_per_key(tables: Sequence[DataFrame], on: Sequence[str]) -> float:
    """Return an upper bound on the row count of a single key at any step of the join."""
    product = " * ".join(f"greatest(__rows{i}, 1)" for i in range(len(tables)))
    return (
        _count_rows_per_key(tables, on)
        .selectExpr(f"zeroifnull(max({product}))")
        .first()[0]
    )


def _compute_hot_key_salt_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int
) -> DataFrame:
    """Return salt bucket counts per hot key. Tiles are square to minimize replication, unless one side is too small."""
    bucket_size = math.sqrt(tile_rows)
    hot_keys = _count_rows_per_key([left, right], on).filter(
        f"__rows0 * __rows1 > {tile_rows}"
    )
    return hot_keys.select(
        *on,
        monotonically_increasing_id().alias("__key_number"),
        expr(f"ceil(__rows0 / greatest({bucket_size}, {tile_rows} / __rows1))").alias(
            "__left_shares"
        ),
        expr(f"ceil(__rows1 / greatest({bucket_size}, {tile_rows} / __rows0))").alias(
            "__right_shares"
        ),
    )


def _salt_hot_rows(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Assign each hot-key row to a salt bucket on its side, and replicate it for every bucket on the other side.

    The salt is a hash of the row rather than a random value, so task retries are deterministic.
    Duplicate rows would all hash to one bucket, so they are collapsed to a count that is split across buckets.
    The partition count is explicit to stop AQE from coalescing the small partitions before the join.
    """
    salt_count_col = f"__{side}_shares"
    return (
        attach(rows, hot_keys, on, "inner")
        .groupBy(*rows.columns, "__key_number", "__left_shares", "__right_shares")
        .agg(count("*").alias("__copies"))
        .withColumn(
            "__turn",
            expr(f"explode(sequence(0, least(__copies, {salt_count_col}) - 1))"),
        )
        .select(
            *rows.columns,
            "__key_number",
            pmod(F.hash(*rows.columns) + col("__turn"), salt_count_col).alias(
                f"__{side}_share"
            ),
            expr(
                f"(__copies - 1 - __turn) div {salt_count_col} + 1 AS __{side}_copies"
            ),
            expr(
                f"explode(sequence(0, __{other_side}_shares - 1)) AS __{other_side}_share"
            ),
        )
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *SALT_COLUMNS,
        )
    )


def _apply_join_hint(table: DataFrame, strategy: str) -> DataFrame:
    if strategy == "auto":
        return table
    return (
        broadcast_if_small(table) if strategy == "broadcast" else table.hint(strategy)
    )


def _join_on_packed_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join on a struct of the keys, so adjacent joins don't share a partitioning and AQE can split hot keys in each."""
    packed_key = struct(*on).alias("__key")
    return (
        left.select("*", packed_key)
        .join(right.select("*", packed_key).drop(*on), "__key")
        .drop("__key")
    )
