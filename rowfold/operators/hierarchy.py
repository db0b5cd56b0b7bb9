"""Traverse chains and trees of any depth, stored as an adjacency list in which each row links to its successor.

Rows link only within their key, and a row with a null successor is an end node. Rows that never reach an
end node, because of a cycle or a dangling link, appear only in ``find_chain_faults``. Keys and nodes must be
non-null, and nodes must be unique per key; any other input is rejected, regardless of its size.

Traversal uses pointer doubling, so depth d takes log2(d) iterations where a recursive query takes d.
Rows are first counted per key. Small keys are hashed into buckets and each bucket is traversed in memory,
which takes one shuffle in total. Large keys are traversed with self-joins that distribute them across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rowfold.functions.predicates import all_not_null
from rowfold.operators.constraints import find_key_violations, require_no_violations
from rowfold.operators.extremes import rows_at_extreme
from rowfold.operators.joins import attach, where_not_exists
from rowfold.plans.shipping import ship_package
from rowfold.plans.sizing import joined_by_shuffle
from rowfold.plans.workspace import materialize

# Maximum rows per key for in-memory traversal, and also the maximum average bucket size.
BUCKET_ROWS_SETTING = "spark.rowfold.chainBucketRows"
DEFAULT_BUCKET_ROWS = 500_000
# Smaller tables use smaller buckets to keep all partitions busy, down to a size that justifies the Python overhead.
BUCKETS_PER_PARTITION = 4
MIN_BUCKET_ROWS = 2000
BROKEN = "broken"
ON_CYCLE = "on_cycle"
INTO_CYCLE = "into_cycle"


@dataclass(frozen=True)
class Links:
    """The columns that define the chains in a table. Without keys, any row may link to any other."""

    keys: Sequence[str]
    node: str
    successor: str


def compute_chain_levels(rows: DataFrame, links: Links) -> DataFrame:
    """Return the rows that reach an end node, with ``end_node`` and ``level`` (1 at the end, 2 one link before it)."""
    return _trace_chains(rows, links, "true", lambda traced: traced)


def find_deepest_rows(rows: DataFrame, links: Links) -> DataFrame:
    """Return the rows of ``compute_chain_levels`` with the maximum level for their key, including ties."""
    return _trace_chains(
        rows,
        links,
        "level = __deepest",
        lambda traced: rows_at_extreme(traced, links.keys, "level", F.max),
    )


def find_chain_starts(rows: DataFrame, links: Links) -> DataFrame:
    """Return the rows of ``compute_chain_levels`` that have no predecessor."""

    def filter_start_nodes(traced: DataFrame) -> DataFrame:
        successors = traced.select(*links.keys, col(links.successor).alias(links.node))
        return where_not_exists(traced, successors, [*links.keys, links.node])

    return _trace_chains(rows, links, "__is_start", filter_start_nodes)


def find_chain_faults(rows: DataFrame, links: Links) -> DataFrame:
    """Return the rows that never reach an end node, with the ``fault`` type and the ``fault_node`` that causes it.

    A "broken" row leads to a successor that has no row, which is reported as its fault node. Any other row is
    "on_cycle" or leads "into_cycle", and its fault node is the minimum node of that cycle.
    """
    return _dispatch_by_key_size(
        rows, links, _find_faults_in_buckets, _find_faults_by_joins
    )


def _trace_chains(
    rows: DataFrame,
    links: Links,
    bucket_filter: str,
    large_key_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Traverse the chains and filter the result. ``bucket_filter`` and ``large_key_filter`` must be equivalent."""

    def trace_small_keys(df: DataFrame, keyed_links: Links, buckets: int) -> DataFrame:
        return (
            _trace_in_buckets(df, keyed_links, buckets)
            .filter(bucket_filter)
            .drop("__deepest", "__is_start")
        )

    return _dispatch_by_key_size(
        rows,
        links,
        trace_small_keys,
        lambda df, keyed_links: large_key_filter(_trace_by_joins(df, keyed_links)),
    )


def _dispatch_by_key_size(
    rows: DataFrame,
    links: Links,
    bucket_strategy: Callable[[DataFrame, Links, int], DataFrame],
    join_strategy: Callable[[DataFrame, Links], DataFrame],
) -> DataFrame:
    """Validate and count the keys in one pass, then process small keys in buckets and large keys with joins."""
    if not links.keys:
        keyed_df = rows.withColumn("__key", lit(0))
        return _dispatch_by_key_size(
            keyed_df, replace(links, keys=["__key"]), bucket_strategy, join_strategy
        ).drop("__key")
    conf = rows.sparkSession.conf
    node_key = [*links.keys, links.node]
    row_limit = int(conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    is_valid = bool_and(all_not_null(node_key) & (col("__rows") == 1)).alias("__sound")
    node_counts = rows.groupBy(*node_key).agg(count("*").alias("__rows"))
    key_stats = node_counts.groupBy(*links.keys).agg(
        is_valid, F.sum("__rows").alias("__rows")
    )
    totals = key_stats.selectExpr(
        "zeroifnull(sum(__rows))", "zeroifnull(max(__rows))", "count_if(NOT __sound)"
    )
    row_count, max_key_size, invalid_key_count = totals.first()
    if invalid_key_count:
        require_no_violations(
            find_key_violations(rows, node_key),
            "Links need keys and nodes that are present and do not repeat",
        )
    target_buckets = BUCKETS_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(
        row_count // row_limit, min(target_buckets, row_count // MIN_BUCKET_ROWS), 1
    )
    if max_key_size <= row_limit:
        return bucket_strategy(rows, links, buckets)
    large_keys = materialize(
        key_stats.filter(col("__rows") > row_limit).select(*links.keys), "large-keys"
    )
    large_key_result = join_strategy(
        attach(rows, large_keys, links.keys, "left_semi"), links
    )
    return bucket_strategy(
        attach(rows, large_keys, links.keys, "left_anti"), links, buckets
    ).unionByName(large_key_result)


def _apply_in_buckets(
    rows: DataFrame, links: Links, buckets: int, func: Callable, *schema_exprs: str
) -> DataFrame:
    """Apply ``func`` to each hash bucket. ``schema_exprs`` give the names and types of the columns it appends."""
    ship_package(rows.sparkSession)
    bucketed = rows.withColumn("__bucket", pmod(xxhash64(*links.keys), lit(buckets)))
    return bucketed.groupBy("__bucket").applyInArrow(
        func, rows.selectExpr("*", *schema_exprs).schema
    )


def _successor_indices(bucket: pa.Table, links: Links) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's successor and a mask of the rows that have one. The rest point to themselves."""
    row_indices = np.arange(len(bucket))
    nodes = bucket.select([*links.keys, links.node]).append_column(
        "__target", [row_indices]
    )
    pointers = bucket.select([*links.keys, links.successor]).append_column(
        "__row", [row_indices]
    )
    matches = pointers.join(
        nodes,
        pointers.column_names[:-1],
        nodes.column_names[:-1],
        "inner",
        use_threads=False,
    )
    target = np.full(len(bucket), -1)
    target[matches["__row"].to_numpy()] = matches["__target"].to_numpy()
    return np.where(target < 0, row_indices, target), target >= 0


def _trace_in_buckets(rows: DataFrame, links: Links, buckets: int) -> DataFrame:
    keys, columns = list(links.keys), rows.columns

    def trace_bucket(bucket: pa.Table) -> pa.Table:
        successor, has_successor = _successor_indices(bucket, links)
        is_end = bucket[links.successor].is_null().to_numpy()
        target, hops = successor, np.where(is_end, 0, 1)
        for _ in range(len(bucket).bit_length()):
            target, hops = target[target], hops + hops[target]

        level = (hops + 1).astype("int32")
        indexed = bucket.select(keys).append_column("__row", [np.arange(len(bucket))])
        resolved = indexed.append_column("level", [level]).filter(is_end[target])
        max_levels = resolved.group_by(keys, use_threads=False).aggregate(
            [("level", "max")]
        )
        resolved = resolved.join(max_levels, keys, use_threads=False)
        resolved_indices = resolved["__row"].to_numpy()
        new_columns = {
            "level": level[resolved_indices],
            "end_node": bucket[links.node].take(target[resolved_indices]),
            "__deepest": resolved["level_max"],
            "__is_start": ~np.isin(resolved_indices, successor[has_successor]),
        }
        return pa.table(
            {name: bucket[name].take(resolved_indices) for name in columns}
            | new_columns
        )

    schema_exprs = (
        "1 AS level",
        f"`{links.node}` AS end_node",
        "1 AS __deepest",
        "true AS __is_start",
    )
    return _apply_in_buckets(rows, links, buckets, trace_bucket, *schema_exprs)


def _find_faults_in_buckets(rows: DataFrame, links: Links, buckets: int) -> DataFrame:
    columns = rows.columns

    def find_bucket_faults(bucket: pa.Table) -> pa.Table:
        target, has_successor = _successor_indices(bucket, links)
        sort_order = pc.sort_indices(bucket[links.node]).to_numpy()
        min_rank = np.argsort(sort_order)
        for _ in range(len(bucket).bit_length()):
            target, min_rank = target[target], np.minimum(min_rank, min_rank[target])

        # After more hops than there are rows, every pointer has stopped or is on a cycle, and every cycle row is a target.
        fault_indices = np.flatnonzero(
            bucket[links.successor].is_valid().to_numpy()[target]
        )
        final_target = target[fault_indices]
        fault = np.select(
            [~has_successor[final_target], np.isin(fault_indices, target)],
            [BROKEN, ON_CYCLE],
            INTO_CYCLE,
        )
        min_node = bucket[links.node].take(sort_order[min_rank[final_target]])
        missing_node = bucket[links.successor].take(final_target)
        fault_node = pc.if_else(
            has_successor[final_target], min_node, missing_node.cast(min_node.type)
        )
        return pa.table(
            {name: bucket[name].take(fault_indices) for name in columns}
            | {"fault": fault, "fault_node": fault_node}
        )

    return _apply_in_buckets(
        rows,
        links,
        buckets,
        find_bucket_faults,
        "'' AS fault",
        f"`{links.node}` AS fault_node",
    )


def _trace_by_joins(rows: DataFrame, links: Links) -> DataFrame:
    """Traverse with self-joins: in every iteration, each unresolved row replaces its pointer with its target's."""
    state = rows.withColumns(
        {
            "level": when(isnull(links.successor), 1).otherwise(2),
            "end_node": coalesce(links.successor, links.node),
            "__done": isnull(links.successor),
        }
    )
    prev_resolved_count = 0
    while True:
        state = materialize(state, "chain-step")
        resolved_count, unresolved_count = state.selectExpr(
            "count_if(__done)", "count_if(NOT __done)"
        ).first()
        # Levels are contiguous, so once an iteration resolves no new rows, none of the rest can reach an end node.
        if resolved_count == prev_resolved_count or not unresolved_count:
            return state.filter("__done").drop("__done")
        state = state.filter("__done").union(_jump_pointers(state, links))
        prev_resolved_count = resolved_count


def _jump_pointers(state: DataFrame, links: Links) -> DataFrame:
    """Advance the unresolved rows by one pointer-doubling step, dropping those that point to a missing row."""
    targets = state.select(
        *links.keys,
        col(links.node).alias("end_node"),
        struct("level", "end_node", "__done").alias("__onward"),
    )
    updates = {
        "level": expr("level + __onward.level - 1"),
        "end_node": col("__onward.end_node"),
        "__done": col("__onward.__done"),
    }
    joined = state.filter("NOT __done").join(
        joined_by_shuffle(targets), [*links.keys, "end_node"]
    )
    return joined.withColumns(updates).select(*state.columns)


def _find_faults_by_joins(rows: DataFrame, links: Links) -> DataFrame:
    """Find faults by pointer doubling, tracking each row's minimum visited node until only cycles are unresolved."""
    join_keys = [*links.keys, "__target"]
    status = col("__fate")
    target_state = col("__onward")
    first_hop = {"__target": col(links.successor), "__least": col(links.node)}
    state = rows.withColumns(
        {**first_hop, "__fate": when(isnull(links.successor), "ends")}
    )
    hops, prev_unresolved_count = 1, None
    while True:
        state = materialize(state, "fault-step")
        unresolved = state.filter(status.isNull())
        targets = state.select(
            *links.keys, links.node, struct(*first_hop, status)
        ).toDF(*join_keys, "__onward")
        joined = unresolved.join(joined_by_shuffle(targets), join_keys, "left")
        unresolved_count = unresolved.count()
        if unresolved_count in (0, prev_unresolved_count) and hops >= unresolved_count:
            break
        updates = {
            "__target": coalesce(target_state["__target"], "__target"),
            "__least": least("__least", target_state["__least"]),
            "__fate": when(target_state.isNull(), BROKEN).otherwise(
                target_state["__fate"]
            ),
        }
        state = state.filter(status.isNotNull()).union(
            joined.withColumns(updates).select(*state.columns)
        )
        hops = 2 * hops
        prev_unresolved_count = unresolved_count
    cycle_nodes = (
        unresolved.select(*join_keys, lit(ON_CYCLE))
        .distinct()
        .toDF(*links.keys, links.node, "__place")
    )
    cyclic = attach(joined, cycle_nodes, [*links.keys, links.node]).fillna(
        INTO_CYCLE, ["__place"]
    )
    broken = state.filter(status == BROKEN).select(*rows.columns, status, "__target")
    faults = broken.union(
        cyclic.select(*rows.columns, "__place", target_state["__least"])
    )
    return faults.toDF(*rows.columns, "fault", "fault_node")
