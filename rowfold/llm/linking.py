"""Find connected components of matching members within each group, without enumerating all pairs.

Each member is compared only with members outside its current component, and emits one edge. A group that is too large
for one task is split into blocks, and its most central member, the pivot, is replicated to each block. Members
connected to the pivot are marked ``settled`` and need not be compared with each other, so a group of near-duplicates
takes linear time. Unsettled members are then compared with all others in tiles (block pairs), so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rowfold.llm.offsets import get_shuffle_partitions
from rowfold.llm.tasks import Columns, group_offsets, map_groups
from rowfold.operators.joins import attach
from rowfold.plans.sizing import (
    broadcast_if_small,
    joined_by_shuffle,
    measure_table_size,
)
from rowfold.plans.workspace import materialize

# Takes a table of members and returns a predicate that maps two arrays of row indices to a mask of matching pairs.
Matcher = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Lower and upper bounds on a block's target load, which is otherwise the average load per partition.
BLOCK_SIZES = (100, 2000)
TILE_KEY = ("group", "tile")
TILE_RESULT_SCHEMA = (
    "group BIGINT, node BIGINT, root BIGINT, load BIGINT, pivot BIGINT, settled BOOLEAN"
)


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    block_size_range: tuple[int, int] = BLOCK_SIZES,
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``root`` that form the same connected components as all matching pairs.

    Args:
        members: a DataFrame with group, node (non-negative), load (member size, at least 1), centrality and the
            matcher's columns. It is scanned several times.
    """
    total_load = members.agg(F.sum("load")).first()[0] or 0
    block_size = int(
        np.clip(
            total_load // get_shuffle_partitions(members.sparkSession),
            *block_size_range,
        )
    )
    num_blocks = ceil(F.sum("load") / block_size).alias("blocks")
    pivot = max_by("node", "centrality").alias("pivot")
    large_groups_df = materialize(
        members.groupBy("group").agg(num_blocks, pivot).filter("blocks > 1"),
        "large-groups",
    )
    large_groups_size = measure_table_size(large_groups_df)
    pivot_blocks = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    )
    tiles = explode(
        pivot_blocks.otherwise(array(_assign_block(coalesce("blocks", lit(1)))))
    )
    tiled_df = attach(
        members, broadcast_if_small(large_groups_df, large_groups_size), ["group"]
    ).withColumn("tile", tiles)
    edges_df = _link_tiles(tiled_df.withColumn("side", col("node")), matcher)
    if large_groups_size.row_count:
        edges_df = materialize(edges_df, "block-links")
        edges_df = edges_df.union(
            _link_tiles(_build_remaining_tiles(members, edges_df, block_size), matcher)
        )
    return edges_df.filter("node != root").select("node", "root")


def _build_remaining_tiles(
    members: DataFrame, edges_df: DataFrame, block_size: int
) -> DataFrame:
    """Pair each block of unsettled members with every block in its group, relabelling nodes by current component."""
    states_df = edges_df.filter(col("pivot").isNotNull()).dropDuplicates(
        ["group", "node"]
    )
    is_settled = col("settled")
    unsettled_blocks = col("loose_blocks")
    settled_blocks = col("settled_blocks")
    block_counts_df = states_df.groupBy("group").agg(
        ceil(F.sum(when(~is_settled, col("load"))) / block_size).alias("loose_blocks"),
        ceil(F.sum(when(is_settled, col("load"))) / block_size).alias("settled_blocks"),
    )
    block = col("block")
    paired_block = col("other")
    paired_blocks = sequence(
        lit(0), unsettled_blocks - 1 + when(is_settled, 0).otherwise(settled_blocks)
    )
    block_id = when(
        is_settled, unsettled_blocks + _assign_block(settled_blocks)
    ).otherwise(_assign_block(unsettled_blocks))
    pending_df = attach(
        states_df.drop("load"),
        block_counts_df.filter(unsettled_blocks > 0),
        ["group"],
        "inner",
    )
    tile_cols = {
        "tile": least(block, paired_block) * (unsettled_blocks + settled_blocks)
        + greatest(block, paired_block),
        "side": when(block == paired_block, col("node")).otherwise(block),
        "node": when(is_settled, col("pivot")).otherwise(col("root")),
    }
    joined_df = members.join(
        joined_by_shuffle(pending_df.withColumn("block", block_id)), ["group", "node"]
    )
    return (
        joined_df.withColumn("other", explode(paired_blocks))
        .withColumns(tile_cols)
        .drop("root", "settled")
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _link_tiles(tiled_df: DataFrame, matcher: Matcher) -> DataFrame:
    link_fn = partial(_link_table, matcher=matcher)
    return map_groups(
        tiled_df,
        TILE_KEY,
        link_fn,
        TILE_RESULT_SCHEMA,
        order=[desc("centrality"), "node"],
    )


def _link_table(members: pa.Table, matcher: Matcher) -> Columns:
    """Find the smallest node that each member is connected to within its tile."""
    offsets = group_offsets(members, TILE_KEY)
    nodes = members["node"].to_numpy()
    tiles = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    labels = np.unique(
        tiles * len(nodes) + np.unique(nodes, return_inverse=True)[1],
        return_inverse=True,
    )[1]
    labels = _label_components(
        tiles, labels, members["side"].to_numpy(), matcher(members)
    )
    roots = np.full(len(nodes), nodes.max())
    np.minimum.at(roots, labels, nodes)
    is_settled = np.isin(
        labels, labels[nodes == members["pivot"].fill_null(-1).to_numpy()]
    )
    passthrough_cols = {
        name: members[name] for name in ("group", "node", "load", "pivot")
    }
    return {**passthrough_cols, "root": roots[labels], "settled": is_settled}


def _label_components(
    tiles: np.ndarray, labels: np.ndarray, sides: np.ndarray, match_fn: Callable
) -> np.ndarray:
    """Label connected components, vectorized across all tiles.

    Each iteration dequeues the first pending row of every tile and compares it with the tile's pending rows that
    differ in both side and component.
    """
    pending = np.arange(len(tiles))
    while len(pending):
        is_head = np.r_[True, np.diff(tiles[pending]) != 0]
        tile_index = np.cumsum(is_head) - 1
        heads = pending[is_head][tile_index]
        is_candidate = (labels[pending] != labels[heads]) & (
            sides[pending] != sides[heads]
        )
        left = heads[is_candidate]
        right = pending[is_candidate]
        if len(left) and (matched := match_fn(left, right)).any():
            label_map = np.arange(len(labels))
            label_map[labels[right[matched]]] = labels[left[matched]]
            labels = label_map[labels]
        varies_in_tile = [
            np.bincount(tile_index, values[pending] != values[heads]) > 0
            for values in (labels, sides)
        ]
        pending = pending[~is_head & np.logical_and(*varies_in_tile)[tile_index]]
    return labels
