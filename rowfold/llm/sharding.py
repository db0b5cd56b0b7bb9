"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored by hashing the document id with the child's name and scaling by its weight, and
the highest score is selected (CRUSH "straw" selection, Weil et al.). A child's score is independent of its siblings,
so a document only moves into or out of a subtree whose weight has changed.

Increasing a rack's weight would move documents to all of its shards, including existing ones. Racks and regions are
therefore weighted at full capacity, with vacant shards as placeholders. If a subtree's top score belongs to a vacant
shard, the subtree is penalized by that shard's margin over the best active shard. Scores are exponentially
distributed, so this is equivalent to excluding the vacant shard, and activating it moves documents only to that shard.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    struct,
    transform,
    when,
)

from rowfold.llm.corpus import materialize_with_row_ids
from rowfold.llm.offsets import (
    BUCKETS_PER_PARTITION,
    get_shuffle_partitions,
    uniform,
    with_offsets,
)
from rowfold.operators.ranking import with_row_numbers
from rowfold.plans.slicing import get_min_slice_rows

LEVEL_TYPE = "array<array<struct<node: int, name: string, weight: double, has_vacancy: boolean>>>"


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. By default, a rack's or region's weight is the sum of its shards' weights.

    Attributes:
        pinned: weight overrides keyed by ``(region,)`` or ``(region, rack)``. Changes within a pinned subtree
            never move documents into or out of it.
        vacant: the numbers of planned or inactive shards. They keep their weight but receive no documents.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[int, ...], float] = field(default_factory=dict)
    vacant: frozenset[int] = frozenset()

    def __post_init__(self):
        weights = [*(shard.weight for shard in self.shards), *self.pinned.values()]
        if (
            not self.shards
            or min(weights) <= 0
            or len({shard.number for shard in self.shards}) < len(self.shards)
        ):
            raise ValueError(
                "A tree needs shards with different numbers, and all weights must be positive"
            )
        if not self.vacant < {shard.number for shard in self.shards}:
            raise ValueError(
                "Only shards of the tree can be vacant, and not all of them"
            )

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards numbered 0 to ``num_shards`` - 1.

        Racks and regions are filled in order, and the last region is padded with vacant shards.
        """
        capacity = num_shards + -num_shards % (shards_per_rack * racks_per_region)
        shards = [
            Shard(*divmod(number // shards_per_rack, racks_per_region), number)
            for number in range(capacity)
        ]
        return cls(shards, vacant=frozenset(range(num_shards, capacity)))

    def grown(self) -> ShardTree:
        """Return a tree with one more active shard. Documents move only to the new shard.

        Activates the first vacant shard or, if there is none, adds a region with the same layout as the last one.
        ``regular(n).grown()`` equals ``regular(n + 1)``.
        """
        if self.vacant:
            return replace(self, vacant=self.vacant - {min(self.vacant)})
        region = max(shard.region for shard in self.shards)
        start = max(shard.number for shard in self.shards) + 1
        templates = [shard for shard in self.shards if shard.region == region]
        added = [
            replace(shard, region=region + 1, number=number)
            for number, shard in enumerate(templates, start)
        ]
        return replace(
            self,
            shards=[*self.shards, *added],
            vacant=frozenset(shard.number for shard in added[1:]),
        )

    def shard_of(self, doc_id: Column) -> Column:
        """Return the shard number for an id. Only children of nodes on its path, or above a vacancy, are scored."""
        levels = [
            from_json(lit(json.dumps(children)), LEVEL_TYPE)
            for children in self._levels()
        ]

        def straw_score(child: Column) -> Column:
            return log(uniform(doc_id.cast("long"), child["name"])) / child["weight"]

        def adjusted_score(child: Column, lower_levels: Sequence[Column]) -> Column:
            penalty = lit(math.inf)
            if lower_levels:
                children = get(lower_levels[0], child["node"])
                adjusted_scores = transform(
                    children, lambda c: adjusted_score(c, lower_levels[1:])
                )
                penalty = array_max(transform(children, straw_score)) - array_max(
                    adjusted_scores
                )
            return straw_score(child) - when(child["has_vacancy"], penalty).otherwise(
                0.0
            )

        def select_child(children: Column, lower_levels: Sequence[Column]) -> Column:
            scores = transform(
                children,
                lambda c: struct(
                    adjusted_score(c, lower_levels), c["node"].alias("node")
                ),
            )
            return array_max(scores)["node"]

        node = lit(0)
        for depth, level in enumerate(levels, 1):
            node = select_child(get(level, node), levels[depth:])
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """List each node's children by level, root first. Inner nodes are identified by position, shards by number."""
        weights = {
            (shard.region, shard.rack, shard.number): shard.weight
            for shard in self.shards
        }
        node_ids = {path: path[-1] for path in weights}
        vacancy_paths = {
            path[:depth]
            for path in weights
            if path[-1] in self.vacant
            for depth in range(len(path) + 1)
        }
        levels = []
        while () not in weights:
            children, parent_weights = {}, Counter()
            for path, weight in weights.items():
                child = {
                    "node": node_ids[path],
                    "name": "/".join(map(str, path)),
                    "weight": weight,
                }
                children.setdefault(path[:-1], []).append(
                    {**child, "has_vacancy": path in vacancy_paths}
                )
                parent_weights[path[:-1]] += weight
            levels.insert(0, list(children.values()))
            weights = {
                path: self.pinned.get(path, parent_weights[path]) for path in children
            }
            node_ids = {path: position for position, path in enumerate(children)}
        return levels


def assign_shards(
    docs: DataFrame, tree: ShardTree, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index per shard in deterministic pseudorandom order.

    The shard depends only on ``doc_id``, so texts may be null, empty or of any length. Any number of rows with the
    same id, or a null id, share a shard and get distinct slots; the columns in ``ties`` act as tiebreakers. Existing
    ``shard`` and ``slot`` columns are replaced, and all others pass through. Empty input gives an empty result.
    """
    sharded = docs.drop("slot").withColumn("shard", tree.shard_of(col("doc_id")))
    sort_keys = [col("doc_id").cast("long"), *ties]
    if not _is_skewed(docs, uniform(*sort_keys)):
        return with_offsets(
            sharded, "slot", ["shard"], lit(1), uniform(*sort_keys), sort_keys
        )
    # Rows with identical sort keys can only be split across tasks once they are materialized with unique row ids.
    packed = sharded.select(
        "shard",
        uniform(*sort_keys).alias("place"),
        sort_keys[0],
        struct("*").alias("doc"),
    )
    numbered = with_row_numbers(
        materialize_with_row_ids(packed, "sharded"),
        ["shard"],
        ["place", "doc_id", "__row"],
        "number",
    )
    return numbered.select("doc.*", (col("number") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, where each file holds a contiguous range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _is_skewed(docs: DataFrame, sort_key: Column) -> bool:
    """Check whether the largest ``sort_key`` bucket exceeds the average partition by more than a minimum slice."""
    partitions = get_shuffle_partitions(docs.sparkSession)
    sizes = (
        docs.select(
            floor(sort_key * BUCKETS_PER_PARTITION * partitions).alias("bucket")
        )
        .groupBy("bucket")
        .count()
    )
    max_bucket_rows, row_count = sizes.agg(F.max("count"), F.sum("count")).first()
    return bool(
        row_count
    ) and max_bucket_rows > row_count / partitions + get_min_slice_rows(
        docs.sparkSession
    )
