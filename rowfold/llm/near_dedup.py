"""Detect near-duplicates with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed under every (coordinate, value) pair of its signature. Two nodes that collide in ``T`` posting
   lists still share a list if each skips its ``T - 1`` longest, so only the prefix of shortest lists is merged (the
   DivideSkip merge of Li, Lu and Lu). Most nodes have no collisions in their prefix.
3. Pages that are mostly boilerplate produce more long lists than can be skipped. Shingle frequencies are computed for
   their members, and a member is pruned unless it could match on frequent shingles alone. Nodes that share rare
   shingles are compared in short lists.
4. Within each list, signature collisions are counted, and pairs with at least ``T`` become candidates unless they are
   already connected. The connected components of the candidate pairs are called neighbourhoods.
5. Texts are shuffled by neighbourhood, where candidate pairs are verified against the full shingle sets. Large
   neighbourhoods are first pruned of members with too many unique shingles to match any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    inline,
    isnull,
    least,
    lit,
    log,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from rowfold.llm.components import connected_components
from rowfold.llm.corpus import (
    doc_id,
    deduplicate_by_decisions,
    materialize_with_row_ids,
    text_hash,
)
from rowfold.llm.linking import BLOCK_SIZES, link_within_groups
from rowfold.llm.offsets import exclusive_running_sum
from rowfold.llm.tasks import Columns, compute_text_metrics
from rowfold.llm.terms import (
    Terms,
    concat_to_bytes,
    hash_strings,
    hash_windows,
    lengths_to_offsets,
    expand_ranges,
    split_words,
)
from rowfold.operators.joins import attach
from rowfold.plans.sizing import broadcast_if_small, joined_by_shuffle
from rowfold.plans.workspace import materialize, release

Count = TypeVar("Count", Column, np.ndarray)
SHINGLES_PER_STEP = 1024
SHINGLES_PER_LOAD_UNIT = 1024
SKETCH_SCHEMA = (
    "n_shingles BIGINT, set_digest BINARY, postings ARRAY<BIGINT>, signature BINARY"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their word shingle sets have at least this Jaccard ``similarity``.

    Attributes:
        coordinates: the MinHash signature length.
        miss_rate: the maximum false negative rate, i.e. the probability that a pair exactly at the threshold has too
            few collisions to become a candidate. It drops quickly for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 1"
            )
        if self.match_threshold < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for this similarity and miss rate"
            )

    @cached_property
    def match_threshold(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``. Collision counts are binomially distributed."""
        n, p = self.coordinates, self.similarity
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_probability <= self.miss_rate
            for miss_probability in accumulate(probabilities)
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.similarity).limit_denominator().as_integer_ratio()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return hash_strings(
            pa.array(range(self.coordinates)).cast(pa.string())
        ) | np.uint64(1)

    def is_met(self, overlap: Count, size: Count, other_size: Count) -> Count:
        """Check whether two sets sharing ``overlap`` shingles meet the Jaccard threshold, in exact integer arithmetic."""
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def largest_match(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match a set of ``size`` while sharing ``overlap`` shingles."""
        numerator, denominator = self._ratio
        return (
            call_function("div", (denominator + numerator) * overlap, lit(numerator))
            - size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.codes]
        shingles = hash_windows(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                ordered = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(
                    np.delete(ordered, np.flatnonzero(ordered[1:] == ordered[:-1]))
                )
            else:
                sets.append(hash_windows(hashes[start:end], max(end - start, 1)))
        return sets

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute a row of MinHash values for each set, using one multiplicative permutation per coordinate."""
        minhashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                permuted = np.multiply.outer(
                    self._multipliers, shingles[start : start + SHINGLES_PER_STEP]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return minhashes

    def sketch(self, texts: pa.Array) -> Columns:
        sets = self.shingle_sets(texts)
        minhashes = self.minima(sets)
        postings = (minhashes ^ self._multipliers).view(np.int64).ravel()
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_digest": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "postings": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.coordinates, postings
            ),
            "signature": [row.tobytes() for row in _truncate_minhashes(minhashes)],
        }

    def by_collisions(
        self, members: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        signatures = np.frombuffer(
            concat_to_bytes(members["signature"].combine_chunks()), "<u2"
        ).reshape(len(members), -1)
        return lambda left, right: self._collide(signatures, left, right)

    def by_full_sets(
        self, members: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sets = self.shingle_sets(members["text"].combine_chunks())
        signatures = _truncate_minhashes(self.minima(sets))
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = Terms.of(pa.array(np.concatenate(sets)), lengths_to_offsets(sizes))
        left_mask = np.zeros(len(shingles.vocabulary), np.uint8)
        n_shared = shingles.sums(shingles.counts() > 1)

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.zeros(len(left), np.int64)
            feasible = np.flatnonzero(
                self.is_met(
                    np.minimum(n_shared[left], n_shared[right]),
                    sizes[left],
                    sizes[right],
                )
            )
            candidates = feasible[
                self._collide(signatures, left[feasible], right[feasible])
            ]
            for pairs in filter(
                len, np.split(candidates, np.flatnonzero(np.diff(left[candidates])) + 1)
            ):
                left_row = left[pairs[0]]
                right_rows = right[pairs]
                left_codes = shingles.codes[
                    shingles.offsets[left_row] : shingles.offsets[left_row + 1]
                ]
                left_mask[left_codes] = 1
                hits = left_mask.take(
                    shingles.codes.take(
                        expand_ranges(shingles.offsets[right_rows], sizes[right_rows])
                    )
                )
                overlap[pairs] = np.add.reduceat(
                    hits, lengths_to_offsets(sizes[right_rows])[:-1], dtype=np.int64
                )
                left_mask[left_codes] = 0
            return self.is_met(overlap, sizes[left], sizes[right])

        return verify_pairs

    def _collide(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (
            np.count_nonzero(signatures[left] == signatures[right], axis=1)
            >= self.match_threshold
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_sizes: tuple[int, int] = BLOCK_SIZES,
) -> DataFrame:
    """Return each row's doc_id, n_shingles, component_id (the minimum id in its component), kept and text_hash.

    Full texts are compared after ASCII lowercasing. Null, empty and blank texts have no shingles, never match and are
    kept. Rows with a null id are matched normally, but are kept only if no row in their component has an id. Duplicate
    rows get the same decision. Other columns are ignored, and an empty table produces an empty result.
    """
    raw_sketches = compute_text_metrics(
        docs.select(doc_id(), text_hash(), "text"), config.sketch, SKETCH_SCHEMA
    )
    sketches = materialize_with_row_ids(raw_sketches, "sketches")
    nodes = materialize(_deduplicate_shingle_sets(sketches), "different-sets")
    probes = materialize(
        _apply_prefix_filter(nodes, config.match_threshold), "prefixes"
    )
    candidate_groups = build_candidate_groups(
        probes, docs, config, long_list=block_sizes[0]
    )
    candidate_pairs = link_within_groups(
        candidate_groups.withColumn("load", lit(1)), config.by_collisions, block_sizes
    )
    neighbours = materialize(
        _with_texts(
            _get_neighbourhood_members(connected_components(candidate_pairs), probes),
            docs,
        ),
        "neighbourhoods",
    )
    release(probes)
    neighbours = prune_outliers(neighbours, config, block_sizes[1])
    components = connected_components(
        link_within_groups(neighbours, config.by_full_sets, block_sizes)
    )

    labelled = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    canonical_docs = labelled.groupBy("root").agg(F.min("identity").alias("first"))
    joined = attach(
        sketches,
        attach(labelled, canonical_docs, ["root"]).select("set_digest", "first"),
        ["set_digest"],
    )
    canonical_key = coalesce("first", _document_key())
    decision_cols = canonical_key["doc_id"].alias("component_id"), (
        canonical_key == _document_key()
    ).alias("kept")
    return joined.select("doc_id", "n_shingles", *decision_cols, "text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    return deduplicate_by_decisions(docs, find_near_duplicates(docs, config))


def build_candidate_groups(
    probes: DataFrame, docs: DataFrame, config: SimilarityConfig, long_list: int
) -> DataFrame:
    """Return a row for each posting list (``group``) a node is compared in, pruning long lists without losing matches.

    A shingle is rare if it occurs in at most ``long_list`` members of long lists. Two matching members either share a
    rare shingle and are compared in the group of nodes containing it, or share only frequent shingles and have enough
    of them to survive pruning.
    """
    node_cols = "node", "centrality", "signature"
    postings = probes.select(inline("prefix"), *node_cols).withColumnRenamed(
        "posting", "group"
    )
    long_list_nodes = probes.filter(array_max("prefix.count") > long_list)
    if long_list_nodes.isEmpty():
        return postings.drop("count")
    texts = _with_texts(
        long_list_nodes.select(
            "node", "n_shingles", "identity.doc_id", "identity.text_hash"
        ),
        docs,
    )
    shingle_sets = materialize(_with_shingles(texts, config), "crowded-sets")
    rare_groups = materialize(
        _count_shared_rare_shingles(shingle_sets, long_list), "circles"
    )

    # Prefix filter: with shingles sorted rarest first, matching sets overlap enough to share one in both prefixes.
    remaining = col("size") - exclusive_running_sum(
        "shingles", ["node"], ["holders", "group"]
    )
    in_prefix = config.is_met(col("remaining"), col("size"), col("remaining"))
    prefix_groups = rare_groups.withColumn("remaining", remaining).filter(
        in_prefix & (col("holders") > 1)
    )
    rare_counts = rare_groups.groupBy("node").agg(F.sum("shingles").alias("rare"))
    members = long_list_nodes.join(rare_counts, "node", "left").select(
        inline("prefix"),
        *node_cols,
        col("n_shingles").alias("size"),
        config.largest_match(
            col("n_shingles") - zeroifnull("rare"), col("n_shingles")
        ).alias("reach"),
    )
    members = members.withColumnRenamed("posting", "group").filter(
        col("count") > long_list
    )
    size_bounds = members.groupBy("group").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    eligible = attach(members, size_bounds, ["group"]).filter(
        "reach >= least_size AND size <= most_reach"
    )
    pruned = eligible.select("group", *node_cols).union(
        prefix_groups.join(long_list_nodes, "node").select("group", *node_cols)
    )
    pruned = materialize(pruned, "thinned-lists")
    release(shingle_sets, rare_groups)
    return postings.filter(col("count") <= long_list).drop("count").union(pruned)


def prune_outliers(
    members: DataFrame, config: SimilarityConfig, large_load: int
) -> DataFrame:
    """Drop members of large neighbourhoods that cannot match, to avoid comparing them with every other member.

    A pair's overlap is bounded by the number of shingles either member shares with the rest of the neighbourhood. Each
    member is checked with this bound against the smallest member for each distinct shared count. The number of distinct
    counts is bounded by the shingle count of a single text.
    """
    large_groups = (
        members.groupBy("group")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > large_load)
        .drop("load")
    )
    if large_groups.isEmpty():
        return members
    candidates = attach(members, large_groups, ["group"], "left_semi")
    shingle_sets = _with_shingles(candidates.select("group", "node", "text"), config)
    by_shingle = shingle_sets.select(
        "group", "node", explode("shingles").alias("shingle")
    ).groupBy("group", "shingle")
    unique_by_node = (
        by_shingle.agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
    )
    n_shared = (col("n_shingles") - zeroifnull("count")).alias("shared")
    counts = materialize(
        candidates.join(unique_by_node.count(), "node", "left").select(
            "group", "node", "n_shingles", n_shared
        ),
        "own",
    )
    min_sizes = counts.groupBy("group", "shared").agg(F.min("n_shingles").alias("size"))
    group_bounds = min_sizes.groupBy("group").agg(
        collect_list(struct("shared", "size")).alias("best")
    )

    def might_match(other: Column) -> Column:
        return config.is_met(
            least("shared", other["shared"]), col("n_shingles"), other["size"]
        )

    outliers = (
        attach(counts, group_bounds, ["group"])
        .filter(~exists("best", might_match))
        .select("node")
    )
    return members.join(
        broadcast_if_small(materialize(outliers, "outliers")), "node", "left_anti"
    )


def _document_key() -> Column:
    """Return a struct that identifies a document and sorts by id, nulls last."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")


def _truncate_minhashes(minhashes: np.ndarray) -> np.ndarray:
    """Keep 16 bits of each MinHash value. This can add false collisions but never removes a true one."""
    return (minhashes >> np.uint64(16)).astype("<u2")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "postings", "signature")
    ]
    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest")
    return by_digest.agg(
        F.min("__row").alias("node"),
        F.min(_document_key()).alias("identity"),
        *sketch_aggs,
    )


def _apply_prefix_filter(nodes: DataFrame, match_threshold: int) -> DataFrame:
    """Return the nodes that share enough posting lists to possibly match, each with its prefix of lists to merge.

    Nodes in longer lists have higher ``centrality``, as they hold the content their near-duplicates have in common.
    """
    postings = nodes.select("node", explode("postings").alias("posting"))
    list_lengths = postings.groupBy("posting").count().filter("count > 1")
    sorted_lists = sort_array(collect_list(struct("count", "posting"))).alias("lists")
    by_node = attach(
        postings, joined_by_shuffle(list_lengths), ["posting"], "inner"
    ).groupBy("node")
    prefix = F.slice("lists", 1, F.size("lists") - (match_threshold - 1)).alias(
        "prefix"
    )
    prefixes = (
        by_node.agg(sorted_lists, F.sum(log("count")).alias("centrality"))
        .filter(F.size("lists") >= match_threshold)
        .select("node", prefix, "centrality")
    )
    return prefixes.join(
        joined_by_shuffle(nodes.select("node", "identity", "n_shingles", "signature")),
        "node",
    )


def _count_shared_rare_shingles(
    shingle_sets: DataFrame, max_frequency: int
) -> DataFrame:
    """Count each node's rare ``shingles`` per ``group`` of nodes containing them.

    ``size`` is the node's total shingle count, and ``holders`` is the number of nodes in the group.
    """
    postings = shingle_sets.selectExpr(
        "node", "n_shingles AS size", "explode(shingles) AS shingle"
    )
    group_aggs = count("*").alias("holders"), bit_xor(xxhash64("node")).alias("group")
    rare_shingles = (
        postings.groupBy("shingle")
        .agg(*group_aggs)
        .filter(col("holders") <= max_frequency)
    )
    grouped = attach(
        postings, joined_by_shuffle(rare_shingles), ["shingle"], "inner"
    ).groupBy("node", "size", "holders", "group")
    return grouped.agg(count("*").alias("shingles"))


def _with_shingles(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> Columns:
        return {
            "shingles": [
                shingles.view(np.int64) for shingles in config.shingle_sets(texts)
            ]
        }

    return compute_text_metrics(df, compute_shingles, "shingles ARRAY<BIGINT>")


def _get_neighbourhood_members(
    neighbourhoods: DataFrame, probes: DataFrame
) -> DataFrame:
    members = neighbourhoods.union(
        neighbourhoods.select("root", "root").distinct()
    ).withColumnRenamed("root", "group")
    load = ceil(col("n_shingles") / SHINGLES_PER_LOAD_UNIT).alias("load")
    node_cols = (
        "identity.doc_id",
        "identity.text_hash",
        "n_shingles",
        "centrality",
        load,
    )
    return members.join(probes.select("node", *node_cols), "node")


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each node's doc_id and text_hash with its ``text``."""
    texts = docs.select(doc_id(), text_hash(), col("text").cast("string"))
    joined = attach(
        texts,
        broadcast_if_small(materialize(nodes, "wanted-texts")),
        ["doc_id", "text_hash"],
        "inner",
    )
    return joined.drop("doc_id", "text_hash").dropDuplicates(["node"])
