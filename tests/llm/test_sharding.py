"""Test shard balance, slot assignment and data movement in the shard hash tree."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from rowfold.llm.corpus import read_documents
from rowfold.llm.queries import shard_assignment
from rowfold.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from rowfold.plans.slicing import SLICE_ROWS_SETTING
from rowfold.session import temporary_settings
from tests.support import assert_same_rows

TREE = ShardTree.regular(16)
ROW_COUNT = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    ids = spark.range(ROW_COUNT)
    pairs = (
        ids.groupBy(old_tree.shard_of(ids.id), new_tree.shard_of(ids.id))
        .count()
        .collect()
    )
    return Counter({(old, new): count for old, new, count in pairs if old != new})


def reference_shard(tree, doc_id):
    """Apply weighted rendezvous hashing at every tree level and return the active shard with the lowest score."""

    def score_shards(path, base, shards):
        if len(path) == 3:
            return [] if path[-1] in tree.vacant else [(base, path[-1])]
        children, scores = {}, {}
        for shard in shards:
            children.setdefault(
                (shard.region, shard.rack, shard.number)[: len(path) + 1], []
            ).append(shard)
        for child, subtree in children.items():
            seed = xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
            uniform = (
                (xxh64_intdigest("/".join(map(str, child)).encode(), seed) >> 12) + 0.5
            ) / 2**52
            scores[child] = -math.log(uniform) / sum(shard.weight for shard in subtree)
        deltas = {
            child: score - min(scores.values()) for child, score in scores.items()
        }
        return [
            candidate
            for child, subtree in children.items()
            for candidate in score_shards(child, base + deltas[child], subtree)
        ]

    return min(score_shards((), 0, tree.shards))[1]


@pytest.mark.parametrize("count", [12, 16, 21])
def test_shard_assignment_matches_reference(spark, small_data, count):
    expected = []
    for row in read_documents(spark, small_data).collect():
        content = row.text.encode()
        shards = [
            reference_shard(ShardTree.regular(n), row.doc_id)
            for n in (count, count + 1)
        ]
        expected.append(
            (row.doc_id, len(content) + 1, zlib.crc32(content), "key", *shards)
        )
    assert_same_rows(shard_assignment(spark, small_data, count).drop("slot"), expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        [Shard(0, 0, 7, 1), Shard(0, 0, 3, 2), Shard(0, 5, 4, 3), Shard(9, 0, 0, 4)]
    )
    ids = spark.range(ROW_COUNT)
    counts = dict(ids.groupBy(tree.shard_of(ids.id)).count().collect())
    assert counts == pytest.approx(
        {shard.number: ROW_COUNT * shard.weight / 10 for shard in tree.shards}, rel=0.05
    )


@pytest.mark.parametrize("count", [1, 5, 16])
def test_adding_a_shard_moves_a_proportional_share_only_to_the_new_shard(spark, count):
    moves = count_shard_moves(
        spark, ShardTree.regular(count), ShardTree.regular(count).grown()
    )
    assert {new for _, new in moves} == {count} and moves.total() == pytest.approx(
        ROW_COUNT / (count + 1), rel=0.06
    )


def test_regular_trees_grow_incrementally_and_stay_balanced(spark):
    trees = [ShardTree.regular(count) for count in range(1, 42)]
    ids = spark.range(8000)
    assert [tree.grown() for tree in trees[:-1]] == trees[1:]
    assignments = list(
        zip(
            *ids.select(
                *[tree.shard_of(ids.id).alias("shard") for tree in trees]
            ).collect()
        )
    )
    for count, (before, after) in enumerate(pairwise(assignments), 1):
        assert {new for old, new in zip(before, after) if old != new} == {count}
        mean_size = len(before) / count
        assert Counter(before) == pytest.approx(
            dict.fromkeys(range(count), mean_size), abs=4 * math.sqrt(mean_size)
        )


def test_vacating_a_shard_redistributes_its_documents_evenly(spark):
    moves = count_shard_moves(spark, TREE, replace(TREE, vacant=frozenset({5})))
    assert moves == pytest.approx(
        {(5, new): ROW_COUNT / 16 / 15 for new in range(16) if new != 5}, rel=0.3
    )


def test_rows_move_only_into_reweighted_subtrees(spark):
    reweighted = [
        replace(shard, weight=3) if shard.number == 5 else shard
        for shard in TREE.shards
    ]
    for old, new in count_shard_moves(spark, TREE, ShardTree(reweighted)):
        assert (
            new == 5
            if old in range(4, 8)
            else new in range(4, 8) if old < 4 else new < 8
        )
    pinned = {(0, 1): 4}
    assert count_shard_moves(
        spark, ShardTree(TREE.shards, pinned), ShardTree(reweighted, pinned)
    ).keys() == {(4, 5), (6, 5), (7, 5)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = spark.range(3000).toDF("doc_id")
    sharded = assign_shards(docs, TREE).collect()
    sizes = Counter(row.shard for row in sharded)
    assert_same_rows(
        [row[1:] for row in sharded],
        [(shard, slot) for shard in sizes for slot in range(sizes[shard])],
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            assign_shards(docs.repartition(5).selectExpr("int(doc_id)"), TREE), sharded
        )


def test_slot_assignment_for_skewed_key_is_split_across_tasks(spark):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'extra' AS number", "1 AS __slice"
    )
    expected = assign_shards(docs, TREE).collect()
    with temporary_settings(
        spark, {SLICE_ROWS_SETTING: "20", "spark.sql.adaptive.enabled": "false"}
    ):
        actual = (
            assign_shards(docs, TREE)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row.task for row in actual if row.doc_id is None).values()) < 400


def test_edge_case_rows_round_trip_through_parquet_and_empty_input_stays_empty(
    spark, odd_docs, no_docs, tmp_path
):
    write_shards(assign_shards(odd_docs, TREE, ties=["text"]), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.drop("shard", "slot"), odd_docs.drop("shard", "slot"))
    assert stored_df.select("shard", "slot").distinct().count() == odd_docs.count()
    assert (
        stored_df.select("doc_id", "shard").distinct().count()
        == odd_docs.select("doc_id").distinct().count()
    )
    assert assign_shards(no_docs, TREE).isEmpty()
