"""Test in-memory and join-based hierarchy traversal against a row-by-row reference implementation."""

import random

import pytest

from rowfold.operators.constraints import ConstraintViolation
from rowfold.operators.hierarchy import (
    BUCKET_ROWS_SETTING,
    Links,
    find_chain_faults,
    compute_chain_levels,
    find_chain_starts,
    find_deepest_rows,
)
from rowfold.session import temporary_settings
from tests.support import assert_same_rows

LINKS = Links(["owner"], "node", "next")
SCHEMA = "owner STRING, node BIGINT, next BIGINT"
LARGE_NODE_ID = 2**62


def make_edge_case_links():
    rng = random.Random(6)
    links = {
        ("deep", LARGE_NODE_ID + n): LARGE_NODE_ID + n - 1 if n else None
        for n in range(33)
    }
    links |= {("loop", n): (n + 1) % 5 for n in range(8)} | {
        ("self", 1): 1,
        ("lost", 1): 2,
        ("still", 1): None,
    }
    for owner in "abcdef":
        links |= {(owner, n): rng.choice([None, 99, *range(12)]) for n in range(12)}
    return links


def reference_traversal(links):
    for (owner, node), successor in links.items():
        current, level = node, 1
        while links.get((owner, current)) is not None and level <= len(links):
            current, level = links[owner, current], level + 1
        if links.get((owner, current), "missing") is None:
            yield owner, node, successor, level, current


@pytest.mark.parametrize("bucket_rows", ["1000", "3"], ids=["in memory", "by joins"])
def test_levels_deepest_rows_and_chain_starts_match_reference(spark, bucket_rows):
    links = make_edge_case_links()
    df = spark.createDataFrame(
        [(*key, successor) for key, successor in links.items()], SCHEMA
    ).checkpoint()
    levels = list(reference_traversal(links))
    deepest = [
        row
        for row in levels
        if row[3] == max(other[3] for other in levels if other[0] == row[0])
    ]
    starts = [
        row
        for row in levels
        if not any(
            key[0] == row[0] and successor == row[1] for key, successor in links.items()
        )
    ]
    with temporary_settings(spark, {BUCKET_ROWS_SETTING: bucket_rows}):
        assert_same_rows(compute_chain_levels(df, LINKS), levels)
        assert_same_rows(find_deepest_rows(df, LINKS), deepest)
        assert_same_rows(find_chain_starts(df, LINKS), starts)


def test_chain_levels_have_no_depth_limit_and_preserve_extra_columns(spark):
    df = spark.range(70_000).selectExpr(
        "'a' AS owner", "id AS node", "nullif(id, 0) - 1 AS next", "array(id) AS note"
    )
    assert (
        compute_chain_levels(df, LINKS)
        .filter("level = node + 1 AND end_node = 0 AND note[0] = node")
        .count()
        == 70_000
    )


@pytest.mark.parametrize("bucket_rows", ["1000", "3"], ids=["in memory", "by joins"])
def test_traverses_tree_without_partition_keys(spark, bucket_rows):
    tree_df = spark.range(1, 10).selectExpr("id", "nullif(id div 2, 0) AS parent")
    with temporary_settings(spark, {BUCKET_ROWS_SETTING: bucket_rows}):
        assert_same_rows(
            find_deepest_rows(tree_df, Links([], "id", "parent")),
            [(8, 4, 4, 1), (9, 4, 4, 1)],
        )


@pytest.mark.parametrize("bucket_rows", ["1000", "1"], ids=["in memory", "by joins"])
@pytest.mark.parametrize(
    "odd_row",
    [("a", 2, None), (None, 3, None), ("a", None, 1)],
    ids=["repeat", "key", "node"],
)
def test_rejects_duplicate_nodes_and_null_keys_or_nodes(spark, bucket_rows, odd_row):
    df = spark.createDataFrame([("a", 1, 2), ("a", 2, None), odd_row], SCHEMA)
    with temporary_settings(spark, {BUCKET_ROWS_SETTING: bucket_rows}):
        with pytest.raises(ConstraintViolation, match="present and do not repeat"):
            compute_chain_levels(df, LINKS)


@pytest.mark.parametrize("bucket_rows", ["1000", "3"], ids=["in memory", "by joins"])
def test_find_chain_faults_reports_cycles_and_broken_links(spark, bucket_rows):
    links = make_edge_case_links() | {
        ("lasso", n): n + 1 if n < 20 else 9 for n in range(21)
    }
    links |= {("frayed", n): n + 1 for n in range(17)}
    expected = []
    for (owner, node), successor in links.items():
        path, current = [], node
        while (owner, current) in links and current not in path:
            path = [*path, current]
            current = links[owner, current]
        if current in path:
            fault = "on_cycle" if current == node else "into_cycle"
            expected.append(
                (owner, node, successor, fault, min(path[path.index(current) :]))
            )
        elif current is not None:
            expected.append((owner, node, successor, "broken", current))
    df = spark.createDataFrame(
        [(*key, successor) for key, successor in links.items()], SCHEMA
    ).checkpoint()
    with temporary_settings(spark, {BUCKET_ROWS_SETTING: bucket_rows}):
        assert_same_rows(find_chain_faults(df, LINKS), expected)
