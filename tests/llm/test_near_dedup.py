"""Test the MinHash signature join against a brute-force comparison of all pairs."""

import random
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Accumulator

from rowfold.llm.components import connected_components
from rowfold.llm.linking import link_within_groups
from rowfold.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    prune_outliers,
)
from tests.llm.support import documents, lower_words, edge_case_rows
from tests.support import assert_same_rows

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, similarity=0.85)


def reference_connected_components(n_nodes, edges):
    """Return the connected component of each of the ``n_nodes`` nodes, as a set of node IDs."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def reference_near_dedup(rows, config):
    shingle_sets, width = [], config.shingle_words
    for tokens in (lower_words(row[1]) for row in rows):
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(config.similarity)) * len(a | b)
    ]
    for row, shingles, component in zip(
        rows, shingle_sets, reference_connected_components(len(rows), edges)
    ):
        yield row[0], len(shingles), min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )


def make_near_duplicate_rows():
    """Build a large cluster of varied near-duplicates, a chain, exact duplicates, and texts that share one passage."""
    rng = random.Random(5)

    def generate_words(count):
        return [f"w{rng.getrandbits(30)}" for _ in range(count)]

    def mutate(tokens, n_edits):
        replacements = dict(
            zip(rng.sample(range(len(tokens)), n_edits), generate_words(n_edits))
        )
        return [replacements.get(i, word) for i, word in enumerate(tokens)]

    base = generate_words(150)
    chain_words = generate_words(400)
    passage = generate_words(80)
    variant = mutate(base, 7)
    texts = [
        mutate(rng.choice([base, base, variant]), rng.randrange(9)) for _ in range(130)
    ]
    texts += [chain_words[i : i + 120] for i in range(0, 280, 7)] + [
        generate_words(30)
    ] * 20
    texts += [passage + generate_words(rng.randrange(40)) for _ in range(40)] + [
        generate_words(n) for n in range(20)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "likeness, block",
    [(STRICT_SIMILARITY, 16), (SimilarityConfig(), 1000)],
    ids=["in tiles", "whole groups"],
)
def test_components_match_all_pairs_reference(spark, likeness, block):
    actual = find_near_duplicates(
        documents(spark, make_near_duplicate_rows()), likeness, (block, block)
    )
    expected = [
        (*row, row[0] == row[2])
        for row in reference_near_dedup(make_near_duplicate_rows(), likeness)
    ]
    assert_same_rows(actual.drop("text_hash"), expected)


def test_deduplicates_pairs_at_similarity_threshold_but_not_below(spark):
    lengths = [102, 87, 102, 86] * 100
    rows = [
        (n, " ".join(f"{n // 2}/{i}" for i in range(length)))
        for n, length in enumerate(lengths)
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows), STRICT_SIMILARITY)
    assert_same_rows(deduplicated_df.selectExpr("doc_id % 4"), zip([0, 2, 3] * 100))


def test_minhash_collisions_are_binomial():
    texts = [
        " ".join(f"{n // 2}/{i}" for i in range(87 + n % 2 * 15)) for n in range(4000)
    ]
    minhashes = STRICT_SIMILARITY.minima(
        STRICT_SIMILARITY.shingle_sets(pa.array(texts))
    )
    collisions = (minhashes[::2] == minhashes[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.85, rel=0.01)
    assert (
        collisions.var() == pytest.approx(64 * 0.85 * 0.15, rel=0.15)
        and collisions.min() >= STRICT_SIMILARITY.match_threshold
    )


def test_comparison_count_is_linear_for_large_group_matching_its_pivot(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(left, right):
        comparisons.add(len(left))
        return np.ones(len(left), bool)

    members = spark.range(30_000).selectExpr(
        "0L AS group", "id AS node", "1L AS load", "double(-id) AS centrality"
    )
    edges = link_within_groups(members, lambda _: match_all, (500, 500))
    assert edges.filter("root = 0").count() == 29_999 == comparisons.value


def test_finds_duplicates_among_templated_pages_with_linear_comparison_count(spark):
    @dataclass(frozen=True)
    class CountingSimilarityConfig(SimilarityConfig):
        compared: Accumulator = None

        def _collide(self, signatures, left, right):
            self.compared.add(len(left))
            return super()._collide(signatures, left, right)

    def make_page(doc_id):
        """Build a templated page. Each odd-numbered page differs from the previous one only in its last word."""
        body = [f"{doc_id // 2}/{i}" for i in range(69)]
        return " ".join([*(f"menu{i}" for i in range(130)), *body, str(doc_id)])

    comparison_counts = []
    for n_pages in (1000, 4000):
        config = CountingSimilarityConfig(
            3, 0.85, compared=spark.sparkContext.accumulator(0)
        )
        actual = find_near_duplicates(
            documents(spark, [(n, make_page(n)) for n in range(n_pages)]), config
        )
        assert_same_rows(
            actual.select("doc_id", "component_id"),
            [(n, n - n % 2) for n in range(n_pages)],
        )
        comparison_counts.append(config.compared.value)
    assert (
        comparison_counts[1] < 4.5 * comparison_counts[0]
        and comparison_counts[1] < 20 * 4000
    )


def test_duplicates_sharing_only_large_buckets_are_found_by_rare_shingles(spark):
    template = [f"menu{i}" for i in range(400)]
    rows = [
        (n, " ".join([*template, *(f"{n // 2}/{i}" for i in range(8))]))
        for n in range(120)
    ]
    rows = [
        (n, " ".join([text, *(f"{n}:{i}" for i in range(32 + n // 2 % 8))]))
        for n, text in rows
    ]
    actual = find_near_duplicates(documents(spark, rows), STRICT_SIMILARITY, (16, 16))
    expected = list(reference_near_dedup(rows, STRICT_SIMILARITY))
    assert_same_rows(actual.select("doc_id", "n_shingles", "component_id"), expected)
    assert 60 < len({row[2] for row in expected}) < 120


def test_prunes_members_that_cannot_match_from_large_groups(spark):
    def make_text(node):
        return " ".join(
            f"{node}/{i}" if i % 10 == 5 and i < node % 8 * 10 else str(i)
            for i in range(152)
        )

    rows = [(node // 40, node, 150, 1, make_text(node)) for node in range(48)]
    members = spark.createDataFrame(
        rows, "group BIGINT, node BIGINT, n_shingles BIGINT, load BIGINT, text STRING"
    )
    remaining = prune_outliers(members, STRICT_SIMILARITY, large_load=10)
    assert_same_rows(
        remaining.select("node"),
        [(node,) for node in range(48) if node % 8 <= 4 or node >= 40],
    )


def test_connected_components_of_long_paths_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[rng.sample(range(300, 600), 2) for _ in range(170)],
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    actual = connected_components(
        spark.createDataFrame(directed_edges, "node INT, root INT")
    )
    roots = map(min, reference_connected_components(600, edges))
    assert_same_rows(
        actual, [(node, root) for node, root in enumerate(roots) if node != root]
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = find_near_duplicates(odd_docs, STRICT_SIMILARITY).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        reference_near_dedup(edge_case_rows(), STRICT_SIMILARITY),
    )
    assert_same_rows([row[:1] for row in actual if not row.kept], zip([2, None, 8]))
    assert find_near_duplicates(no_docs).isEmpty()
