"""Test source mixing against targets computed as exact fractions, and mixed text against its source documents."""

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, pairwise
from statistics import mean, variance

import pytest
from pyspark.sql.functions import col, lit

from rowfold.llm.mixing import (
    PROVENANCE_COLUMNS,
    MixConfig,
    mix_sources,
    get_mixed_blocks,
    get_mixed_documents,
    permute_index,
)
from rowfold.plans.explain import plan_text
from rowfold.session import temporary_settings
from tests.llm.support import documents, edge_case_rows, words
from tests.support import assert_same_rows

RECIPE = MixConfig((3, 1, 2), budget=1.5, max_epochs=2, block_words=16, shard_blocks=25)


def make_traceable_rows():
    """Build rows whose words encode doc ID and position. One source dominates; two are too small for their share."""
    sources = ["hot"] * 40 + ["b", "c", None] * 12 + ["a", "tiny"]
    return [
        (n, "\n".join(f"{n}/{i}" for i in range(n * 7 % 50)), "aa", source)
        for n, source in enumerate(sources)
    ]


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = {}
    while True:
        remaining, uncapped = (
            Fraction(3, 2) * sizes.total() - sum(targets.values()),
            sizes.keys() - targets.keys(),
        )
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return sizes, targets | shares
        targets |= capped


def assert_meets_targets(usage, rows):
    sizes, targets = reference_targets(rows)
    expected = [
        (n, len(words(text)), sizes[source], float(targets[source]))
        for n, text, _, source in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 1
        assert all(
            target // max(sizes[source], 1) * row.size <= row.taken <= 2 * row.size
            for row in source_rows
        )


@pytest.fixture(scope="module")
def mixed(spark):
    docs = documents(spark, make_traceable_rows())
    return docs, mix_sources(docs, RECIPE)


def test_every_source_meets_its_target(mixed):
    assert_meets_targets(mixed[1].usage().collect(), make_traceable_rows())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text(mixed[1].usage())
    )


def test_shards_are_filled_with_complete_blocks_from_multiple_sources(mixed):
    blocks = get_mixed_blocks(*mixed).collect()
    assert sorted(
        block.shard * RECIPE.shard_blocks + block.slot for block in blocks
    ) == list(range(len(blocks)))
    for shard in range(len(blocks) // RECIPE.shard_blocks):
        assert len({block.source for block in blocks if block.shard == shard}) > 2
    underfilled = Counter(
        block.source
        for block in blocks
        if sum(len(words(part.text)) for part in block.parts) != 16
    )
    assert max(underfilled.values()) <= 2

    counts = Counter(
        word for block in blocks for part in block.parts for word in words(part.text)
    )
    mixed_rows = get_mixed_documents(*mixed).collect()
    assert (
        counts == Counter(word for row in mixed_rows for word in words(row.text))
        and max(counts.values()) == 2
    )
    words_per_doc = Counter(int(word.split("/")[0]) for word in counts.elements())
    assert_same_rows(
        mixed[1].usage().where("taken > 0").select("doc_id", "taken"),
        words_per_doc.items(),
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_each_row_is_a_contiguous_span_matching_its_provenance(mixed):
    spans = sorted(
        get_mixed_documents(*mixed)
        .select("doc_id", *PROVENANCE_COLUMNS, "text")
        .collect()
    )
    for doc_id, _, first_word, n_words, text in spans:
        assert text == "\n".join(
            f"{doc_id}/{i}" for i in range(first_word, first_word + n_words)
        )
    same_epoch_pairs = [
        (prev, curr) for prev, curr in pairwise(spans) if prev[:2] == curr[:2]
    ]
    assert same_epoch_pairs and all(
        prev.first_word + prev.n_words < curr.first_word
        for prev, curr in same_epoch_pairs
    )


def test_source_counts_per_shard_have_multinomial_mean_and_variance(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id % 2) AS source"
    )
    usage = (
        mix_sources(docs, MixConfig({"0": 3, "1": 1}, block_words=1, shard_blocks=50))
        .usage()
        .collect()
    )
    assert all(min(row.taken, 1) <= len(row.shards) <= row.taken for row in usage)
    docs_per_shard = Counter(
        shard for row in usage if row.source == "1" for shard in row.shards
    )
    counts = [docs_per_shard[shard] for shard in range(400)]
    assert mean(counts) == 50 / 4 and variance(counts) == pytest.approx(
        50 * 1 / 4 * 3 / 4, rel=0.25
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, mixed):
    def collect_spans(mix):
        return set(
            mix.spans.select("shard", "slot", "doc_id", "start", "length").collect()
        )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual = collect_spans(
            mix_sources(
                documents(spark, make_traceable_rows()[::-1]).repartition(5), RECIPE
            )
        )
    assert (
        actual
        == collect_spans(mixed[1])
        != collect_spans(
            mix_sources(mixed[0], MixConfig(**{**vars(RECIPE), "seed": 1}))
        )
    )


def test_named_weights_with_unreachable_budget_are_capped_at_max_epochs(mixed):
    usage = (
        mix_sources(
            mixed[0], MixConfig({"b": 1, None: 5, "absent": 9}, budget=10, max_epochs=3)
        )
        .usage()
        .collect()
    )
    assert all(
        row.taken == (3 * row.size if row.source in ("b", None) else 0) for row in usage
    )


def test_permute_index_is_a_bijection_for_every_count(spark):
    indexes = spark.range(1, 70).selectExpr(
        "id AS count", "explode(sequence(0, id - 1)) AS index"
    )
    permuted = indexes.select(
        "count", "index", permute_index(col("index"), col("count"), lit(7))
    ).collect()
    assert_same_rows([(count, new_index) for count, _, new_index in permuted], indexes)
    assert sum(index == new_index for _, index, new_index in permuted) < 0.05 * len(
        permuted
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mix = mix_sources(odd_docs, RECIPE)
    usage = mix.usage().collect()
    mixed_df = get_mixed_documents(odd_docs, mix)
    assert_meets_targets(usage, edge_case_rows())
    assert (
        mixed_df.drop(*PROVENANCE_COLUMNS).dtypes
        == odd_docs.drop(*PROVENANCE_COLUMNS).dtypes
    )
    assert sum(len(words(row.text)) for row in mixed_df.collect()) == sum(
        row.taken for row in usage
    )
    assert mix_sources(no_docs, RECIPE).usage().isEmpty()
