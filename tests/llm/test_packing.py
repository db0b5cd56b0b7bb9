"""Test sequence packing against a brute-force search, and check that token IDs round-trip."""

from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rowfold.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    minimum_slack_bins,
    pack_pieces,
)
from rowfold.llm.tokenizer import tokenizer_path
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows


def unpack_ids(ids):
    return tuple(memoryview(ids).cast("I"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_has_minimum_slack_given_its_first_piece(lengths):
    remaining = sorted(lengths)
    for first, *rest in minimum_slack_bins(Counter(lengths), 20):
        assert first == remaining[-1] or remaining[-1] <= 10
        remaining.remove(first)
        subset_sums = (
            sum(subset)
            for count in range(len(remaining) + 1)
            for subset in combinations(remaining, count)
        )
        assert sum(rest) == max(total for total in subset_sums if first + total <= 20)
        for length in rest:
            remaining.remove(length)
    assert not remaining


def test_finds_optimal_packing_that_best_fit_decreasing_misses():
    assert sorted(map(sorted, minimum_slack_bins(Counter([5, 4, 4, 3, 2, 2]), 10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_packing_overhead_is_at_most_about_one_sequence_per_pool(spark):
    pieces = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 300, 1 + pmod(hash(id), 900)) AS length"
    )
    packed = pack_pieces(pieces, pool_pieces=5000)
    sequence_lengths = [
        row[1] for row in packed.groupBy("sequence_id").sum("length").collect()
    ]
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) <= 1.002 * sum(sequence_lengths) / 2048 + 6
    )
    assert_same_rows(packed.select("id", "length"), pieces)


def test_splits_only_texts_exceeding_capacity(spark):
    pieces = tokenize_into_pieces(
        documents(spark, [(n, "a " * n) for n in (3, 4, 7)]),
        tokenizer_path(),
        capacity=4,
    )
    assert_same_rows(
        pieces.drop("ids"),
        [(3, 0, 0, 4), (4, 0, 0, 4), (4, 1, 4, 1), (7, 0, 0, 4), (7, 1, 4, 4)],
    )
    with pytest.raises(PythonException, match="does not fit"):
        pack_pieces(pieces, capacity=3).collect()


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs, no_docs, encode):
    expected = []
    for doc_id, ids in (
        (doc_id, (*encode(text), 0)) for doc_id, text, *_ in edge_case_rows()
    ):
        expected += [
            (doc_id, start // 2048, start, ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        ]
    packed = pack_pieces(
        tokenize_into_pieces(odd_docs, tokenizer_path()).selectExpr(
            "*", "'extra' AS offset", "0 AS pool"
        )
    )
    assert_same_rows(
        [(*row[:3], unpack_ids(row.ids)) for row in packed.collect()], expected
    )
    recovered = []
    for sequence in assemble_sequences(packed).collect():
        ids = unpack_ids(sequence.ids)
        assert len(ids) <= 2048
        recovered += zip(
            sequence.doc_ids,
            [ids[start:end] for start, end in pairwise([*sequence.offsets, len(ids)])],
        )
    assert_same_rows(recovered, [(row[0], row[3]) for row in expected])
    assert pack_pieces(tokenize_into_pieces(no_docs, tokenizer_path())).isEmpty()
