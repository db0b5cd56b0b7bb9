"""Tests for tree-merge exact deduplication against a pure-Python reference."""

import hashlib
import random
from unittest.mock import patch

import numpy as np
import pytest

from rowfold.llm import exact_dedup
from rowfold.llm.exact_dedup import (
    ENTRY,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from rowfold.operators.constraints import ConstraintViolation
from tests.llm.support import documents, edge_case_rows, words
from tests.support import assert_same_rows


def reference_exact_dedup(rows):
    ids_by_text = {}
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        ids_by_text.setdefault("".join(words(text)), []).append(doc_id)
    for text, doc_ids in ids_by_text.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), not rank, digest)
            for rank, doc_id in enumerate(doc_ids)
        )


@pytest.mark.parametrize("fan_in, rounds", [(2, 4), (8, 2)])
def test_keeps_longest_text_then_smallest_id_for_any_fan_in(spark, fan_in, rounds):
    rng = random.Random(2)
    rows = [
        (n - 300, f"t{' ' * rng.randrange(3)}{rng.randrange(200) if n % 3 else 'hot'}")
        for n in range(600)
    ]
    with patch.object(
        exact_dedup, "map_batches", wraps=exact_dedup.map_batches
    ) as map_batches_spy:
        result_df = find_exact_duplicates(
            documents(spark, rows).repartition(11), fan_in=fan_in, run_rows=40
        )
    assert map_batches_spy.call_count == rounds + 1
    assert_same_rows(result_df.drop("text_hash"), reference_exact_dedup(rows))


def test_equal_digests_with_different_secondary_hashes_are_not_merged():
    entries = np.zeros(3, ENTRY)
    entries["key"] = [
        b"d" * 32 + secondary_hash_byte * 16
        for secondary_hash_byte in (b"x", b"y", b"x")
    ]
    entries["row"], entries["copies"] = [7, 8, 3], [1, 1, 5]
    merged = merge_runs([entries[:2].tobytes(), entries[2:].tobytes()])
    assert merged[["row", "copies"]].tolist() == [(3, 6), (8, 1)]


def test_collision_on_all_digests_raises_constraint_violation(spark, monkeypatch):
    def constant_digest(texts, deleted):
        return {"key": [bytes(48)] * len(texts), "length": [1] * len(texts)}

    monkeypatch.setattr(exact_dedup, "_digest", constant_digest)
    with pytest.raises(ConstraintViolation, match="same digests"):
        find_exact_duplicates(documents(spark, [(1, "a"), (2, "b")]))


def test_supports_whitespace_sensitive_matching(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a b"), (2, "ab"), (3, "a b")]), ignore_white_space=False
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = list(reference_exact_dedup(edge_case_rows()))
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert_same_rows(find_exact_duplicates(odd_docs).drop("text_hash"), expected)
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )
    assert (
        deduplicated_df.dtypes == odd_docs.dtypes
        and find_exact_duplicates(no_docs).isEmpty()
    )
