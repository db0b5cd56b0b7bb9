"""Tests for context-tree weighting against an exact-arithmetic reference, and for the unigram baseline."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rowfold.llm.context_tree import score_documents, score_ngrams
from rowfold.llm.term_tables import COMMON_BYTES_SETTING
from rowfold.session import temporary_settings
from tests.llm.support import documents, lower_words, edge_case_rows, generate_text
from tests.support import assert_same_rows


def get_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, context bytes newest first, bit) for each bit of the normalized text."""
    encoded = (
        b"\n" * depth
        + "".join(f"{word} " for word in lower_words(text)).encode()
        + b"\n"
    )
    for offset in range(depth, len(encoded)):
        bits = f"{encoded[offset]:08b}"
        yield from (
            (bits[:i], encoded[offset - depth : offset][::-1], bits[i])
            for i in range(8)
        )


def weighted(events):
    """Compute a node's weighted probability from its observed (remaining context, bit) pairs."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    children = [
        [(ctx[1:], bit) for ctx, bit in events if ctx[0] == byte]
        for byte in {ctx[0] for ctx, _ in events}
    ]
    return (kt_estimate + math.prod(map(weighted, children))) / 2


def reference_baseline_scores(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in ([*lower_words(text), None] for text in texts):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), round(score, 5)


def select_baseline_columns(scores_df):
    return scores_df.select(
        "n_tokens", "n_known", "train_tokens", F.round("base_score", 5)
    )


@pytest.mark.parametrize("depth, common_bytes", [(2, "0"), (3, "100000"), (4, "2000")])
def test_scores_match_reference_for_any_broadcast_size(spark, depth, common_bytes):
    train_texts = ["abab abab abab abab abab", "ab\tAB  abc", "ñu", "", "xabab abab"]
    texts = [*train_texts, "abab ñ q", None, "a"]
    trees = {}
    for prefix, context, bit in (
        bit_context
        for text in train_texts
        for bit_context in get_bit_contexts(text, depth)
    ):
        trees.setdefault(prefix, []).append((context, bit))
    expected = [
        sum(
            math.log10(
                weighted([*trees.get(prefix, []), event])
                / weighted(trees.get(prefix, []))
            )
            for prefix, *event in get_bit_contexts(text, depth)
        )
        for text in texts
    ]
    with temporary_settings(spark, {COMMON_BYTES_SETTING: common_bytes}):
        scores_df = score_documents(
            documents(spark, list(enumerate(texts))),
            col("doc_id") < len(train_texts),
            depth,
        )
    assert [
        row.score for row in scores_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-9)
    assert_same_rows(
        select_baseline_columns(scores_df),
        reference_baseline_scores(texts, train_texts),
    )


def test_next_byte_probabilities_sum_to_one(spark):
    counts = {b"the ": 900, b"they": 50, b"she ": 70, b"tee!": 3}
    ngrams = {
        context + bytes([byte]): 0
        for context in (b"the", b"?he", b"new")
        for byte in range(256)
    } | counts
    rows = [(int.from_bytes(ngram, "little"), count) for ngram, count in ngrams.items()]
    scores_df = score_ngrams(
        spark.createDataFrame(rows, "gram BIGINT, count BIGINT"), 3
    )
    totals = (
        scores_df.groupBy(col("gram") % 2**24)
        .agg(F.count("*"), F.sum(F.pow(10.0, "score")))
        .collect()
    )
    assert [total for _, count, total in totals if count == 256] == pytest.approx(
        [1, 1, 1]
    )


def test_held_out_text_in_training_language_has_lower_bits_per_byte(spark):
    rows = [
        (-2, generate_text("foreign", 200, "bb")),
        *[(n, generate_text(n, 200)) for n in range(-1, 40)],
    ]
    scores_df = score_documents(documents(spark, rows), col("doc_id") >= 0).orderBy(
        "doc_id"
    )
    other_language, same_language = scores_df.take(2)
    assert same_language.bits_per_byte < 2 < 5 < other_language.bits_per_byte


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scores_df = score_documents(odd_docs, col("doc_id") != 2)
    texts = [row[1] for row in edge_case_rows()]
    train_texts = [
        text for doc_id, text, *_ in edge_case_rows() if doc_id not in (2, None)
    ]
    assert_same_rows(
        select_baseline_columns(scores_df),
        reference_baseline_scores(texts, train_texts),
    )
    assert scores_df.filter("score < 0 AND score > -1e9").count() == len(texts)
    assert score_documents(no_docs).isEmpty()


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert_same_rows(
        scores_df.select("train_tokens", "n_known", "bits_per_byte"), [(0, 0, 8.0)] * 2
    )
