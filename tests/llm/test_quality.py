"""Test quality metrics against a pure Python reference, and quality filtering on synthetic junk text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from rowfold.llm.corpus import read_labels
from rowfold.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
    build_language_profiles,
)
from rowfold.llm.queries import quality_verdicts
from tests.llm.support import documents, edge_case_rows, generate_text, words
from tests.support import assert_same_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(rows):
    for doc_id, text, *_ in rows:
        tokens, lines = words(text), [
            line for line in (text or "").split("\n") if words(line)
        ]
        ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
        counts = Counter(ngrams)
        n_repeated = len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
        yield doc_id, len(tokens), sum(map(len, tokens)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def test_counts_match_reference(spark):
    rng = random.Random(8)
    fragments, weights = ["a ", "é# ", "A\n", "\n \n", "a\r\n"], [9, 5, 2, 1, 1]
    rows = [
        (n, "".join(rng.choices(fragments, weights, k=rng.randrange(70))))
        for n in range(500)
    ]
    assert_same_rows(
        assess_quality(documents(spark, rows)).select(*COUNT_COLUMNS),
        reference_quality_counts(rows),
    )


def test_jensen_shannon_distance_of_known_distributions():
    distances = jensen_shannon_distance(
        np.array([[5, 5, 0], [0, 0, 9], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_language_profiles_include_every_prose_document(spark):
    rows = [
        (n, generate_text(n, 50, lang or "cc"), lang)
        for n, lang in enumerate(["aa", None] * 30 + ["bb"])
    ]
    docs = documents(spark, [*rows, (99, "| menu " * 900)])
    profiles = build_language_profiles(docs, QualityRules(common_words=6))
    assert [profile.lang for profile in profiles] == ["aa"]
    assert [
        profile.lang for profile in build_language_profiles(docs.filter("lang IS NULL"))
    ] == [None]
    counts = Counter(
        word.lower().strip(".")
        for _, text, lang in rows
        if lang == "aa"
        for word in words(text)
    )
    frequencies = dict(zip(profiles[0].words.to_pylist(), profiles[0].word_shares))
    assert frequencies == pytest.approx(
        {word: count / 1500 for word, count in counts.most_common(6)}
    )


def test_drops_divergent_texts_and_keeps_short_clean_texts(spark):
    rng = random.Random(0)
    base_words = words(generate_text("junk", 200))
    junk = [
        " ".join(base_words).upper(),
        " ".join(f"{word}$$$" for word in base_words),
        " | ".join(word for word in base_words if len(word) > 4),
        " ".join(str(rng.getrandbits(20)) for _ in base_words),
        " ".join("".join(rng.choices("qwxzjv", k=4)) for _ in base_words),
    ]
    clean = [
        (n, generate_text(n, 20 + n % 10 * 40, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 90)
    ]
    mislabelled = (999, generate_text("other", 300, "bb"), "aa")
    actual = drop_low_quality(
        documents(
            spark,
            [*clean, mislabelled, *[(-n, text) for n, text in enumerate(junk, 1)]],
        )
    )
    assert_same_rows(
        actual.select("doc_id"), [row[:1] for row in [*clean, mislabelled]]
    )


def test_junk_does_not_form_a_language_profile_regardless_of_label(spark):
    rng = random.Random(4)
    generators = {
        "numbers": lambda: " ".join(str(rng.getrandbits(20)) for _ in range(250)),
        "letters": lambda: " ".join(
            "".join(rng.choices("qwxzjv", k=5)) for _ in range(250)
        ),
    }
    junk = [
        (gen(), lang)
        for kind, gen in generators.items()
        for lang in (None, "und", "aa", kind)
        for _ in range(12)
    ]
    junk += [(" ".join(rng.choices(["q", "xx", "zj"], k=250)), "copies")] * 60
    clean = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 150)
    ]
    actual = drop_low_quality(
        documents(spark, [*clean, *[(-n, *row) for n, row in enumerate(junk, 1)]])
    )
    assert_same_rows(actual.select("doc_id"), [row[:1] for row in clean])


def test_distances_and_filter_decisions_match_reference(spark):
    def count_char_classes(texts):
        checks = (
            str.islower,
            str.isupper,
            str.isdigit,
            ".".__eq__,
            "#".__eq__,
            "!".__eq__,
            " ".__eq__,
        )
        return [
            sum(check(c) for text in texts for word in words(text) for c in f"{word} ")
            for check in checks
        ]

    def count_normalized_words(texts):
        return Counter(
            word.lower().strip(".!") for text in texts for word in words(text)
        )

    def js_distance(left, right):
        probs = [(a / sum(left), b / sum(right)) for a, b in zip(left, right)]
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in probs for p in pair if p)
            / 2
        )

    def score_text(text, lang):
        corpus = [row[1] for row in clean if row[2] == lang]
        counts = count_normalized_words(corpus)
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:30]
        bins = [
            [freqs.pop(word, 0) for word in top_words] + [freqs.total()]
            for freqs in (count_normalized_words([text]), counts)
        ]
        distances = [
            js_distance(count_char_classes([text]), count_char_classes(corpus)),
            js_distance(*bins),
        ]
        score = 0
        for distance, threshold, histogram in zip(
            distances, (0.35, 0.3), (count_char_classes([text]), bins[0])
        ):
            noise = 1.5 * (len(histogram) - 1) / (8 * math.log(2) * sum(histogram))
            score += (
                distance**2
                / (threshold**2 + noise)
                * (sum(histogram) >= len(histogram))
            )
        return sum(distances), lang, *distances, score <= 1

    clean = [
        (n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    noise_suffixes = [
        " ".join(f"X{i}#!" for i in range(count)) for count in (0, 5, 20, 60)
    ]
    texts = [
        f"{generate_text(size, size, lang)} {noise}"
        for lang in ("aa", "bb")
        for size in (22, 150)
        for noise in noise_suffixes
    ]
    profiles = build_language_profiles(documents(spark, clean))
    actual = assess_quality(
        documents(spark, list(enumerate(texts))), references=profiles
    ).collect()
    for row in actual:
        expected = min(score_text(texts[row.doc_id], lang) for lang in ("aa", "bb"))[1:]
        assert (
            row.reference_lang,
            row.char_distance,
            row.word_distance,
            row.kept,
        ) == pytest.approx(expected)
    assert {row.kept for row in actual} == {True, False}


def test_filter_decisions_agree_with_quality_labels(spark, medium_data):
    decisions_df = quality_verdicts(spark, medium_data).filter("NOT base_failed")
    labelled_df = decisions_df.join(read_labels(spark, medium_data), "doc_id")
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        assess_quality(odd_docs).select(*COUNT_COLUMNS),
        reference_quality_counts(edge_case_rows()),
    )
    no_profiles_df = assess_quality(odd_docs, references=[])
    assert no_profiles_df.filter(
        "kept = base_failed OR char_distance IS NOT NULL"
    ).isEmpty()
    assert assess_quality(no_docs).isEmpty()
