"""Tests for language identification: held-out accuracy, rejection and training sample limits."""

import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit

from rowfold.llm import language_id
from rowfold.llm.corpus import read_documents
from rowfold.llm.language_id import (
    InsufficientLabelsWarning,
    drop_unidentified,
    identify_languages,
    rejection_threshold,
)
from rowfold.llm.queries import document_languages
from rowfold.llm.sampling import Sample, SampleLimit, collect_sample
from rowfold.llm.terms import GOLDEN_RATIO_64
from tests.llm.support import SYLLABLES, documents, edge_case_rows, generate_text, words
from tests.support import assert_same_rows


def reference_ngram_buckets(text):
    """Yield the hash bucket of each 1- to 4-gram of letters or marks, allowing a word boundary at either end."""
    for word in words(text):
        padded = "".join(
            c if unicodedata.category(c)[0] in "LM" else "\0"
            for c in f" {word.lower()} "
        )
        ngrams = (
            padded[i : i + size]
            for size in (1, 2, 3, 4)
            for i in range(len(padded) - size + 1)
        )
        for ngram in (
            ngram for ngram in ngrams if ngram.strip("\0") and "\0" not in ngram[1:-1]
        ):
            state = int(GOLDEN_RATIO_64)
            for character in ngram:
                state = (state + ord(character)) % 2**64
                state = (state ^ state >> 32) * int(GOLDEN_RATIO_64) % 2**64
                state ^= state >> 29
            yield (state >> 64 - language_id.BUCKET_BITS) + 1


def test_predictions_match_softmax_over_mean_subword_embeddings():
    labels = [*SYLLABLES] * 9
    sample = Sample(
        [generate_text(n, 40, lang) for n, lang in enumerate(labels)],
        labels,
        range(27),
        dict.fromkeys(labels, 9),
    )
    model = language_id.fit_language_model(sample)
    texts = [
        "Ka",
        "eau-ber 7ka",
        "e\u0301 漢字, tu\u00a0ei",
        "ö\tö\nç",
        generate_text("new", 30, "bb"),
    ]
    predictions = model.predict(pa.array(texts))
    for i, text in enumerate(texts):
        vectors = model.embeddings[list(reference_ngram_buckets(text))].astype(float)
        exp_logits = np.exp(vectors.mean(axis=0) @ model.output + model.bias)
        assert predictions["lang_pred"][i] == model.languages[exp_logits.argmax()]
        assert predictions["score"][i] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-5
        )
        assert predictions["familiarity"][i] == pytest.approx(
            vectors.any(axis=1).mean()
        )


def test_classifies_held_out_documents_accurately(spark, medium_data):
    held_out_df = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(read_documents(spark, medium_data), "doc_id")
    )
    accuracy, mean_score, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(score)", "avg(int(rejected))"
    ).first()
    assert (
        accuracy > 0.99 and abs(mean_score - accuracy) < 0.02 and rejection_rate < 0.01
    )


def test_predicts_from_full_text_and_rejects_unknown_scripts(spark):
    train_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    expected = {
        generate_text("short", 3, "cc"): ("cc", False),
        f"{generate_text('opening', 2000, 'aa')} {generate_text('rest', 20_000, 'bb')}": (
            "bb",
            False,
        ),
        "1984 -- 42%": ("und", True),
    }
    rows = [
        *train_rows,
        *[
            (-n, text, "misleading")
            for n, text in enumerate([*expected, "Совсем другая азбука"], 1)
        ],
    ]
    predictions_df = identify_languages(
        documents(spark, rows), col("doc_id") >= 0
    ).filter("doc_id < 0")
    *actual, cyrillic = (
        predictions_df.orderBy(desc("doc_id")).select("lang_pred", "rejected").collect()
    )
    assert (
        list(map(tuple, actual)) == list(expected.values())
        and cyrillic.lang_pred in SYLLABLES
        and cyrillic.rejected
    )


def test_rejection_threshold_meets_target_precision(spark):
    correct_by_score = {0.355: 2, 0.455: 6, 0.555: 3, 0.655: 8, 0.955: 10}
    rows = [
        (n, "aa", "aa" if n < num_correct else "bb", score)
        for score, num_correct in correct_by_score.items()
        for n in range(10)
    ]
    rows += [(10, "aa", None, 0.9), *[(11, "aa", "bb", 0.99)] * 40]
    scored_df = spark.createDataFrame(
        rows, "text_hash BIGINT, lang_pred STRING, label STRING, score DOUBLE"
    )
    assert [
        rejection_threshold(scored_df, precision) for precision in (0.1, 0.5, 0.9)
    ] == [0, 0.56, 0.66]


def test_sample_is_bounded_deterministic_and_includes_rare_labels(spark):
    label_expr = "if(id < 3, 'rare', 'hot') AS label"
    text_expr = "if(id % 3 > 0, 'text ' || id, 'copy') AS text"
    df = spark.range(9000).selectExpr(label_expr, text_expr)
    sample = collect_sample(df, SampleLimit(rows=100))
    assert sample.labels.count("rare") == 3 and sample.labels.count("hot") == 50
    assert sample == collect_sample(df.repartition(7), SampleLimit(rows=100))
    assert sample.population == {"rare": 3, "hot": 8997}
    assert (
        90 < sum(map(len, collect_sample(df, SampleLimit(text_bytes=200)).texts)) <= 200
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    predictions = identify_languages(odd_docs).collect()
    assert_same_rows(
        [row[:1] for row in predictions], [row[:1] for row in edge_case_rows()]
    )
    undetermined = [
        (row.doc_id, row.score, row.rejected)
        for row in predictions
        if row.lang_pred == "und"
    ]
    assert_same_rows(undetermined, [(doc_id, 0, True) for doc_id in (None, 3, 4, 5, 6)])
    identified_df = drop_unidentified(odd_docs)
    assert_same_rows(
        identified_df.select("doc_id"),
        [row[:1] for row in predictions if not row.rejected],
    )
    assert (
        identified_df.dtypes == odd_docs.dtypes
        and identify_languages(no_docs).isEmpty()
    )


def test_without_labels_predicts_undetermined_and_keeps_prose(odd_docs):
    with pytest.warns(InsufficientLabelsWarning):
        predictions_df = identify_languages(odd_docs, lit(False))
    assert_same_rows(
        predictions_df.select("lang_pred", "score").distinct(), [("und", 0)]
    )
    assert_same_rows(
        predictions_df.filter("rejected").select("doc_id"), zip([None, 3, 4, 5, 6])
    )


@pytest.mark.parametrize(
    "labels", [["aa", *[None] * 399], ["aa", "AA", "aa-XX", "aaa", "a"] * 80]
)
def test_sparse_or_inconsistent_labels_do_not_drop_documents(spark, labels):
    languages = ["aa", "bb"] if None in labels else ["aa"]
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 30, languages[n % len(languages)]), label)
            for n, label in enumerate(labels)
        ],
    )
    with pytest.warns(InsufficientLabelsWarning):
        assert drop_unidentified(docs_df).count() == 400
    assert drop_unidentified(docs_df, max_rejected=1).count() < 300


def test_learns_and_keeps_language_with_few_heavily_duplicated_texts(spark):
    unique_df = documents(
        spark,
        [
            (-n, generate_text(n, 40, lang), lang)
            for n, lang in enumerate(["aa", "bb"] * 20, 1)
        ],
    )
    text = lit([generate_text(n, 40, "cc") for n in range(5)])[
        (col("id") % 5).cast("int")
    ]
    duplicates_df = spark.range(60_000).select("id", text, lit("cc"))
    predictions_df = identify_languages(
        unique_df.select("doc_id", "text", "lang").union(duplicates_df)
    )
    counts_df = predictions_df.groupBy("lang_pred", "rejected").count()
    assert_same_rows(
        counts_df, [("aa", False, 20), ("bb", False, 20), ("cc", False, 60_000)]
    )


def test_sample_covers_labels_with_mostly_blank_or_oversized_texts(spark):
    rows = [
        *(("blank", " " * n) for n in range(300)),
        ("blank", "word"),
        ("long", "é" * 500),
        ("none", None),
    ]
    sample = collect_sample(
        spark.createDataFrame(rows, "label STRING, text STRING"), SampleLimit(6, 120)
    )
    assert (sample.labels, sample.texts) == (["blank", "long"], ["word", "é" * 10])


def test_rejection_threshold_is_calibrated_on_held_out_texts(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        language_id,
        "rejection_threshold",
        lambda df, _: row_counts.append(df.count()) or 0,
    )
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 30, lang), lang)
            for n, lang in enumerate(["aa", "bb"] * 20)
        ],
    )
    identify_languages(docs_df, limit=SampleLimit(rows=32))
    assert row_counts == [40 - 32 + 32 // language_id.HELD_BACK_EVERY]


def test_rejection_threshold_is_zero_for_single_mislabeled_row(spark):
    scored_df = spark.sql(
        "SELECT 1 AS text_hash, 'aa' AS lang_pred, 'bb' AS label, 0.99D AS score"
    )
    assert rejection_threshold(scored_df, 0.5) == 0
