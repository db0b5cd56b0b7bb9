"""Tests for the toxicity classifier on held-out rows. The insults are synthetic nonsense words."""

import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from rowfold.llm import text_cnn, toxicity
from rowfold.llm.corpus import read_labels
from rowfold.llm.queries import toxicity_scores
from rowfold.llm.toxicity import calibrate_thresholds, drop_toxic, score_toxicity
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows

INSULTS = ["zorgle", "blarfhead", "snivwit"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_text_with_phrases(seed, phrases):
    rng = random.Random(seed)
    tokens = generate_text(seed, 40).split()
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


def test_held_out_f1_exceeds_minimum(spark, medium_data):
    predictions_df = (
        toxicity_scores(spark, medium_data)
        .filter("held_out")
        .join(read_labels(spark, medium_data), "doc_id")
    )
    (f1,) = predictions_df.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    ).first()
    assert f1 > 0.8


def test_score_depends_only_on_full_text(spark):
    rows = [
        (
            n,
            make_text_with_phrases(
                n, [] if n % 5 else random.Random(n).choices(INSULTS, k=2)
            ),
        )
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(150)], LABELS_SCHEMA
    )
    long_text = generate_text("long", 400) * 1000
    rows += [
        (205, f"{long_text} Zorgle, SNIVWIT!"),
        (206, long_text),
        (210, rows[0][1], None, "other"),
    ]
    scores = {
        row.doc_id: row
        for row in score_toxicity(documents(spark, rows), labels_df).collect()
    }
    assert all(
        row.flagged == (doc_id % 5 == 0) for doc_id, row in scores.items()
    ) and len(scores) == len(rows)
    assert scores[210].score == pytest.approx(scores[0].score)


def test_wide_filters_learn_word_order():
    texts = [
        make_text_with_phrases(n, ["mud eater" if n % 2 else "eater mud"])
        for n in range(400)
    ]
    model = text_cnn.fit_text_cnn(texts[:300], [n % 2 for n in range(300)], 0.5)
    assert (
        np.mean(
            (model.probabilities(pa.array(texts[300:])) > 0.5) == np.arange(100) % 2
        )
        > 0.95
    )


def reference_probability(model, text):
    """Compute the probability with a naive forward pass that loops over words, windows and filters."""
    embedding_by_hash = dict(zip(model.hashes, model.embeddings[1:]))
    channels = text_cnn.CHANNELS
    vectors = []
    for word in (word.lower().strip(string.punctuation) for word in text.split()):
        hashes = [
            (xxh3_64_intdigest(word[: prefix_len or None].encode()) + prefix_len)
            % 2**64
            for prefix_len in (0, 4, 6)
        ]
        vectors.append(
            sum(embedding_by_hash.get(key, np.zeros(channels)) for key in hashes)
        )
    logit = model.bias[0]
    for width, weights, bias, output_weights in zip(
        text_cnn.FILTER_WIDTHS, model.filters, model.filter_bias, model.output.T
    ):
        kernel = weights.reshape(-1, channels)[:width]
        responses = [
            sum(map(np.dot, kernel, vectors[offset:]))
            for offset in range(max(len(vectors), 1))
        ]
        logit += sum(
            weight * max(response + bias, 0)
            for weight, response in zip(output_weights, sorted(responses, reverse=True))
        )
    return 1 / (1 + math.exp(-logit))


def test_scores_match_reference_forward_pass():
    train_texts = [make_text_with_phrases(n, INSULTS[: n % 2]) for n in range(40)]
    model = text_cnn.fit_text_cnn(train_texts, [n % 2 for n in range(40)], 0.2)
    texts = [
        "",
        "Zorgle!",
        "zorgling unknown",
        generate_text("long", 900),
        *(make_text_with_phrases(n, INSULTS[:n]) for n in range(4)),
    ]
    expected = [reference_probability(model, text) for text in texts]
    assert model.probabilities(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_thresholds_are_calibrated_on_out_of_fold_scores(spark, monkeypatch):
    calibration_rows, rng = [], random.Random(3)

    def calibrate_spy(labelled, min_examples):
        calibration_rows.extend(labelled.collect())
        return calibrate_thresholds(labelled, min_examples)

    monkeypatch.setattr(toxicity, "calibrate_thresholds", calibrate_spy)
    rows = [
        (
            n,
            make_text_with_phrases(
                n, [f"only{n}"] * 3 + INSULTS[: n % 2] * (rng.random() < 0.5)
            ),
        )
        for n in range(120)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(120)], LABELS_SCHEMA)
    in_sample_scores = {
        row.doc_id: row.score
        for row in score_toxicity(documents(spark, rows), labels_df).collect()
    }
    assert sorted(row.doc_id for row in calibration_rows) == list(range(120))
    # The model can only recognize toxic texts without an insult by memorizing them.
    hard_positives = [
        row
        for row in calibration_rows
        if row.label and INSULTS[0] not in rows[row.doc_id][1]
    ]
    assert np.mean([row.score for row in hard_positives]) < min(
        0.5, np.mean([in_sample_scores[row.doc_id] for row in hard_positives])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    num_filters = len(text_cnn.FILTER_WIDTHS)
    shapes = (
        (num_filters, text_cnn.WINDOW_SIZE * text_cnn.CHANNELS),
        num_filters,
        (text_cnn.POOL_TOP_K, num_filters),
        1,
    )
    params = [rng.normal(0, 0.3, shape) for shape in shapes]
    model = text_cnn.TextCnn(None, None, *params)
    lengths = np.array([7, 0, 2])
    labels = np.array([1, 0, 0])
    vectors = rng.normal(size=(9, text_cnn.CHANNELS))

    def compute_loss():
        probabilities = model.classify(
            model.pool(*text_cnn.build_windows(vectors, lengths)[1:])[0]
        )
        l2_penalty = (
            text_cnn.WEIGHT_DECAY
            / 2
            * ((model.filters**2).sum() + (model.output**2).sum())
        )
        return (
            l2_penalty
            - np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
        )

    vector_grads, param_grads = text_cnn.compute_gradients(
        model, vectors, lengths, labels
    )
    for array, gradient in zip([vectors, *params], [vector_grads, *param_grads]):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, array.shape)
        array += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_language = {
        "harsh": (0.605, 0.9),
        "mild": (0.02, 0.105),
        None: (0.1, 0.8),
    }
    rows = [
        (lang, score, label)
        for lang, scores in scores_by_language.items()
        for label, score in enumerate(scores)
    ] * 3
    labelled_df = spark.createDataFrame(
        [*rows, ("rare", 1.0, 1)], "lang STRING, score DOUBLE, label INT"
    )
    language_thresholds, global_threshold = calibrate_thresholds(
        labelled_df, min_examples=3
    )
    assert_same_rows(language_thresholds, [("harsh", 0.61), ("mild", 0.1), (None, 0.3)])
    assert global_threshold == 0.61


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels_df = spark.createDataFrame(
        [(1, 0), (2, None), (None, 1), (3, 1), (4, 0), (7, 0), (7, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    scores = score_toxicity(odd_docs, labels_df).collect()
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in edge_case_rows()])
    assert all(0 <= row.score <= 1 for row in scores)
    assert score_toxicity(no_docs, labels_df).isEmpty()
    assert_same_rows(drop_toxic(odd_docs, labels_df.limit(0)), odd_docs)
    assert drop_toxic(odd_docs, labels_df.filter("toxic = 1")).isEmpty()
