"""Language identification using averaged hashed subword embeddings and a linear softmax (based on Joulin et al.).

The model is trained by stochastic gradient descent on short spans from a bounded sample, so that it also handles
short texts. Its probabilities are temperature-scaled on held-out texts, and the rejection threshold is calibrated
on all labelled texts that were not used for training.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    floor,
    lit,
    when,
)

from rowfold.llm.corpus import doc_id, drop_documents, text_hash
from rowfold.llm.sampling import Sample, SampleLimit, collect_sample
from rowfold.llm.tasks import Columns, compute_text_metrics
from rowfold.llm.terms import (
    GOLDEN_RATIO_64,
    to_code_points,
    reduce_segments,
    mix64,
    split_words,
    unicode_categories,
)
from rowfold.plans.workspace import materialize

UNDETERMINED = "und"
LONGEST_SUBWORD = 4
BUCKET_BITS = 18
DIMENSIONS = (4, 32)
STRETCH_CHARACTERS = (8, 160)
STEPS_PER_TEXT, STEP_RANGE = 100, (4000, 40_000)
EMBEDDING_RATE, OUTPUT_RATE = 8.0, 0.02
HELD_BACK_EVERY = 8
SCORE_BINS = 100
# Tolerate this many excess errors before setting a threshold, since they may be label noise.
FORGIVEN_ERRORS = 2
PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, familiarity DOUBLE, has_letter BOOLEAN"
)


class InsufficientLabelsWarning(UserWarning):
    """The labels are too few or too inconsistent to classify the texts. A warnings filter can make this an error."""


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose logits are a text's mean embedding times ``output``, plus ``bias``.

    Buckets not seen in training have zero embeddings.

    Attributes:
        fitted: hashes of the training texts.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    fitted: Sequence[int] = ()

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language, its probability, and the fraction of subwords seen in training."""
        means, familiarity, has_letter = self.embed(texts)
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        if self.languages:
            probs = _softmax(np.einsum("td,dl->tl", means, self.output) + self.bias)
            predictions = np.where(
                has_letter,
                np.array(self.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            scores = probs.max(axis=1) * has_letter
        return {
            "lang_pred": predictions,
            "score": scores,
            "familiarity": familiarity,
            "has_letter": has_letter,
        }

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean subword embedding, its fraction of known subwords, and whether it has a letter."""
        words = split_words(texts)
        buckets, offsets, letters = _hash_subwords(words.vocabulary)
        vectors = np.zeros((buckets.shape[1], self.embeddings.shape[1]), np.float32)
        known_counts = np.zeros(buckets.shape[1], np.int8)
        for ngram_buckets in buckets:
            ngram_vectors = self.embeddings.take(ngram_buckets, axis=0)
            vectors += ngram_vectors
            known_counts += ngram_vectors[:, 0] != 0
        sums, known_counts, subword_counts, letters = (
            words.sums(reduce_segments(np.add, values, offsets).astype(float))
            for values in (
                vectors,
                known_counts,
                np.count_nonzero(buckets, axis=0),
                letters,
            )
        )
        subword_counts = np.maximum(subword_counts, 1)
        return (
            sums / subword_counts[:, None],
            known_counts / subword_counts,
            letters > 0,
        )


def identify_languages(
    docs: DataFrame,
    learn_from: Column | None = None,
    examples: DataFrame | None = None,
    limit: SampleLimit = SampleLimit(),
    min_precision: float = 0.5,
    min_familiarity: float = 0.5,
    max_rejected: float = 0.2,
) -> DataFrame:
    """Return doc_id, lang_pred, score, familiarity, rejected and text_hash for each row, predicting from text alone.

    The model is trained on rows that have a ``lang`` and satisfy ``learn_from``; by default, on all labelled rows.
    Texts without letters, including null and empty ones, get "und" with score 0 and are rejected. If there is no training
    data, the other texts also get "und" but are not rejected, and ``InsufficientLabelsWarning`` is issued.
    Long texts are scored in full, identical texts get identical results, and ties are broken by language name. A language
    is learned however often its texts are duplicated. Other columns are ignored, and empty input returns an empty result.

    Args:
        examples: a DataFrame of ``text`` and ``lang`` to train on instead of ``docs``, which then needs no ``lang``.
        limit: size limit for the training sample.
        min_precision: reject scores at which the precision on unseen labelled texts falls below this value.
        min_familiarity: reject texts with a lower fraction of known subwords, such as those in an unknown script.
        max_rejected: if training on the corpus's own labels would reject a larger fraction of its distinct texts, the
            labels are considered too few or inconsistent. The same warning is then issued, and only texts without
            letters are rejected.
    """
    spark = docs.sparkSession
    training_df = docs if examples is None else examples
    label = when(
        lit(True) if learn_from is None else learn_from, col("lang").cast("string")
    ).alias("label")
    model = fit_language_model(collect_sample(training_df.select(label, "text"), limit))
    model_bc = spark.sparkContext.broadcast(model)

    def score_texts(df: DataFrame, *passthrough_cols: Column) -> DataFrame:
        texts = df.select(*passthrough_cols, text_hash(), "text")
        return materialize(
            compute_text_metrics(
                texts, lambda batch: model_bc.value.predict(batch), PREDICTION_SCHEMA
            ),
            "languages",
        )

    if examples is None:
        scored_df = labelled_df = score_texts(docs, doc_id(), label)
    else:
        scored_df = score_texts(docs, doc_id())
        labelled_df = score_texts(examples, label)
    is_low_confidence = lit(True)
    texts = scored_df.filter("has_letter")
    if model.languages:
        train_hashes_df = spark.createDataFrame(pa.table({"text_hash": model.fitted}))
        threshold = rejection_threshold(
            labelled_df.join(broadcast(train_hashes_df), "text_hash", "left_anti"),
            min_precision,
        )
        is_low_confidence = (col("score") < threshold) | (
            col("familiarity") < min_familiarity
        )
        labels_insufficient = examples is None and _exceeds_fraction(
            texts, is_low_confidence, max_rejected
        )
    else:
        labels_insufficient = not texts.isEmpty()
    if labels_insufficient:
        warnings.warn(
            "The labels do not teach the languages of these texts; pass examples",
            InsufficientLabelsWarning,
            2,
        )
    rejected = (
        ~col("has_letter") | (is_low_confidence & lit(not labels_insufficient))
    ).alias("rejected")
    return scored_df.select(
        "doc_id", "lang_pred", "score", "familiarity", rejected, "text_hash"
    )


def drop_unidentified(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with all their columns."""
    return drop_documents(docs, identify_languages(docs, **options).filter("rejected"))


def rejection_threshold(scored_df: DataFrame, min_precision: float) -> float:
    """Return the score at which an isotonic fit of precision, over all texts with a ``label``, reaches ``min_precision``.

    Texts are deduplicated first so that one heavily duplicated, mislabelled text cannot dominate the result.
    """
    surplus = F.sum(
        (col("lang_pred") == col("label")).cast("int")
    ) - min_precision * F.count("*")
    labelled_df = (
        scored_df.filter("label IS NOT NULL AND score > 0")
        .drop("doc_id", "familiarity")
        .distinct()
    )
    threshold = 0.0
    cumulative_surplus = 0.0
    min_surplus = -FORGIVEN_ERRORS
    for bin_index, bin_surplus in sorted(
        labelled_df.groupBy(floor(col("score") * SCORE_BINS)).agg(surplus).collect()
    ):
        cumulative_surplus += bin_surplus
        if cumulative_surplus < min_surplus:
            threshold = (bin_index + 1) / SCORE_BINS
            min_surplus = cumulative_surplus
    return threshold


def fit_language_model(sample: Sample, seed: int = 0) -> LanguageModel:
    """Train on spans sampled uniformly across languages, using the bias to restore the class priors."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(sample.labels))

    def group_by_language(values: Sequence) -> list[list]:
        return [
            [value for value, label in zip(values, sample.labels) if label == lang]
            for lang in languages
        ]

    def drop_holdout(values: Sequence) -> list:
        return [value for i, value in enumerate(values, 1) if i % HELD_BACK_EVERY]

    texts = group_by_language(sample.texts)
    train_hashes = [
        h for group in group_by_language(sample.hashes) for h in drop_holdout(group)
    ]
    dim = int(np.clip(len(languages), *DIMENSIONS))
    embeddings = np.zeros(((1 << BUCKET_BITS) + 1, dim), np.float32)
    weights = np.linalg.qr(rng.normal(size=(max(dim, len(languages)),) * 2))[0][
        :dim, : len(languages)
    ].copy()
    model = LanguageModel(
        languages,
        embeddings,
        weights,
        np.log([sample.population[lang] for lang in languages]),
        train_hashes,
    )
    if not languages:
        return model

    steps = int(np.clip(STEPS_PER_TEXT * len(sample.texts), *STEP_RANGE))
    spans, targets = _sample_spans(list(map(drop_holdout, texts)), steps, rng)
    buckets, offsets, _ = _hash_subwords(spans)
    for step, target in enumerate(targets):
        bucket_ids = buckets[:, offsets[step] : offsets[step + 1]]
        bucket_ids, counts = np.unique(bucket_ids[bucket_ids > 0], return_counts=True)
        frequencies = counts / max(counts.sum(), 1)
        mean = frequencies @ embeddings[bucket_ids]
        error = _softmax(mean @ weights)
        error[target] -= 1
        error *= 1 - step / steps
        embeddings[bucket_ids] -= EMBEDDING_RATE * np.outer(
            frequencies, weights @ error
        )
        weights -= OUTPUT_RATE * np.outer(mean, error)

    holdout_texts = [
        group[HELD_BACK_EVERY - 1 :: HELD_BACK_EVERY] or group for group in texts
    ]
    spans, targets = _sample_spans(holdout_texts, steps // HELD_BACK_EVERY, rng)
    weights *= _fit_logit_scale(model.embed(spans)[0] @ weights, targets)
    return model


def _exceeds_fraction(texts: DataFrame, condition: Column, max_fraction: float) -> bool:
    hash_cols = when(condition, col("text_hash")), col("text_hash")
    matching_count, distinct_count = texts.agg(
        *map(approx_count_distinct, hash_cols)
    ).first()
    return matching_count > max_fraction * distinct_count + FORGIVEN_ERRORS


def _sample_spans(
    texts: Sequence[Sequence[str]], count: int, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    targets = rng.integers(len(texts), size=count)
    spans = []
    lengths = np.exp(rng.uniform(*np.log(STRETCH_CHARACTERS), count)).astype(int)
    for target, length, (text_draw, start_draw) in zip(
        targets, lengths, rng.random((count, 2))
    ):
        text = texts[target][int(text_draw * len(texts[target]))]
        start = int(start_draw * max(len(text) - length + 1, 0))
        spans.append(text[start : start + length])
    return pa.array(spans, pa.string()), targets


def _hash_subwords(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hash buckets by subword length and position (0 means no subword), string offsets, and a letter mask.

    A subword is a run of lower-case letters and marks. Any other character is a boundary, which may begin or end one.
    """
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(strings).cast(pa.string()), "", " "
        )
    )
    is_letter, in_word = (table.take(code_points) for table in _build_letter_tables())
    code_points = np.r_[
        code_points * in_word, np.zeros(LONGEST_SUBWORD, code_points.dtype)
    ].astype(np.uint64)
    count = len(in_word)
    buckets = np.empty((LONGEST_SUBWORD, count), np.int32)
    hashes = np.full(count, GOLDEN_RATIO_64)
    is_valid = in_word
    for i in range(LONGEST_SUBWORD):
        hashes = mix64(hashes + code_points[i : i + count])
        if i == 1:
            is_valid = is_valid | (code_points[1 : 1 + count] > 0)
        elif i > 1:
            is_valid = is_valid & (code_points[i - 1 : i - 1 + count] > 0)
        buckets[i] = (
            (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) + 1
        ) * is_valid
    return buckets, offsets, is_letter


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    categories = unicode_categories().astype("S1")
    return categories == b"L", (categories == b"L") | (categories == b"M")


def _fit_logit_scale(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the logit scale (inverse temperature) that minimizes cross-entropy loss."""

    def loss(scale: float) -> float:
        return np.mean(
            np.logaddexp.reduce(scale * logits, axis=1)
            - scale * logits[np.arange(len(targets)), targets]
        )

    return min(np.geomspace(0.25, 4, 33), key=loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
