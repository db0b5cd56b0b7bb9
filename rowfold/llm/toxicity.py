"""Toxicity scores from a convolutional classifier, with a threshold calibrated for each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from rowfold.llm.corpus import doc_id, drop_documents, text_hash
from rowfold.llm.sampling import Sample, SampleLimit, collect_sample, stratified_sample
from rowfold.llm.tasks import Columns, map_batches, compute_text_metrics
from rowfold.llm.text_cnn import fit_text_cnn
from rowfold.operators.joins import attach, where_exists
from rowfold.plans.concurrency import run_concurrently
from rowfold.plans.sizing import broadcast_if_small
from rowfold.plans.workspace import materialize

SCORE_BINS = 100
DEFAULT_THRESHOLD = 0.3
FOLDS = 3


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    min_examples: int = 20,
) -> DataFrame:
    """Return doc_id, score (0 to 1, based only on the text), the ``lang`` threshold, flagged and text_hash per row.

    Null and empty texts are scored as out-of-vocabulary text, and long texts are not truncated. Identical texts get
    identical scores. A null ``lang`` is treated as a separate language. If the sample has only one class, every score
    equals that label; if it is empty, every score is 0. Other columns are ignored, and empty input returns an empty
    result.

    Args:
        labels: training labels, with columns ``doc_id`` and ``toxic`` (0 or 1). Nulls and unknown ids are ignored, and
            an id with conflicting labels is treated as toxic.
        limit: size limit for the training sample. Thresholds are calibrated on all labelled rows, each scored by a
            classifier that was not trained on its text.
        min_examples: a language with fewer rows in either class falls back to the global threshold.
    """
    spark = docs.sparkSession
    targets = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    targets = where_exists(
        targets.groupBy("doc_id").agg(F.max("label").alias("label")),
        docs.select(doc_id()),
        ["doc_id"],
    )
    doc_labels = materialize(targets, "labels")
    sampled_labels, population = stratified_sample(
        doc_labels, col("doc_id"), limit.rows
    )
    sampled_docs = docs.select(doc_id(), "text").join(
        broadcast(materialize(sampled_labels, "sample")), "doc_id"
    )
    sample = collect_sample(sampled_docs.select("label", "text"), limit)._replace(
        population=population
    )
    fit_jobs = [
        partial(_fit, sample.texts, sample.labels, population),
        partial(_score_out_of_fold, spark, sample),
    ]
    scorer, out_of_fold_scores = run_concurrently(spark, fit_jobs)
    scorer_bc = spark.sparkContext.broadcast(scorer)

    df = docs.select(doc_id(), text_hash(), col("lang").cast("string"), "text")
    scored = materialize(
        compute_text_metrics(
            df, lambda texts: {"score": scorer_bc.value(texts)}, "score DOUBLE"
        ),
        "toxicity",
    )
    labelled = scored.join(doc_labels, "doc_id").join(
        broadcast(out_of_fold_scores), "text_hash", "left"
    )
    labelled = labelled.withColumn("score", coalesce("unseen_score", "score"))
    lang_thresholds, global_threshold = calibrate_thresholds(labelled, min_examples)
    threshold = coalesce("threshold", lit(global_threshold))
    flag_cols = threshold.alias("threshold"), (col("score") >= threshold).alias(
        "flagged"
    )
    return attach(scored, broadcast_if_small(lang_thresholds), ["lang"]).select(
        "doc_id", "score", *flag_cols, "text_hash"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``score_toxicity``, preserving all input columns."""
    return drop_documents(
        docs, score_toxicity(docs, labels, **options).filter("flagged")
    )


def calibrate_thresholds(
    labelled: DataFrame, min_examples: int
) -> tuple[DataFrame, float]:
    """Return the ``score`` thresholds that maximize F1 against ``label``: a per-``lang`` table and a global value.

    Ties are broken by choosing the threshold closest to DEFAULT_THRESHOLD.
    """
    score_bin = least(floor(col("score") * SCORE_BINS), lit(SCORE_BINS - 1)).alias(
        "bin"
    )
    histogram = materialize(
        labelled.groupBy("lang", score_bin, "label").count(), "score-histogram"
    )
    global_best = _select_best_thresholds(
        histogram.withColumn("lang", lit("")), min_examples
    ).first()
    lang_thresholds = materialize(
        _select_best_thresholds(histogram, min_examples), "thresholds"
    )
    return lang_thresholds, (
        global_best["threshold"] if global_best else DEFAULT_THRESHOLD
    )


def _fit(
    texts: Sequence[str], labels: Sequence[int], population: dict
) -> Callable[[pa.Array], np.ndarray]:
    if len(set(labels)) < 2:
        return partial(np.full_like, fill_value=max(labels, default=0), dtype=float)
    return fit_text_cnn(
        texts, labels, population[1] / sum(population.values())
    ).probabilities


def _score_out_of_fold(spark: SparkSession, sample: Sample) -> DataFrame:
    """Score each fold of the sample in its own task, using a classifier trained on the other folds."""
    sample_bc = spark.sparkContext.broadcast(sample)

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        texts, labels, hashes, population = sample_bc.value
        hashes = np.array(hashes, np.int64)
        for fold in (
            fold_id for batch in batches for fold_id in batch["id"].to_pylist()
        ):
            if (is_holdout := hashes % FOLDS == fold).any():
                scorer = _fit(
                    list(compress(texts, ~is_holdout)),
                    list(compress(labels, ~is_holdout)),
                    population,
                )
                scores = [
                    scorer(pa.array([text]))[0] for text in compress(texts, is_holdout)
                ]
                yield {"text_hash": hashes[is_holdout], "unseen_score": scores}

    scores = map_batches(
        spark.range(FOLDS, numPartitions=FOLDS),
        score_folds,
        "text_hash BIGINT, unseen_score DOUBLE",
    )
    return materialize(scores, "unseen-scores").distinct()


def _select_best_thresholds(histogram: DataFrame, min_examples: int) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_toxic = col("label") == 1
    is_flagged = col("bin") >= col("cut")
    threshold = col("cut") / SCORE_BINS
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(SCORE_BINS - 1)))
    ).groupBy("lang", "cut")
    f1 = try_divide(
        2 * count_where(is_toxic & is_flagged),
        count_where(is_toxic) + count_where(is_flagged),
    )
    metrics = candidates.agg(
        f1.alias("f1"),
        least(count_where(is_toxic), count_where(~is_toxic)).alias("examples"),
    )
    best_threshold = max_by(
        threshold, struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    )
    return (
        metrics.filter(col("examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )
