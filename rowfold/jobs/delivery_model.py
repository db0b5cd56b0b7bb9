"""Predict which order lines will be delivered late.

The model starts from the late rate of each item group, which is also the evaluation baseline. A
logistic regression then adjusts the log-odds for the order weekday and the shop rating. Predictions
are shrunk towards the baseline by a cross-validated factor, so the model falls back to the baseline
when the features carry no signal. Spark aggregates the examples into a bounded table of counts, on
which the regression is fitted to convergence. The model is a small table of (feature, value, weight).
"""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    greatest,
    least,
    lit,
    pmod,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from rowfold.jobs.deliveries import LATE_DAYS, read_dated_orders, join_orders
from rowfold.operators.joins import attach
from rowfold.plans.workspace import materialize, resolve_output_location
from rowfold.sources.datasets import read_deduplicated_feed, read_table
from rowfold.sources.tables import store

SHIFT_FEATURES = ("weekday", "rating")
DEFAULT_LATE_RATE = 0.5
MODEL_SCHEMA = "feature STRING, value STRING, weight DOUBLE"
# Bound the size of the counts table: infrequent feature values get no coefficient, and baseline log-odds are rounded.
MAX_FEATURE_VALUES = 32
LOG_ODDS_STEP, MAX_LOG_ODDS = 0.05, 10.0
NUM_FOLDS = 5
MAX_NEWTON_STEPS = 100
MAX_STEP = 1.0
TOLERANCE = 1e-8
# L2 regularization prevents large coefficients for feature values with few examples.
RIDGE_PENALTY = 1.0

log = logging.getLogger(__name__)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scored_from: date = date(2014, 1, 1),
    max_feature_values: int = MAX_FEATURE_VALUES,
) -> DataFrame:
    """Train on lines ordered before ``scored_from`` and predict the late probability of the remaining lines.

    The model is saved as ``late_delivery_model`` for use with ``score_lines``. The mean squared errors of
    the model and the baseline on the scored lines are logged and saved as ``late_delivery_model_errors``.
    """
    location = resolve_output_location(spark, out_dir, "late_delivery_model")
    examples = materialize(_build_examples(spark, data_dir), "delivery-examples")
    model = store(
        train_model(
            examples.where(col("ordered_on") < scored_from), max_feature_values
        ),
        location,
    )
    predictions = score_lines(examples.where(col("ordered_on") >= scored_from), model)
    metrics = store(evaluate_model(predictions), f"{location}_errors")
    log.info("Late delivery model at %s: %s", location, metrics.first().asDict())
    return predictions.select(
        "order_id", "order_receipt_id", "is_late", "late_probability"
    )


def train_model(
    examples: DataFrame, max_feature_values: int = MAX_FEATURE_VALUES
) -> DataFrame:
    """Fit the model to rows with ``order_id``, ``item_group``, ``weekday``, ``rating`` and ``is_late``.

    Lateness is correlated within an order, so the regression counts each order once per item group. To bound the fit,
    only a feature's ``max_feature_values`` most frequent values get a coefficient; any others trigger a warning.
    """
    per_order = examples.groupBy("order_id", "item_group", *SHIFT_FEATURES).agg(
        count("*").alias("lines"), count_if("is_late").alias("late")
    )
    fold = pmod(xxhash64("order_id"), lit(NUM_FOLDS)).alias("fold")
    counts = per_order.groupBy("item_group", *SHIFT_FEATURES, fold).agg(
        F.sum("lines").alias("lines"),
        F.sum("late").alias("late"),
        count("*").alias("orders"),
        F.sum(col("late") / col("lines")).alias("late_orders"),
    )
    group_counts = materialize(counts, "delivery-cells")
    late_rate = coalesce(F.sum("late") / F.sum("lines"), lit(DEFAULT_LATE_RATE)).alias(
        "weight"
    )
    group_rates = (
        group_counts.groupBy("item_group")
        .agg(late_rate)
        .select(lit("item_group"), "item_group", "weight")
    )
    weights = _fit_coefficients(
        _collect_feature_counts(group_counts, max_feature_values)
    )
    coefficients = examples.sparkSession.createDataFrame(weights, MODEL_SCHEMA)
    return coefficients.union(group_rates).union(
        group_counts.agg(late_rate).selectExpr("'overall'", "NULL", "weight")
    )


def score_lines(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``late_probability`` and ``baseline_probability`` to rows with ``item_group``, ``weekday`` and ``rating``."""
    weighted = lines
    for feature in ("item_group", *SHIFT_FEATURES):
        weights = model.where(col("feature") == feature).selectExpr(
            "value AS __value", f"weight AS __{feature}"
        )
        weighted = attach(
            weighted.withColumn("__value", col(feature).cast("string")),
            weights,
            ["__value"],
        )
    params = dict(
        model.where("feature IN ('overall', 'intercept', 'trust')")
        .select("feature", "weight")
        .collect()
    )
    baseline = col("baseline_probability")
    scaled = baseline * exp(
        params["intercept"]
        + sum(zeroifnull(f"__{feature}") for feature in SHIFT_FEATURES)
    )
    probability = baseline + params["trust"] * (
        scaled / (scaled + (1 - baseline)) - baseline
    )
    return weighted.withColumn(
        "baseline_probability", coalesce("__item_group", lit(params["overall"]))
    ).select(*lines.columns, baseline, probability.alias("late_probability"))


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the scored line count and the mean squared errors of the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS line_count",
        "avg(pow(late_probability - int(is_late), 2)) AS model_error",
        "avg(pow(baseline_probability - int(is_late), 2)) AS baseline_error",
    )


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_dated_orders(spark, data_dir, "shop_id")
    rated_orders = orders.join(
        read_table(spark, data_dir, "shops").select("shop_id", "rating"),
        "shop_id",
        "left",
    )
    lines = read_deduplicated_feed(
        spark, data_dir, "order_receipts", "item_group", "delivery_date"
    )
    return join_orders(lines, rated_orders).select(
        "order_id",
        "order_receipt_id",
        "ordered_on",
        "item_group",
        "rating",
        weekday("ordered_on").alias("weekday"),
        (datediff("delivery_date", "ordered_on") >= LATE_DAYS).alias("is_late"),
    )


def _collect_feature_counts(
    group_counts: DataFrame, max_feature_values: int
) -> pd.DataFrame:
    """Collect total and late order counts by fold, feature values and ``offset`` (the item group's log-odds)."""
    odds = (F.sum("late_orders") + 0.5) / (F.sum("orders") - F.sum("late_orders") + 0.5)
    log_odds = greatest(lit(-MAX_LOG_ODDS), least(lit(MAX_LOG_ODDS), F.log(odds)))
    offsets = group_counts.groupBy("item_group").agg(
        (F.round(log_odds / LOG_ODDS_STEP) * LOG_ODDS_STEP).alias("offset")
    )
    feature_columns = []
    for feature in SHIFT_FEATURES:
        ranked = (
            group_counts.groupBy(feature)
            .agg(F.sum("orders").alias("orders"))
            .orderBy(desc("orders"), feature)
        )
        top_values = [row[0] for row in ranked.take(max_feature_values + 1)]
        if len(top_values) > max_feature_values:
            log.warning(
                "The %s %s and all rarer ones get no shift", feature, top_values.pop()
            )
        feature_columns.append(
            when(col(feature).isin(top_values), col(feature).cast("string")).alias(
                feature
            )
        )
    grouped = attach(group_counts, offsets, ["item_group"]).groupBy(
        "fold", "offset", *feature_columns
    )
    return (
        grouped.agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late"))
        .toArrow()
        .to_pandas()
    )


def _fit_coefficients(counts: pd.DataFrame) -> list[tuple[str, str | None, float]]:
    """Fit the intercept, the feature coefficients and ``trust``, the cross-validated shrinkage factor."""
    terms = [
        (feature, value)
        for feature in SHIFT_FEATURES
        for value in sorted(counts[feature].dropna().unique())
    ]
    design = np.column_stack(
        [np.ones(len(counts)), *(counts[feature] == value for feature, value in terms)]
    )
    offset, orders, late, folds = (
        counts[name].to_numpy(float) for name in ("offset", "orders", "late", "fold")
    )
    baseline = _sigmoid(offset)
    delta = np.zeros(len(counts))
    for held_out in (folds == fold for fold in range(NUM_FOLDS)):
        weights = _fit_logistic(design, offset, orders * ~held_out, late * ~held_out)
        delta[held_out] = (_sigmoid(offset + design @ weights) - baseline)[held_out]
    gain = delta @ (late - orders * baseline)
    std_error = np.sqrt(delta**2 @ (orders * baseline * (1 - baseline)))
    shrinkage_factor = (
        min((gain - std_error) / (delta**2 @ orders), 1) if gain > std_error else 0
    )
    weights = [*_fit_logistic(design, offset, orders, late), shrinkage_factor]
    return [
        (*term, float(weight))
        for term, weight in zip([("intercept", None), *terms, ("trust", None)], weights)
    ]


def _fit_logistic(
    design: np.ndarray, offset: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. Steps are clipped to avoid overshooting on rare outcomes."""
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(offset + design @ weights)
        hessian = (
            design.T * (trials * probs * (1 - probs))
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (successes - trials * probs) - RIDGE_PENALTY * weights
        )
        weights += step / max(np.abs(step).max() / MAX_STEP, 1)
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
