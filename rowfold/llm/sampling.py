"""Deterministic, size-limited sampling of labelled texts for training small classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    row_number,
    substring,
    when,
)

from rowfold.llm.corpus import WORD_PATTERN, text_hash
from rowfold.llm.offsets import uniform

# Oversample so that neither sampling variance nor error in the approximate distinct count leaves a quota unfilled.
DRAW_FACTOR = 1.3
SPARE_ROWS = 64
ESTIMATE_ERROR = 0.05
MAX_CHARACTER_BYTES = 4


@dataclass(frozen=True)
class SampleLimit:
    """Maximum rows and text bytes in a classifier's training sample. Both are split equally across labels."""

    rows: int = 6000
    text_bytes: int = 24 * 1024 * 1024


class Sample(NamedTuple):
    """Distinct texts with their labels and hashes, plus the row count per label in the full table."""

    texts: list[str]
    labels: list
    hashes: list[int]
    population: dict


def stratified_sample(
    labelled_df: DataFrame, key: Column, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return the distinct rows with the lowest ``key`` hashes per ``label``, and the total row count per label.

    ``max_rows`` is split equally across labels, regardless of duplicates. Rows with a null key are counted but not
    sampled. Rows are filtered before the shuffle, so little more than the sample is shuffled.
    """
    distinct_count = approx_count_distinct(key, ESTIMATE_ERROR)
    label_stats = (
        labelled_df.groupBy("label").agg(count("*"), distinct_count).take(max_rows + 1)
    )
    if len(label_stats) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every label")
    if not label_stats:
        return labelled_df, {}
    quota = max_rows // len(label_stats)
    fractions = {
        label: (DRAW_FACTOR * quota + SPARE_ROWS) / max(num_keys, 1)
        for label, _, num_keys in label_stats
    }
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("label")
    ]
    candidates_df = labelled_df.filter(
        key.isNotNull() & (uniform(key) < fraction)
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy(uniform(key)))
    sample_df = (
        candidates_df.withColumn("place", rank)
        .filter(col("place") <= quota)
        .drop("place")
    )
    return sample_df, {label: num_rows for label, num_rows, _ in label_stats}


def collect_sample(labelled_df: DataFrame, limit: SampleLimit) -> Sample:
    """Collect a stratified sample of ``label`` and ``text`` to the driver, skipping rows with a null label.

    Every label with at least one word gets a text. A text is truncated only if it exceeds its label's entire byte
    budget, and truncated texts are ordered last.
    """
    nonblank_text = when(col("text").rlike(WORD_PATTERN), col("text"))
    sample_df, population = stratified_sample(
        labelled_df.filter(isnotnull("label")), nonblank_text, limit.rows
    )
    byte_budget = limit.text_bytes // max(len(population), 1)
    text_bytes = octet_length("text")
    if byte_budget < MAX_CHARACTER_BYTES:
        raise ValueError(
            f"A sample of {limit.text_bytes} bytes cannot hold every label"
        )
    truncated_text = when(
        text_bytes > byte_budget,
        substring("text", 1, byte_budget // MAX_CHARACTER_BYTES),
    ).otherwise(col("text"))
    truncated_df = sample_df.select(
        "label",
        text_hash(),
        (text_bytes > byte_budget).alias("is_cut"),
        truncated_text.alias("text"),
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy("is_cut", uniform("text"), "text_hash")
    )
    table = (
        truncated_df.withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= byte_budget)
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("so_far", "ascending")])
    return Sample(
        *(table[name].to_pylist() for name in ("text", "label", "text_hash")),
        population,
    )
