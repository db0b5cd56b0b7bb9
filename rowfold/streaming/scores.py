"""Streaming job that maintains the wide score table from a feed of individual scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from rowfold.jobs.scores import SUBJECT_COLUMNS, SUBJECT_PIVOT
from rowfold.plans.sizing import broadcast_if_small
from rowfold.streaming.sinks import Sink

SCORE_COLUMNS = tuple(SUBJECT_COLUMNS.values())


def maintain_scores(
    scores: DataFrame, initial: DataFrame, sink: Sink
) -> StreamingQuery:
    """Upsert incoming scores, including explicit nulls, into each student's row.

    The table is seeded from ``initial`` on the first run. Subjects without a column are ignored. Each batch
    writes only the affected students; the table is not shuffled as long as their IDs can be broadcast.
    """
    seed_df = initial.select("student_id", *SCORE_COLUMNS)
    table = sink.open_table(
        scores.sparkSession, seed_df.schema, ["student_id"], rows=seed_df
    )

    def upsert_batch(batch_df: DataFrame, properties: dict) -> None:
        stored_df = table.read().join(
            broadcast_if_small(batch_df.select("student_id")), "student_id", "left_semi"
        )
        table.upsert(
            _merge_with_stored_scores(_pivot_score_updates(batch_df), stored_df),
            properties,
        )

    return sink.start(
        scores.filter(col("subject").isin(*SUBJECT_COLUMNS)), table, upsert_batch
    )


def _pivot_score_updates(batch_df: DataFrame) -> DataFrame:
    """Pivot to one row per student, wrapping scores in structs to distinguish explicit nulls from missing scores."""
    return SUBJECT_PIVOT.widen(batch_df.withColumn("score", struct("score")))


def _merge_with_stored_scores(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    exprs = [
        f"if(given.{name} IS NULL, stored.{name}, given.{name}.score) AS {name}"
        for name in SCORE_COLUMNS
    ]
    return (
        stored_df.alias("stored")
        .join(updates_df.alias("given"), "student_id", "right")
        .selectExpr("student_id", *exprs)
    )
