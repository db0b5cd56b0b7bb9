"""Incrementally maintain a per-order summary table without reaggregating previously processed lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from rowfold.jobs.orders import LAUNCH_DAY
from rowfold.operators.constraints import Constraints
from rowfold.plans.workspace import resolve_output_location
from rowfold.sources.arrangement import TableLayout
from rowfold.sources.changes import ChangeStats, merge_rows, offered
from rowfold.sources.datasets import read_table
from rowfold.sources.tables import StoredTable

SUMMARY_SCHEMA = (
    "order_id BIGINT, line_count BIGINT, first_delivery DATE, last_delivery DATE"
)
# Table property that holds the watermark: the latest ``logged_at`` of the lines merged so far.
WATERMARK_KEY = "counted_up_to"


def order_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_before: date = LAUNCH_DAY,
) -> DataFrame:
    """Refresh the stored line count and delivery dates of each order and return the table.

    Lines logged before ``history_before`` are backfilled first in a separate commit, so a later failure does not lose
    that long-running load. A rerun processes only the lines logged after the table's watermark.
    """
    summary = StoredTable(
        spark, resolve_output_location(spark, out_dir, "order_summaries")
    )
    if not summary.exists():
        summary.create(
            SUMMARY_SCHEMA,
            Constraints(key=["order_id"]),
            arrangement=TableLayout(sort_by=["order_id"]),
        )
    lines = read_table(spark, data_dir, "order_receipts")
    merge_new_lines(
        summary,
        lines.filter(col("logged_at") < lit(history_before).cast("timestamp_ntz")),
    )
    merge_new_lines(summary, lines)
    return summary.read()


ORDER_SUMMARY_REFRESH_SQL = """
    SELECT order_id, count(DISTINCT order_receipt_id) AS line_count,
           min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
    FROM order_receipts GROUP BY order_id
"""


def merge_new_lines(summary: StoredTable, lines: DataFrame) -> ChangeStats:
    """Upsert aggregates for lines newer than the watermark, and advance the watermark in the same commit.

    Each line is counted exactly once, even if a run fails. Redelivered lines keep their timestamp, so they are skipped.
    """
    if watermark := summary.properties.get(WATERMARK_KEY):
        lines = lines.filter(col("logged_at") > lit(watermark).cast("timestamp_ntz"))
    (new_watermark,) = lines.agg(F.max("logged_at").cast("string")).first()
    if new_watermark is None:
        return ChangeStats(0, 0, 0)
    per_order = (
        lines.select("order_id", "order_receipt_id", "delivery_date")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
    assignments = {
        "line_count": col("line_count") + offered("line_count"),
        "first_delivery": least("first_delivery", offered("first_delivery")),
        "last_delivery": greatest("last_delivery", offered("last_delivery")),
    }
    properties = {WATERMARK_KEY: new_watermark}
    return merge_rows(
        summary,
        per_order,
        ["order_id"],
        assignments,
        insert_unmatched=True,
        properties=properties,
    )
