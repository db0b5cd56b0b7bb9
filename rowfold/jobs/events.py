"""Per-user views of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfold.operators.reshape import collapse_rows
from rowfold.sources.datasets import read_table


def collapse_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per user: latest click, latest and largest purchase, and highest error ID."""
    columns = {
        "click_ts": ("click", "ts"),
        "purchase_ts": ("purchase", "ts"),
        "purchase_value": ("purchase", "value"),
        "error_id": ("error", "event_id"),
    }
    return collapse_rows(
        read_table(spark, data_dir, "events"), ["user_id"], "event_type", columns
    )


COLLAPSE_TYPED_ROWS_SQL = """
    SELECT user_id, max(ts) FILTER (event_type = 'click') AS click_ts,
           max(ts) FILTER (event_type = 'purchase') AS purchase_ts,
           max(value) FILTER (event_type = 'purchase') AS purchase_value,
           max(event_id) FILTER (event_type = 'error') AS error_id
    FROM events GROUP BY ALL
"""
