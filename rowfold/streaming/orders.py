"""Streaming jobs for the order tables. Input may be late or duplicated; late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery

from rowfold.functions.dates import try_parse_date
from rowfold.jobs.deliveries import LATE_DAYS
from rowfold.jobs.order_tables import ORDER_MART_SCHEMA
from rowfold.streaming.feeds import deduplicate_stream
from rowfold.streaming.sinks import Sink

DAILY_AREA_SCHEMA = "receive_date DATE, area STRING, order_count BIGINT"
LATE_ORDERS_SCHEMA = "order_id BIGINT, order_name STRING, max_diff_days INT"


def maintain_order_mart(heads: DataFrame, sink: Sink) -> StreamingQuery:
    """Insert deduplicated orders into the two-column order mart without reading the mart."""
    mart = sink.open_table(heads.sparkSession, ORDER_MART_SCHEMA, ["order_id"])
    return sink.start(
        deduplicate_stream(heads.select("order_id", "receive_date")), mart, mart.insert
    )


def maintain_daily_area_orders(
    heads: DataFrame, shops: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain order counts by day and area. A late-arriving order updates the count for its receive date.

    Orders with no matching shop are counted under a null area. Orders are pre-aggregated by shop and
    day so that a high-volume shop does not skew the join. The table size is independent of the
    number of orders, so each batch overwrites it.
    """
    key_columns = ["receive_date", "area"]
    table = sink.open_table(heads.sparkSession, DAILY_AREA_SCHEMA, key_columns)

    def update_counts(batch_df: DataFrame, properties: dict) -> None:
        shop_counts_df = batch_df.groupBy("shop_id", "receive_date").count()
        with_area_df = shop_counts_df.join(shops, "shop_id", "left").select(
            *key_columns, "count"
        )
        table.overwrite(
            table.read().union(with_area_df).groupBy(*key_columns).sum("order_count"),
            properties,
        )

    return sink.start(
        deduplicate_stream(heads.select("order_id", "shop_id", "receive_date")),
        table,
        update_counts,
    )


def maintain_late_orders(
    heads: DataFrame, lines: DataFrame, sink: Sink, late_days: int = LATE_DAYS
) -> StreamingQuery:
    """Upsert late orders with their maximum delivery delay. Headers and lines may arrive in any order.

    A stream-stream join would keep every line in state. Instead, both feeds are unioned into one
    aggregation that stores three values per order: the buyer, the order date and the latest delivery date.
    """
    headers_df = heads.select(
        "order_id", "order_name", try_parse_date("order_date").alias("ordered_on")
    )
    delay_days = datediff(F.max("delivery_date"), F.max("ordered_on"))
    late_orders_df = (
        headers_df.unionByName(
            lines.select("order_id", "delivery_date"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(F.max("order_name").alias("order_name"), delay_days.alias("max_diff_days"))
        .filter(col("max_diff_days") >= late_days)
    )
    table = sink.open_table(heads.sparkSession, LATE_ORDERS_SCHEMA, ["order_id"])
    return sink.start(late_orders_df, table, table.upsert)
