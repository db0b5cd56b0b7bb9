"""Streaming job that maintains each brand's latest quote. Quotes may arrive out of trading-day order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number
from pyspark.sql.streaming import StreamingQuery

from rowfold.functions.branching import trend_direction
from rowfold.operators.trends import ARROWS
from rowfold.streaming.sinks import Sink

LATEST_TREND_SCHEMA = "brand STRING, sale_date DATE, price INT, trend STRING, previous_date DATE, previous_price INT"
QUOTE_COLUMNS = ("brand", "sale_date", "price")


def maintain_latest_trends(quotes: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain one row per brand with its latest quote, previous quote and price trend arrow.

    Those two quotes are the only state needed: a late-arriving quote either replaces one of them or has no
    effect. A day's quotes update nearly every brand, so each batch overwrites the table.
    """
    table = sink.open_table(quotes.sparkSession, LATEST_TREND_SCHEMA, ["brand"])

    def merge_batch(batch_df: DataFrame, properties: dict) -> None:
        unpivot_expr = "stack(2, sale_date, price, previous_date, previous_price) AS (sale_date, price)"
        stored_df = (
            table.read()
            .selectExpr("brand", unpivot_expr)
            .filter("sale_date IS NOT NULL")
        )
        table.overwrite(
            _compute_latest_trends(stored_df.unionByName(batch_df)), properties
        )

    return sink.start(quotes.select(*QUOTE_COLUMNS), table, merge_batch)


def _compute_latest_trends(quotes: DataFrame) -> DataFrame:
    """Compute each brand's price trend from its two most recent quotes.

    Spark applies the top-2 limit in each task before the shuffle, so a brand's full history is never sent to one task.
    """
    recency_rank = row_number().over(
        Window.partitionBy("brand").orderBy(desc("sale_date"))
    )
    latest_quotes_df = (
        quotes.distinct()
        .withColumn("age", recency_rank)
        .filter("age <= 2")
        .groupBy("brand")
        .agg(
            expr("max(sale_date) FILTER (WHERE age = 1) AS sale_date"),
            expr("max(price) FILTER (WHERE age = 1) AS price"),
            expr("max(sale_date) FILTER (WHERE age = 2) AS previous_date"),
            expr("max(price) FILTER (WHERE age = 2) AS previous_price"),
        )
    )
    trend = trend_direction(col("price"), col("previous_price"), ARROWS).alias("trend")
    return latest_quotes_df.select(
        *QUOTE_COLUMNS, trend, "previous_date", "previous_price"
    )
