"""Co-bucketed catalog tables of orders and order lines that later sessions can look up, append to and reload."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from rowfold.plans.sizing import joined_by_shuffle
from rowfold.plans.workspace import materialize, resolve_output_location
from rowfold.session import rebind_to_session, create_sibling_session
from rowfold.sources.datasets import SCHEMAS, read_table
from rowfold.sources.files import HadoopDirectory
from rowfold.sources.named_tables import TableCatalog, estimate_bucket_count

# Maps each catalog table to its source feed.
SOURCE_TABLES = {"orders": "order_heads", "lines": "order_receipts"}


def load_order_tables(
    catalog: TableCatalog, data_dir: str, condition: Column, buckets: int | None = None
) -> None:
    """Create or replace both tables with the source rows that match ``condition``.

    If ``buckets`` is omitted, the bucket count is estimated from the unfiltered size of the larger feed.
    """
    feed_bytes = (
        HadoopDirectory(catalog.spark, f"{data_dir}/{feed}.parquet").byte_count()
        for feed in SOURCE_TABLES.values()
    )
    buckets = buckets or estimate_bucket_count(max(feed_bytes))
    for name, feed in SOURCE_TABLES.items():
        source_df = _read_source_rows(catalog, data_dir, name, condition)
        catalog.create(
            name, SCHEMAS[feed], rows=source_df, bucket_by=["order_id"], buckets=buckets
        )


def append_to_order_tables(
    catalog: TableCatalog, data_dir: str, condition: Column, *table_names: str
) -> None:
    """Append the source rows that match ``condition`` to the given tables without rewriting existing rows."""
    for name in table_names:
        catalog.append(name, _read_source_rows(catalog, data_dir, name, condition))


def aggregate_shop_totals(catalog: TableCatalog) -> DataFrame:
    """Count the stored orders and lines per shop. Only the per-shop aggregates are shuffled."""
    per_order = catalog.read_evenly("lines").groupBy("order_id").count()
    counts = count("*").alias("order_count"), zeroifnull(F.sum("count")).alias(
        "line_count"
    )
    return (
        catalog.read("orders")
        .join(joined_by_shuffle(per_order), "order_id", "left")
        .groupBy("shop_id")
        .agg(*counts)
    )


def order_tables_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    appended_from: date = date(2013, 11, 1),
    reloaded_from: date = date(2013, 1, 1),
    buckets: int | None = None,
) -> DataFrame:
    """Load, append to, truncate and reload the order tables, reporting shop totals after each step.

    The first step loads rows logged before ``appended_from``, and the second appends the rest. The third truncates the
    lines table, and the fourth inserts lines due on or after ``reloaded_from``. Each step runs in its own session and
    shares only the ``order_tables`` directory with the others.
    """
    is_initial_load = col("logged_at") < lit(appended_from).cast("timestamp_ntz")
    is_reloaded = col("delivery_date") >= reloaded_from
    steps = {
        "loaded": lambda catalog: load_order_tables(
            catalog, data_dir, is_initial_load, buckets
        ),
        "appended": lambda catalog: append_to_order_tables(
            catalog, data_dir, ~is_initial_load, "orders", "lines"
        ),
        "emptied": lambda catalog: catalog.truncate("lines"),
        "reloaded": lambda catalog: append_to_order_tables(
            catalog, data_dir, is_reloaded, "lines"
        ),
    }
    location = resolve_output_location(spark, out_dir, "order_tables")
    reports = []
    for name, run_step in steps.items():
        with TableCatalog(create_sibling_session(spark), location) as catalog:
            run_step(catalog)
            report = materialize(aggregate_shop_totals(catalog), "shop-totals")
        reports.append(report.select(lit(name).alias("run_name"), "*"))
    return rebind_to_session(spark, reduce(DataFrame.union, reports))


ORDER_TABLES_LIFECYCLE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS run_name, shop_id, count(DISTINCT order_id) AS order_count, count(order_receipt_id) AS line_count
    FROM (SELECT DISTINCT * FROM order_heads WHERE {orders_filter})
    LEFT JOIN (SELECT DISTINCT * FROM order_receipts WHERE {lines_filter}) USING (order_id) GROUP BY shop_id
    """
    for name, orders_filter, lines_filter in [
        ("loaded", "logged_at < '2013-11-01'", "logged_at < '2013-11-01'"),
        ("appended", "true", "true"),
        ("emptied", "true", "false"),
        ("reloaded", "true", "delivery_date >= '2013-01-01'"),
    ]
)


def _read_source_rows(
    catalog: TableCatalog, data_dir: str, name: str, condition: Column
) -> DataFrame:
    return (
        read_table(catalog.spark, data_dir, SOURCE_TABLES[name])
        .filter(condition)
        .distinct()
    )
