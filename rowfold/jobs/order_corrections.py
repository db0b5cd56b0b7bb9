"""Apply corrections to individual monthly partitions of an order table without rewriting other partitions.

The first job to run loads ``monthly_orders`` under ``out_dir`` from the order feed, and every job operates on the
table's latest state. Orders are partitioned by the month of ``receive_date``, and a ``month`` argument can be any date
in that month. Jobs are idempotent: an immediate rerun writes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowfold.operators.constraints import Constraints
from rowfold.plans.workspace import resolve_output_location
from rowfold.sources.arrangement import TableLayout
from rowfold.sources.changes import (
    delete_rows,
    merge_rows,
    compact_small_files,
    offered,
    update_rows,
)
from rowfold.sources.datasets import read_table
from rowfold.sources.layout import create_sorted_table
from rowfold.sources.tables import StoredTable

OCTOBER = date(2013, 10, 1)
NOVEMBER = date(2013, 11, 1)
MONTHLY_LAYOUT = TableLayout(
    partition_by=["receive_month"],
    sort_by=["order_id"],
    derived={"receive_month": "year(receive_date) * 100 + month(receive_date)"},
)
OUTPUT_COLUMNS = ("order_id", "shop_id", "receive_date", "process_flg")

ORDERS_SQL = (
    "SELECT DISTINCT order_id, shop_id, receive_date, process_flg FROM order_heads"
)
UPDATED_SQL = """
    SELECT * REPLACE (
        if(date_trunc('month', receive_date) = '2013-10-01' AND process_flg = '4', '5', process_flg) AS process_flg)
    FROM ({})
"""
DELETED_SQL = "FROM ({}) WHERE NOT (date_trunc('month', receive_date) = '2013-10-01' AND process_flg = '1')"
MERGED_SQL = """
    SELECT * EXCLUDE (earliest) REPLACE (
        least(receive_date, if(date_trunc('month', receive_date) = '2013-11-01', earliest, NULL)) AS receive_date)
    FROM ({})
    LEFT JOIN (SELECT order_id, min(delivery_date) AS earliest FROM order_receipts GROUP BY ALL) USING (order_id)
"""


def monthly_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> StoredTable:
    """Return the order table, creating it from the deduplicated feed if it does not exist."""
    table = StoredTable(
        spark, resolve_output_location(spark, out_dir, "monthly_orders")
    )
    if table.exists():
        return table
    orders = read_table(spark, data_dir, "order_heads").distinct()
    constraints = Constraints(key=["order_id"])
    return create_sorted_table(
        orders,
        table.location,
        MONTHLY_LAYOUT,
        constraints=constraints,
        check_rows=False,
    )


def in_month(month: date) -> Column:
    """Return a partition filter that selects one month of the order table."""
    return col("receive_month") == month.year * 100 + month.month


def order_month_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the update, delete and merge jobs in sequence and return the resulting table."""
    out_dir = out_dir or resolve_output_location(spark, None, "order_corrections")
    order_stage_update(spark, data_dir, out_dir)
    order_stage_delete(spark, data_dir, out_dir)
    return order_delivery_merge(spark, data_dir, out_dir)


ORDER_MONTH_CORRECTIONS_SQL = MERGED_SQL.format(
    DELETED_SQL.format(UPDATED_SQL.format(ORDERS_SQL))
)


def order_stage_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = OCTOBER,
    stage: str = "4",
    new_stage: str = "5",
) -> DataFrame:
    """Update one month's orders from processing stage ``stage`` to ``new_stage`` and return the table."""
    orders = monthly_orders(spark, data_dir, out_dir)
    update_rows(
        orders,
        in_month(month) & (col("process_flg") == stage),
        {"process_flg": new_stage},
    )
    return orders.read().select(*OUTPUT_COLUMNS)


ORDER_STAGE_UPDATE_SQL = UPDATED_SQL.format(ORDERS_SQL)


def order_stage_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = OCTOBER,
    stage: str = "1",
) -> DataFrame:
    """Delete one month's orders at the given processing stage and return the table."""
    orders = monthly_orders(spark, data_dir, out_dir)
    delete_rows(orders, in_month(month) & (col("process_flg") == stage))
    return orders.read().select(*OUTPUT_COLUMNS)


ORDER_STAGE_DELETE_SQL = DELETED_SQL.format(ORDERS_SQL)


def order_delivery_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = NOVEMBER,
) -> DataFrame:
    """Backdate one month's orders to their first delivery date, if earlier, and return the table.

    An order moves to another partition if its new date falls in a different month.
    """
    orders = monthly_orders(spark, data_dir, out_dir)
    first_delivery = offered("earliest")
    lines = read_table(spark, data_dir, "order_receipts")
    merge_rows(
        orders,
        lines.groupBy("order_id").agg(F.min("delivery_date").alias("earliest")),
        on=["order_id"],
        assignments={"receive_date": first_delivery},
        within=in_month(month),
        condition=first_delivery < col("receive_date"),
    )
    return orders.read().select(*OUTPUT_COLUMNS)


ORDER_DELIVERY_MERGE_SQL = MERGED_SQL.format(ORDERS_SQL)


def order_month_tidy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_megabytes: int = 128,
) -> DataFrame:
    """Compact the small files that corrections leave in each monthly partition and return the table.

    Large files are not read, and partitions with at most one small file are not rewritten.
    """
    orders = monthly_orders(spark, data_dir, out_dir)
    compact_small_files(orders, file_bytes=file_megabytes * 1024 * 1024)
    return orders.read().select(*OUTPUT_COLUMNS)


ORDER_MONTH_TIDY_SQL = ORDERS_SQL
