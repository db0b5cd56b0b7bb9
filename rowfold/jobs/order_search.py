"""Query orders by ID, date or company using a single clustered copy of the orders and their lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowfold.operators.joins import outer_join, where_exists
from rowfold.plans.workspace import materialize, resolve_output_location
from rowfold.sources.clustering import ClusteredTable
from rowfold.sources.datasets import read_table

ORDER_COLUMNS = ("order_id", "shop_id", "receive_date")
LINE_COLUMNS = ("order_receipt_id", "item_group", "delivery_date")


class OrderSearch:
    """Query interface for the clustered tables in ``folder``, usable from any run. Queries skip most unrelated data."""

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = ClusteredTable(spark, f"{folder}/orders")
        self._lines = f"{folder}/lines"

    @staticmethod
    def store(spark: SparkSession, data_dir: str, folder: str) -> None:
        """Write the deduplicated orders and lines, overwriting any existing tables."""
        orders, lines = (
            read_table(spark, data_dir, feed).distinct()
            for feed in ("order_heads", "order_receipts")
        )
        clustered = ClusteredTable.store(
            orders, f"{folder}/orders", by=["receive_date", "shop_id"], key="order_id"
        )
        clustered.store_details(lines, f"{folder}/lines")

    def by_number(self, order_ids: Sequence[int]) -> DataFrame:
        return self.orders.look_up(order_ids)

    def received_between(self, start_date: date, end_date: date) -> DataFrame:
        return self.orders.between("receive_date", start_date, end_date)

    def of_company(self, shops: DataFrame, shop_id: str) -> DataFrame:
        """Return the orders of all ``shops`` that belong to the same company as ``shop_id``."""
        company_shops = where_exists(
            shops, shops.filter(col("shop_id") == shop_id), ["co_cd"]
        )
        return self.orders.matching(company_shops, "shop_id")

    def with_lines(self, orders: DataFrame) -> DataFrame:
        """Left join a subset of the stored orders to their lines. Orders without lines appear once, with nulls."""
        orders = materialize(orders, "selected-orders")
        lines = self.orders.details(self._lines, orders).select(
            "order_id", *LINE_COLUMNS
        )
        return outer_join(orders, lines, ["order_id"])


def order_enquiries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order_ids: Sequence[int] = (3_000_000_050, 3_000_000_500, 50),
    start_date: date = date(2013, 10, 28),
    end_date: date = date(2013, 11, 3),
    shop_id: str = "00050",
    store: bool = True,
) -> DataFrame:
    """Query orders by ID, by date range and by a shop's company, and return them with their lines.

    The tables at ``order_search`` are rebuilt first. If ``store`` is false, tables from a previous run are reused.
    """
    folder = resolve_output_location(spark, out_dir, "order_search")
    if store:
        OrderSearch.store(spark, data_dir, folder)
    search = OrderSearch(spark, folder)
    queries = {
        "order": search.by_number(order_ids),
        "week": search.received_between(start_date, end_date),
        "company": search.of_company(read_table(spark, data_dir, "shops"), shop_id),
    }
    results = [
        orders.select(lit(name).alias("enquiry"), *ORDER_COLUMNS)
        for name, orders in queries.items()
    ]
    return search.with_lines(reduce(DataFrame.union, results)).select(
        "enquiry",
        "order_id",
        "order_receipt_id",
        "shop_id",
        "receive_date",
        "item_group",
        "delivery_date",
    )


ORDER_ENQUIRIES_SQL = """
    WITH company AS (SELECT shop_id FROM shops WHERE co_cd IN (SELECT co_cd FROM shops WHERE shop_id = '00050')),
    selected AS (
        SELECT 'order' AS enquiry, * FROM order_heads WHERE order_id IN (3000000050, 3000000500, 50)
        UNION SELECT 'week', * FROM order_heads WHERE receive_date BETWEEN '2013-10-28' AND '2013-11-03'
        UNION SELECT 'company', * FROM order_heads SEMI JOIN company USING (shop_id))
    SELECT enquiry, order_id, order_receipt_id, shop_id, receive_date, item_group, delivery_date
    FROM selected LEFT JOIN (SELECT DISTINCT * FROM order_receipts) USING (order_id)
"""
