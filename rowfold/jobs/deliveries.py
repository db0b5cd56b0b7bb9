"""Jobs that join orders to their lines to compute delivery delays and line counts.

A line's delay is the number of calendar days from the manually entered order date to its planned delivery. Orders
with an unparseable date have a null delay, orphan lines are excluded, and duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, median

from rowfold.functions.dates import try_parse_date
from rowfold.operators.grids import cross_join_categories
from rowfold.operators.inequalities import Inequality, with_match_aggregates
from rowfold.operators.joins import attach
from rowfold.operators.range_frames import RangeFrame, with_range_aggregates
from rowfold.operators.ranking import Ranking, with_ranks
from rowfold.operators.totals import count_of, max_of, min_of, sum_of
from rowfold.plans.sizing import joined_by_shuffle
from rowfold.plans.workspace import materialize
from rowfold.sources.datasets import read_deduplicated_feed, read_table

# A line is late if it is due at least this many days after the order date.
LATE_DAYS = 3

ORDERS_AND_LINES_SQL = """
    WITH heads AS (
        SELECT DISTINCT *, CASE
            WHEN order_date LIKE '0000%' THEN NULL
            WHEN order_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_strptime(order_date, '%Y-%m-%d')
            WHEN order_date SIMILAR TO '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}' THEN try_strptime(order_date, '%Y/%m/%d')
        END::DATE AS ordered_on
        FROM order_heads),
    lines AS (SELECT DISTINCT * FROM order_receipts)
"""
LINE_COUNTS_SQL = f"""
    {ORDERS_AND_LINES_SQL},
    counted AS (
        SELECT order_id, shop_id, receive_date, count(order_receipt_id) AS line_count
        FROM heads LEFT JOIN lines USING (order_id) GROUP BY ALL)
"""


def read_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated orders with ``columns`` and ``ordered_on``, which is null if the order date is invalid.

    The result is partitioned by ``order_id``, so joining it to per-order aggregates needs no further shuffle.
    """
    return _read_order_headers(spark, data_dir, *columns).dropDuplicates(["order_id"])


def read_dated_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated orders that have a valid date, with ``columns`` and ``ordered_on``. No sort is needed."""
    return (
        _read_order_headers(spark, data_dir, *columns)
        .filter(isnotnull("ordered_on"))
        .distinct()
    )


def join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join lines to their orders. A skewed ``order_id`` is split across multiple tasks."""
    return attach(lines, joined_by_shuffle(orders), ["order_id"], "inner")


def late_delivery_orders(
    spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS
) -> DataFrame:
    """Return the orders that have a late line, with the maximum delay for each.

    Only an order's last delivery matters, so its lines are aggregated to one row before the join to the header.
    """
    orders = _read_orders_with_last_delivery(spark, data_dir, "order_name")
    return orders.select(
        "order_id", "order_name", _lead_time_days().alias("max_diff_days")
    ).filter(col("max_diff_days") >= late_days)


LATE_DELIVERY_ORDERS_SQL = f"""
    {ORDERS_AND_LINES_SQL}
    SELECT order_id, order_name, max(delivery_date - ordered_on)::INT AS max_diff_days
    FROM heads JOIN lines USING (order_id) GROUP BY ALL HAVING max_diff_days >= 3
"""


def late_delivery_lines(
    spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS
) -> DataFrame:
    """List the late order lines with their delay and the buyer to notify."""
    lines = read_table(spark, data_dir, "order_receipts")
    return (
        join_orders(lines, read_dated_orders(spark, data_dir, "order_name"))
        .select(
            "order_id",
            "order_receipt_id",
            "order_name",
            _lead_time_days().alias("diff_days"),
        )
        .filter(col("diff_days") >= late_days)
        .distinct()
    )


LATE_DELIVERY_LINES_SQL = f"""
    {ORDERS_AND_LINES_SQL}
    SELECT order_id, order_receipt_id, order_name, (delivery_date - ordered_on)::INT AS diff_days
    FROM heads JOIN lines USING (order_id) WHERE diff_days >= 3
"""


def order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count for each order with at least one line. Lines are aggregated before the join."""
    counts = (
        read_deduplicated_feed(spark, data_dir, "order_receipts")
        .groupBy("order_id")
        .agg(count("*").alias("item_count"))
    )
    return (
        read_orders(spark, data_dir, "order_name")
        .join(joined_by_shuffle(counts), "order_id")
        .selectExpr("order_id", "order_name", "ordered_on AS order_date", "item_count")
    )


ORDER_ITEM_COUNTS_SQL = f"""
    {ORDERS_AND_LINES_SQL}
    SELECT order_id, order_name, ordered_on AS order_date, count(*) AS item_count
    FROM heads JOIN lines USING (order_id) GROUP BY ALL
"""


def order_lines_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add running line totals through each order's receive date, both per shop and across all shops."""
    shop_frame = RangeFrame(
        "receive_date", {"shop_lines_to_date": sum_of("line_count")}, keys=["shop_id"]
    )
    global_frame = RangeFrame(
        "receive_date", {"all_lines_to_date": sum_of("line_count")}
    )
    return with_range_aggregates(
        _read_orders_with_line_counts(spark, data_dir), shop_frame, global_frame
    )


ORDER_LINES_TO_DATE_SQL = f"""
    {LINE_COUNTS_SQL}
    SELECT *, sum(line_count) OVER (PARTITION BY shop_id ORDER BY receive_date)::BIGINT AS shop_lines_to_date,
           sum(line_count) OVER (ORDER BY receive_date)::BIGINT AS all_lines_to_date
    FROM counted
"""


def order_recent_workload(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Add to each order its shop's order count, total lines and max line count over a trailing window of ``days``."""
    aggregates = {
        "recent_orders": count_of(),
        "recent_lines": sum_of("line_count"),
        "most_lines": max_of("line_count"),
    }
    trailing_frame = RangeFrame(
        "receive_date", aggregates, keys=["shop_id"], reach=(days - 1, 0)
    )
    return with_range_aggregates(
        _read_orders_with_line_counts(spark, data_dir), trailing_frame
    )


ORDER_RECENT_WORKLOAD_SQL = f"""
    {LINE_COUNTS_SQL}
    SELECT *, count(*) OVER week AS recent_orders, (sum(line_count) OVER week)::BIGINT AS recent_lines,
           max(line_count) OVER week AS most_lines
    FROM counted WINDOW week AS (PARTITION BY shop_id ORDER BY receive_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def overtaken_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overtaken orders, with the count and earliest completion date of the orders that overtook them.

    An order completes on its last delivery. It is overtaken if another order at the same shop was received later
    but completes earlier.
    """
    orders = materialize(
        _read_orders_with_last_delivery(
            spark, data_dir, "shop_id", "receive_date"
        ).drop("ordered_on"),
        "orders",
    )
    conditions = [
        Inequality("receive_date", ">", "receive_date"),
        Inequality("delivery_date", "<", "delivery_date"),
    ]
    aggregates = {
        "overtaken_by": count_of(),
        "first_overtaken_on": min_of("delivery_date"),
    }
    return with_match_aggregates(
        orders, orders, conditions, aggregates, on=["shop_id"]
    ).filter("overtaken_by > 0")


OVERTAKEN_ORDERS_SQL = """
    WITH completed AS (
        SELECT order_id, shop_id, receive_date, max(delivery_date) AS delivery_date
        FROM order_heads JOIN order_receipts USING (order_id) GROUP BY ALL)
    SELECT own.*, count(*) AS overtaken_by, min(other.delivery_date) AS first_overtaken_on
    FROM completed AS own JOIN completed AS other
      ON other.shop_id = own.shop_id AND other.receive_date > own.receive_date
     AND other.delivery_date < own.delivery_date
    GROUP BY ALL
"""


def shop_item_group_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines for every shop and item group, filling combinations that have no sales with 0."""
    lines = read_deduplicated_feed(spark, data_dir, "order_receipts", "item_group")
    counts = (
        join_orders(
            lines, read_deduplicated_feed(spark, data_dir, "order_heads", "shop_id")
        )
        .groupBy("shop_id", "item_group")
        .agg(count("*").alias("line_count"))
    )
    shops = read_table(spark, data_dir, "shops").select("shop_id")
    grid = cross_join_categories(
        shops, read_table(spark, data_dir, "order_receipts"), "item_group"
    )
    return grid.join(counts, ["shop_id", "item_group"], "left").fillna(
        0, ["line_count"]
    )


SHOP_ITEM_GROUP_GRID_SQL = f"""
    {ORDERS_AND_LINES_SQL},
    grid AS (SELECT shop_id, unnest((SELECT list(DISTINCT item_group) FROM lines)) AS item_group FROM shops),
    sold AS (SELECT shop_id, item_group, order_id FROM heads JOIN lines USING (order_id))
    SELECT shop_id, item_group, count(order_id) AS line_count
    FROM grid LEFT JOIN sold USING (shop_id, item_group) GROUP BY ALL
"""


def shop_delivery_scorecard(
    spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS
) -> DataFrame:
    """Report each shop's order count, late order count and median lead time, and rank it by late orders in its area.

    The built-in exact median is safe here because it stores one count per distinct lead time. Lead times
    in days have low cardinality, regardless of how many orders a shop has.
    """
    lead_days = _lead_time_days()
    shop_metrics = (
        _read_orders_with_last_delivery(spark, data_dir, "shop_id")
        .groupBy("shop_id")
        .agg(
            count(lead_days).alias("order_count"),
            count_if(lead_days >= late_days).alias("late_orders"),
            median(lead_days).alias("median_lead"),
        )
    )
    shops = read_table(spark, data_dir, "shops").select("shop_id", "area")
    scores = materialize(
        shops.join(shop_metrics, "shop_id", "left").fillna(
            0, ["order_count", "late_orders"]
        ),
        "scorecard",
    )
    return with_ranks(
        scores, Ranking("late_orders", ["area"], descending=True, rank="area_rank")
    )


SHOP_DELIVERY_SCORECARD_SQL = f"""
    {ORDERS_AND_LINES_SQL},
    leads AS (
        SELECT order_id, shop_id, max(delivery_date - ordered_on) AS lead_days
        FROM heads JOIN lines USING (order_id) GROUP BY ALL),
    scores AS (
        SELECT shop_id, area, count(lead_days) AS order_count, count(*) FILTER (lead_days >= 3) AS late_orders,
               median(lead_days)::DOUBLE AS median_lead
        FROM shops LEFT JOIN leads USING (shop_id) GROUP BY ALL)
    SELECT *, rank() OVER (PARTITION BY area ORDER BY late_orders DESC) AS area_rank FROM scores
"""


def _read_order_headers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    headers = read_table(spark, data_dir, "order_heads")
    return headers.select(
        "order_id", try_parse_date("order_date").alias("ordered_on"), *columns
    )


def _read_orders_with_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders with shop, receive date and ``line_count``, materialized because each window frame rescans them."""
    counts = (
        read_deduplicated_feed(spark, data_dir, "order_receipts")
        .groupBy("order_id")
        .agg(count("*").alias("line_count"))
    )
    orders = read_orders(spark, data_dir, "shop_id", "receive_date").drop("ordered_on")
    return materialize(
        orders.join(joined_by_shuffle(counts), "order_id", "left").fillna(
            0, ["line_count"]
        ),
        "orders",
    )


def _read_orders_with_last_delivery(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "order_receipts")
    last_deliveries = lines.groupBy("order_id").agg(
        F.max("delivery_date").alias("delivery_date")
    )
    return read_orders(spark, data_dir, *columns).join(
        joined_by_shuffle(last_deliveries), "order_id"
    )


def _lead_time_days() -> Column:
    return datediff("delivery_date", "ordered_on")
