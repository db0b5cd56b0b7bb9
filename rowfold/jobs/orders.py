"""Queries and aggregations over the order feed. Redelivered records are deduplicated, so each order counts once."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, weekday

from rowfold.functions.predicates import any_slot_matches, first_slot_matches
from rowfold.operators.range_frames import RangeFrame, with_range_aggregates
from rowfold.operators.reshape import pivot_sums
from rowfold.operators.runs import find_gaps, find_islands
from rowfold.operators.series import Series
from rowfold.operators.totals import count_of
from rowfold.plans.workspace import materialize
from rowfold.sources.datasets import read_deduplicated_feed, read_table

# The (requested date, confirmation flag) column pairs of an order, in order of preference.
SLOTS = (("date_1", "flg_1"), ("date_2", "flg_2"), ("date_3", "flg_3"))
LAUNCH_DAY = date(2013, 11, 1)
# The column names for Monday to Sunday.
WEEKDAYS = ("mon", "tue", "wed", "thr", "fri", "sat", "sun")


def orders_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2013, 1, 1),
    end_date: date = date(2013, 12, 31),
) -> DataFrame:
    """List the orders received in an inclusive date range. The dates are bound as parameters, not interpolated."""
    return spark.sql(
        "SELECT order_id, receive_date FROM {orders} WHERE receive_date >= :start_date AND receive_date <= :end_date",
        args={"start_date": start_date, "end_date": end_date},
        orders=read_deduplicated_feed(spark, data_dir, "order_heads", "receive_date"),
    )


ORDERS_IN_DATE_RANGE_SQL = "SELECT DISTINCT order_id, receive_date FROM order_heads WHERE year(receive_date) = 2013"


def orders_by_shop_name(
    spark: SparkSession, data_dir: str, word: str = "佐世保"
) -> DataFrame:
    """Find the orders whose shop name contains ``word`` as a literal substring, without wildcard matching."""
    return read_deduplicated_feed(spark, data_dir, "order_heads", "shop_name").filter(
        col("shop_name").contains(word)
    )


ORDERS_BY_SHOP_NAME_SQL = "SELECT DISTINCT order_id, shop_name FROM order_heads WHERE contains(shop_name, '佐世保')"


def slot_match_any(
    spark: SparkSession, data_dir: str, day: date = LAUNCH_DAY, flag: str = "T"
) -> DataFrame:
    """Find the orders where any of the three requested date slots matches both ``day`` and ``flag``."""
    return _read_orders_with_slots(spark, data_dir).filter(
        any_slot_matches(SLOTS, (day, flag))
    )


SLOT_MATCH_ANY_SQL = """
    SELECT DISTINCT order_id, order_name, date_1, flg_1, date_2, flg_2, date_3, flg_3 FROM order_heads
    WHERE list_contains([date_1 || flg_1, date_2 || flg_2, date_3 || flg_3], '2013-11-01T')
"""


def slot_match_first(
    spark: SparkSession, data_dir: str, day: date = LAUNCH_DAY, flag: str = "T"
) -> DataFrame:
    """Find the orders where the first slot matching ``day`` has ``flag``. Later slots are ignored."""
    return _read_orders_with_slots(spark, data_dir).filter(
        first_slot_matches(SLOTS, day, flag)
    )


SLOT_MATCH_FIRST_SQL = """
    SELECT DISTINCT order_id, order_name, date_1, flg_1, date_2, flg_2, date_3, flg_3 FROM order_heads
    WHERE [flg_1, flg_2, flg_3][list_position([date_1, date_2, date_3], DATE '2013-11-01')] = 'T'
"""


def weekday_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders received on each day of the week, pivoted into a single row."""
    orders = read_deduplicated_feed(spark, data_dir, "order_heads", "receive_date")
    return pivot_sums(orders, [], weekday("receive_date"), dict(enumerate(WEEKDAYS)))


WEEKDAY_ORDER_TOTALS_SQL = """
    SELECT count(*) FILTER (day = 1) AS mon, count(*) FILTER (day = 2) AS tue, count(*) FILTER (day = 3) AS wed,
           count(*) FILTER (day = 4) AS thr, count(*) FILTER (day = 5) AS fri, count(*) FILTER (day = 6) AS sat,
           count(*) FILTER (day = 7) AS sun
    FROM (SELECT DISTINCT order_id, isodow(receive_date) AS day FROM order_heads)
"""


def shop_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shops with each order count, to show how skewed orders are across shops."""
    orders = read_deduplicated_feed(spark, data_dir, "order_heads", "shop_id")
    per_shop = orders.groupBy("shop_id").agg(count("*").alias("order_count"))
    return per_shop.groupBy("order_count").agg(count("*").alias("shop_count"))


SHOP_ORDER_DISTRIBUTION_SQL = """
    WITH per_shop (order_count) AS (SELECT count(DISTINCT order_id) FROM order_heads GROUP BY shop_id)
    SELECT order_count, count(*) AS shop_count FROM per_shop GROUP BY ALL
"""


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of order IDs missing from the feed."""
    return find_gaps(_read_order_id_series(spark, data_dir))


ORDER_ID_GAPS_SQL = """
    SELECT order_id + 1 AS gap_start, lead(order_id) OVER (ORDER BY order_id) - 1 AS gap_end
    FROM order_heads QUALIFY gap_start <= gap_end
"""


def order_id_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contiguous ranges of order IDs received, as a compact summary of the whole feed."""
    return find_islands(_read_order_id_series(spark, data_dir)).toDF(
        "first_id", "last_id"
    )


ORDER_ID_ISLANDS_SQL = """
    SELECT min(order_id) AS first_id, max(order_id) AS last_id
    FROM (SELECT order_id, order_id - dense_rank() OVER (ORDER BY order_id) AS island FROM order_heads) GROUP BY island
"""


def order_arrival_rates(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Add rolling counts of the orders logged in the trailing ``hours``, per shop and across all shops.

    Both window bounds are inclusive, so the counts include the current order and any with the same timestamp.
    """
    orders = materialize(
        read_deduplicated_feed(spark, data_dir, "order_heads", "shop_id", "logged_at"),
        "orders",
    )
    bounds = timedelta(hours=hours), timedelta(0)
    shop_frame = RangeFrame(
        "logged_at", {"shop_arrivals": count_of()}, keys=["shop_id"], reach=bounds
    )
    return with_range_aggregates(
        orders,
        shop_frame,
        RangeFrame("logged_at", {"all_arrivals": count_of()}, reach=bounds),
    )


ORDER_ARRIVAL_RATES_SQL = """
    SELECT *, count(*) OVER (PARTITION BY shop_id ORDER BY logged_at RANGE INTERVAL 1 DAY PRECEDING) AS shop_arrivals,
           count(*) OVER (ORDER BY logged_at RANGE INTERVAL 1 DAY PRECEDING) AS all_arrivals
    FROM (SELECT DISTINCT order_id, shop_id, logged_at FROM order_heads)
"""


def _read_orders_with_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated_feed(
        spark,
        data_dir,
        "order_heads",
        "order_name",
        *[column for slot in SLOTS for column in slot],
    )


def _read_order_id_series(spark: SparkSession, data_dir: str) -> Series:
    return Series.of_feed(
        read_table(spark, data_dir, "order_heads").select("order_id"), [], ["order_id"]
    )
