"""Tables derived from the order feeds for downstream consumers. Rerunning a job overwrites its table."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, year

from rowfold.functions.branching import trend_direction
from rowfold.operators.constraints import Constraints
from rowfold.operators.ranking import IdSequence, with_sequence_ids
from rowfold.operators.series import Series
from rowfold.operators.trends import SIGNS
from rowfold.plans.sizing import joined_by_shuffle
from rowfold.plans.workspace import materialize, resolve_output_location, release
from rowfold.sources.arrangement import TableLayout
from rowfold.sources.datasets import read_deduplicated_feed, read_table
from rowfold.sources.layout import SortedProjections, create_sorted_table
from rowfold.sources.named_tables import TableCatalog
from rowfold.sources.tables import StoredTable, store

ORDER_MART_SCHEMA = "order_id BIGINT, receive_date DATE"
COMPANY_YEARS_SCHEMA = "co_cd STRING, sale_year INT, sale BIGINT, var STRING"
LINE_SEQUENCE = IdSequence(start=1, step=1, low=1, high=100_000, cycle=True)
# Sort columns for each access path (sorted projection) of the order table.
ORDER_ACCESS_PATHS = {
    "slot_1": ("date_1", "flg_1"),
    "slot_2": ("date_2", "flg_2"),
    "slot_3": ("date_3", "flg_3"),
    "stage": ("process_flg",),
    "shop": ("shop_id",),
    "shop_name": ("shop_name",),
}


def order_mart_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the two-column order mart and return its contents.

    The overwrite is atomic, so readers never see an empty mart during a rebuild.
    """
    mart = StoredTable(spark, resolve_output_location(spark, out_dir, "order_mart"))
    orders = read_deduplicated_feed(spark, data_dir, "order_heads", "receive_date")
    return mart.create_if_missing(ORDER_MART_SCHEMA).overwrite(orders).read()


ORDER_MART_BUILD_SQL = "SELECT DISTINCT order_id, receive_date FROM order_heads"


def order_layout_rewrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stage: str = "5"
) -> DataFrame:
    """Write the orders in a layout optimized for selective reads, and read back those at one processing stage.

    The table is partitioned by stage and year, and sorted by month and then shop within each partition, so a
    file or row group covers few days and few shops. ``at_stage`` and ``received_between`` prune partitions.
    """
    partitions = {"stage": "process_flg", "receive_year": "year(receive_date)"}
    sorted_table = create_sorted_table(
        read_table(spark, data_dir, "order_heads").distinct(),
        resolve_output_location(spark, out_dir, "orders_arranged"),
        TableLayout(
            list(partitions),
            sort_by=["month(receive_date)", "shop_id", "order_id"],
            derived=partitions,
        ),
    )
    return (
        sorted_table.read().filter(at_stage(stage)).select("order_id", "receive_date")
    )


ORDER_LAYOUT_REWRITE_SQL = (
    "SELECT DISTINCT order_id, receive_date FROM order_heads WHERE process_flg = '5'"
)


def at_stage(stage: str) -> Column:
    """Return a partition filter that selects one stage of ``orders_arranged``."""
    return col("stage").eqNullSafe(stage or None)


def received_between(start_date: date, end_date: date) -> Column:
    """Return a date range filter for ``orders_arranged`` that also prunes the partitions of other years."""
    year_filter = col("receive_year").between(start_date.year, end_date.year)
    return year_filter & col("receive_date").between(start_date, end_date)


def order_access_paths(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    appended_from: date = date(2013, 11, 1),
    confirmed_for: date = date(2013, 11, 1),
    stage: str = "5",
    shop_id: str = "00050",
    in_shop_name: str = "佐世保",
) -> DataFrame:
    """Load the orders logged before ``appended_from``, add six sorted projections, append the rest, and query each.

    A substring search cannot use the sort order, but it reads only three columns and skips row groups by dictionary.
    """
    orders = materialize(
        read_table(spark, data_dir, "order_heads").distinct(), "orders"
    )
    output_columns = ["order_id", "receive_date"]
    is_initial_load = col("logged_at") < lit(appended_from).cast("timestamp_ntz")
    table = StoredTable(spark, resolve_output_location(spark, out_dir, "orders"))
    projections = SortedProjections(
        table.create(orders.schema, rows=orders.filter(is_initial_load))
    )
    for name, sort_columns in ORDER_ACCESS_PATHS.items():
        projections.add(name, by=sort_columns, covering=output_columns)
    projections.append(orders.filter(~is_initial_load))
    release(orders)
    filters = {
        **{
            f"slot_{n}": (col(f"date_{n}") == confirmed_for) & (col(f"flg_{n}") == "T")
            for n in (1, 2, 3)
        },
        "stage": col("process_flg") == stage,
        "shop": col("shop_id") == shop_id,
        "shop_name": col("shop_name").contains(in_shop_name),
    }
    results = [
        projections.read(name).filter(expr).select(lit(name), *output_columns)
        for name, expr in filters.items()
    ]
    return reduce(DataFrame.union, results).toDF("access_path", *output_columns)


ORDER_ACCESS_PATHS_SQL = """
    SELECT DISTINCT access_path, order_id, receive_date
    FROM order_heads, LATERAL (VALUES
        ('slot_1', date_1 = '2013-11-01' AND flg_1 = 'T'), ('slot_2', date_2 = '2013-11-01' AND flg_2 = 'T'),
        ('slot_3', date_3 = '2013-11-01' AND flg_3 = 'T'), ('stage', process_flg = '5'), ('shop', shop_id = '00050'),
        ('shop_name', contains(shop_name, '佐世保'))) AS searches (access_path, is_found)
    WHERE is_found
"""


def order_delivery_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the orders and their first and last delivery dates as co-bucketed tables, and join them without a shuffle.

    Both tables have one row per order, so orders with many lines do not skew the buckets. An order without lines
    has null dates. ``buckets`` defaults to the number of shuffle partitions. Later runs can look up the tables
    by name in the ``TableCatalog`` at ``delivery_windows``.
    """
    catalog = TableCatalog(
        spark, resolve_output_location(spark, out_dir, "delivery_windows")
    )
    delivery_bounds = F.min("delivery_date").alias("first_delivery"), F.max(
        "delivery_date"
    ).alias("last_delivery")
    source_dfs = {
        "orders": read_deduplicated_feed(
            spark, data_dir, "order_heads", "shop_id", "receive_date"
        ),
        "deliveries": read_table(spark, data_dir, "order_receipts")
        .groupBy("order_id")
        .agg(*delivery_bounds),
    }
    for name, df in source_dfs.items():
        catalog.create(
            name, df.schema, rows=df, bucket_by=["order_id"], buckets=buckets
        )
    return catalog.read("orders").join(
        joined_by_shuffle(catalog.read("deliveries")), "order_id", "left"
    )


ORDER_DELIVERY_WINDOWS_SQL = """
    SELECT order_id, shop_id, receive_date, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
    FROM order_heads LEFT JOIN order_receipts USING (order_id) GROUP BY ALL
"""


def sequence_id_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the order lines with IDs assigned in key order from a sequence that cycles after 100,000."""
    keys = ["order_id", "order_receipt_id"]
    detail_columns = ["item_group", "delivery_date"]
    lines = Series.of_feed(
        read_table(spark, data_dir, "order_receipts").select(*keys, *detail_columns),
        [],
        keys,
    )
    numbered = with_sequence_ids(lines, LINE_SEQUENCE, "sequence_id").select(
        *keys, "sequence_id", *detail_columns
    )
    return store(numbered, resolve_output_location(spark, out_dir, "numbered_lines"))


SEQUENCE_ID_INSERT_SQL = """
    SELECT order_id, order_receipt_id,
           (row_number() OVER (ORDER BY order_id, order_receipt_id) - 1) % 100000 + 1 AS sequence_id,
           item_group, delivery_date
    FROM (SELECT DISTINCT * FROM order_receipts)
"""


def company_year_trend_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each company's annual order count with its trend relative to the previous year on record.

    Orders are pre-aggregated by shop and year before joining to shops, so high-volume shops do not
    skew the join. Each company has one row per year, which is small enough for a standard window.
    """
    per_shop = (
        read_deduplicated_feed(
            spark, data_dir, "order_heads", "shop_id", "receive_date"
        )
        .groupBy("shop_id", year("receive_date").alias("sale_year"))
        .count()
    )
    previous_sales = lag("sale").over(Window.partitionBy("co_cd").orderBy("sale_year"))
    trends = (
        per_shop.join(read_table(spark, data_dir, "shops"), "shop_id")
        .groupBy("co_cd", "sale_year")
        .agg(F.sum("count").alias("sale"))
        .withColumn("var", trend_direction(col("sale"), previous_sales, SIGNS))
    )
    table = StoredTable(spark, resolve_output_location(spark, out_dir, "company_years"))
    constraints = Constraints(key=["co_cd", "sale_year"], required=["sale"])
    return (
        table.create_if_missing(COMPANY_YEARS_SCHEMA, constraints)
        .overwrite(trends)
        .read()
    )


COMPANY_YEAR_TREND_LOAD_SQL = """
    SELECT *, ['-', '=', '+'][2 + sign(sale - lag(sale) OVER (PARTITION BY co_cd ORDER BY sale_year))] AS var
    FROM (
        SELECT co_cd, year(receive_date)::INT AS sale_year, count(DISTINCT order_id) AS sale
        FROM order_heads JOIN shops USING (shop_id) GROUP BY ALL)
"""
