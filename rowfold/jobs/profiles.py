"""Table profiling jobs that help choose data layouts, filters and join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rowfold.operators.statistics import (
    column_statistics,
    estimate_percentiles,
    estimated_statistics,
    find_frequent_values,
    compute_selectivities,
)
from rowfold.plans.estimates import create_cbo_session, estimated_rows
from rowfold.plans.workspace import resolve_output_location
from rowfold.session import rebind_to_session
from rowfold.sources.datasets import read_deduplicated_feed, read_table
from rowfold.sources.named_tables import TableCatalog
from rowfold.sources.tables import store


def table_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact column statistics for shops, reservations and receipts, overwriting any previous output."""
    stats_df = _profile_tables(
        spark, data_dir, ["shops", "reservations", "receipts"], column_statistics
    )
    return store(stats_df, resolve_output_location(spark, out_dir, "table_statistics"))


TABLE_STATISTICS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, name AS column_name, unnest(value) FROM (UNPIVOT (
        SELECT struct_pack(
            row_count := count(*), null_count := count(*) - count(COLUMNS(*)),
            distinct_count := count(DISTINCT COLUMNS(*)),
            min_value := min(COLUMNS(*))::VARCHAR, max_value := max(COLUMNS(*))::VARCHAR)
        FROM {table}) ON COLUMNS(*))
    """ for table in ["shops", "reservations", "receipts"])


def query_size_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop_id: str = "00050",
    area: str = "東京都",
) -> DataFrame:
    """Write and analyse the shops and reservations tables, then compare estimated and actual query row counts.

    The statistics persist in the ``TableCatalog`` at ``bookings``, so later queries in any session from
    ``create_cbo_session`` can use them.
    """
    cbo_session = create_cbo_session(spark)
    catalog = TableCatalog(
        cbo_session, resolve_output_location(spark, out_dir, "bookings")
    )
    for name in ("shops", "reservations"):
        df = read_table(cbo_session, data_dir, name)
        catalog.create(name, df.schema, rows=df)
        catalog.analyze(name)
    shops_df = catalog.read("shops")
    reservations_df = catalog.read("reservations")
    queries = {
        "shops": shops_df,
        "reservations": reservations_df,
        "lookup": shops_df.filter(col("shop_id") == shop_id),
        "join": reservations_df.join(shops_df, "shop_id"),
        "area_join": reservations_df.join(
            shops_df.filter(col("area") == area), "shop_id"
        ),
    }
    count_dfs = [
        df.agg(lit(name), count("*"), lit(estimated_rows(df)).cast("long"))
        for name, df in queries.items()
    ]
    return rebind_to_session(
        spark,
        reduce(DataFrame.union, count_dfs).toDF(
            "query_name", "actual_rows", "estimated_rows"
        ),
    )


def order_filter_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selectivity of each order stage, shop and date, to assess layouts for data skipping."""
    columns = ["process_flg", "shop_id", "receive_date"]
    selectivity_df = compute_selectivities(
        read_deduplicated_feed(spark, data_dir, "order_heads", *columns), columns
    )
    return selectivity_df.withColumnRenamed("frequency", "order_count")


ORDER_FILTER_SELECTIVITY_SQL = """
    WITH once AS (
        SELECT DISTINCT order_id, process_flg, shop_id, receive_date::VARCHAR AS receive_date FROM order_heads)
    SELECT column_name, filter_value, count(*) AS order_count, count(*) / (SELECT count(*) FROM once) AS selectivity
    FROM (UNPIVOT once ON process_flg, shop_id, receive_date INTO NAME column_name VALUE filter_value)
    GROUP BY column_name, filter_value
"""


def approx_distinct_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the three largest tables, without shuffling their rows."""
    return _profile_tables(
        spark,
        data_dir,
        ["receipts", "order_heads", "order_receipts"],
        estimated_statistics,
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all 99 percentiles of the receipt prices in one pass, without sorting them."""
    percentiles_df = estimate_percentiles(
        read_table(spark, data_dir, "receipts"), "price"
    )
    return percentiles_df.withColumnRenamed("estimate", "price_estimate")


def approx_frequent_customers(
    spark: SparkSession, data_dir: str, min_support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find customers whose fraction of all receipts is at least ``min_support``. These hot keys would skew a join."""
    return find_frequent_values(
        read_table(spark, data_dir, "receipts"), "cust_id", min_support, error
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    profile_dfs = [
        profile_fn(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.union, profile_dfs)
