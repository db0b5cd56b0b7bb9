"""Receipt summaries, min/max lookups and rankings. The data is heavily skewed towards the walk-in account."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from rowfold.operators.extremes import (
    first_minus_last,
    first_per_group,
    rows_at_extreme,
    top_n_rows,
)
from rowfold.operators.inequalities import Inequality, with_match_aggregates
from rowfold.operators.median import FREQUENCY, exact_median, median_of_series
from rowfold.operators.ranking import Ranking, with_ranks
from rowfold.operators.series import Series
from rowfold.operators.totals import count_of
from rowfold.sources.datasets import read_table

BONUS_MULTIPLIER = Decimal("1.1")


def computed_value_filter(
    spark: SparkSession, data_dir: str, threshold: int = 100
) -> DataFrame:
    """Return receipts whose bonus rate would exceed ``threshold`` after a 10% increase.

    A predicate on a computed value cannot be pushed down to the scan, so it is rewritten to use the source column.
    """
    raised_rate = (
        (col("val") * lit(BONUS_MULTIPLIER)).cast("decimal(12,1)").alias("raised_val")
    )
    receipts_df = read_table(spark, data_dir, "receipts")
    return receipts_df.filter(
        col("val") > math.floor(threshold / BONUS_MULTIPLIER)
    ).select("cust_id", "seq", "val", raised_rate)


COMPUTED_VALUE_FILTER_SQL = """
    SELECT cust_id, seq, val, (val * 1.1)::DECIMAL(12, 1) AS raised_val FROM receipts WHERE raised_val > 100
"""


def first_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first receipt by sequence number, which need not start at 1."""
    return first_per_group(
        read_table(spark, data_dir, "receipts"), ["cust_id"], ["seq"]
    )


FIRST_RECEIPT_SQL = "FROM receipts QUALIFY seq = min(seq) OVER (PARTITION BY cust_id)"


def first_last_price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first receipt price minus their last receipt price."""
    return first_minus_last(
        read_table(spark, data_dir, "receipts"), ["cust_id"], ["seq"], "price", "diff"
    )


FIRST_LAST_PRICE_DIFF_SQL = """
    SELECT cust_id, first(price ORDER BY seq)::BIGINT - last(price ORDER BY seq) AS diff FROM receipts GROUP BY ALL
"""


def cheapest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lowest-priced receipts, including ties. Refunds count as negative prices."""
    receipts_df = read_table(spark, data_dir, "receipts").select(
        "cust_id", "seq", "price"
    )
    return rows_at_extreme(receipts_df, ["cust_id"], "price", F.min)


CHEAPEST_RECEIPTS_SQL = """
    SELECT cust_id, seq, price FROM receipts QUALIFY price = min(price) OVER (PARTITION BY cust_id)
"""


def top_receipts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` receipts by price with their ranks, breaking ties by ascending ``cust_id`` and ``seq``."""
    receipts_df = read_table(spark, data_dir, "receipts").select(
        "cust_id", "seq", "price"
    )
    return top_n_rows(receipts_df, n, [desc("price"), "cust_id", "seq"])


TOP_RECEIPTS_SQL = """
    SELECT (row_number() OVER (ORDER BY price DESC, cust_id, seq))::INT AS place, cust_id, seq, price
    FROM receipts QUALIFY place <= 10
"""


def receipt_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receipt's rank and dense rank by descending price."""
    receipts_df = read_table(spark, data_dir, "receipts").select(
        "cust_id", "seq", "price"
    )
    return with_ranks(
        receipts_df,
        Ranking("price", descending=True, rank="rnk", dense_rank="dense_rnk"),
    )


RECEIPT_PRICE_RANKS_SQL = """
    SELECT cust_id, seq, price, rank() OVER dearest AS rnk, dense_rank() OVER dearest AS dense_rnk
    FROM receipts WINDOW dearest AS (ORDER BY price DESC)
"""


def receipt_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all prices in one row, including the exact median, with a single scan of the receipts."""
    receipt_count = F.sum(FREQUENCY)
    total_price = F.sum(col("price") * col(FREQUENCY))
    aggs = [
        zeroifnull(receipt_count).alias("receipt_count"),
        total_price.alias("total_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (total_price / receipt_count).alias("mean_price"),
    ]
    return exact_median(
        read_table(spark, data_dir, "receipts"),
        "price",
        aggregates=aggs,
        name="median_price",
    )


RECEIPT_PRICE_MEDIAN_SQL = """
    SELECT count(*) AS receipt_count, sum(price)::BIGINT AS total_price, min(price) AS min_price,
           max(price) AS max_price, avg(price) AS mean_price, median(price::DOUBLE) AS median_price
    FROM receipts
"""


def customer_receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's receipts, with an exact median even for the walk-in account."""
    return median_of_series(
        Series.of(
            read_table(spark, data_dir, "receipts"), ["cust_id"], ["price", "seq"]
        ),
        count("*").alias("receipt_count"),
        count("val").alias("val_count"),
        F.sum("price").alias("total_price"),
        F.max("price").alias("max_price"),
        name="median_price",
    )


CUSTOMER_RECEIPT_SUMMARY_SQL = """
    SELECT cust_id, count(*) AS receipt_count, count(val) AS val_count, sum(price)::BIGINT AS total_price,
           max(price) AS max_price, median(price::DOUBLE) AS median_price
    FROM receipts GROUP BY ALL
"""


def receipt_earlier_dearer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, count the receipts across all customers with a lower sequence number and a higher price."""
    receipts_df = read_table(spark, data_dir, "receipts").select(
        "cust_id", "seq", "price"
    )
    conditions = [Inequality("seq", "<", "seq"), Inequality("price", ">", "price")]
    return with_match_aggregates(
        receipts_df, receipts_df, conditions, {"earlier_dearer": count_of()}
    )


RECEIPT_EARLIER_DEARER_COUNTS_SQL = """
    WITH alike AS (SELECT seq, price, count(*) AS n FROM receipts GROUP BY ALL),
    counted AS (
        SELECT own.seq, own.price, sum(other.n) AS n
        FROM alike AS own JOIN alike AS other ON other.seq < own.seq AND other.price > own.price GROUP BY ALL)
    SELECT cust_id, seq, price, ifnull(n, 0)::BIGINT AS earlier_dearer
    FROM receipts LEFT JOIN counted USING (seq, price)
"""
