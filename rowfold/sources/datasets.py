"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shops": (
        "shop_id STRING, shop_name STRING, rating INT, area STRING, co_cd STRING, emp_nbr INT, "
        "main_flg STRING, pcode STRING"
    ),
    "reservations": (
        "reserve_id BIGINT, shop_id STRING, reserve_name STRING, room_nbr BIGINT, start_date DATE, end_date DATE"
    ),
    "addresses": (
        "name STRING, phone_nbr STRING, address STRING, sex STRING, age INT, height DOUBLE, weight DOUBLE, book INT"
    ),
    "order_heads": (
        "order_id BIGINT, shop_id STRING, shop_name STRING, order_name STRING, order_date STRING, "
        "receive_date DATE, process_flg STRING, date_1 DATE, flg_1 STRING, date_2 DATE, flg_2 STRING, "
        "date_3 DATE, flg_3 STRING, logged_at TIMESTAMP_NTZ"
    ),
    "order_receipts": (
        "order_id BIGINT, order_receipt_id BIGINT, item_group STRING, delivery_date DATE, logged_at TIMESTAMP_NTZ"
    ),
    "receipts": "cust_id STRING, seq BIGINT, price INT, val INT",
    "stocks": "brand STRING, sale_date DATE, price INT, cumulative_sales BIGINT, logged_at TIMESTAMP_NTZ",
    "postal_codes": "pcode STRING, district_name STRING",
    "postal_history": "name STRING, pcode STRING, new_pcode STRING",
    "score_rows": "student_id STRING, subject STRING, score INT",
    "score_cols": "student_id STRING, score_en INT, score_nl INT, score_mt INT, class_id BIGINT, seq INT",
    "price_by_age": (
        "product_id STRING, price_year INT, low_age INT, high_age INT, item_name STRING, "
        "price_tax_ex INT, price_tax_in INT"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}

# Feeds may redeliver rows. Rows with the same values in these key columns are duplicates.
FEED_KEYS = {
    "reservations": ("reserve_id",),
    "order_heads": ("order_id",),
    "order_receipts": ("order_id", "order_receipt_id"),
    "stocks": ("brand", "sale_date"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_deduplicated_feed(
    spark: SparkSession, data_dir: str, feed: str, *columns: str
) -> DataFrame:
    """Read a feed's key columns and the given ``columns``, deduplicating redelivered rows.

    Duplicates are dropped map-side before the shuffle, and filters on the result are still pushed down to the scan.
    """
    return (
        read_table(spark, data_dir, feed).select(*FEED_KEYS[feed], *columns).distinct()
    )
