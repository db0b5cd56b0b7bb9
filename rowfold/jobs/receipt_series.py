"""Jobs over each customer's receipts in purchase order. The walk-in account is a hot key, too large for one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, lit

from rowfold.operators.frames import with_bounded_window
from rowfold.operators.measures import (
    lead_row,
    lag_row,
    row_number,
    running_min,
    running_sum,
    series_size,
)
from rowfold.operators.runs import find_islands
from rowfold.operators.series import Series
from rowfold.operators.trends import fill_forward, fill_from_first, suppress_repeats
from rowfold.plans.workspace import resolve_output_location
from rowfold.sources.datasets import read_table
from rowfold.sources.working_copies import WorkingCopy

PURCHASES_SQL = "FROM receipts WINDOW purchases AS (PARTITION BY cust_id ORDER BY seq)"


def receipt_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row number and ascending and descending per-customer row numbers, in one shuffle."""
    receipts_df = read_table(spark, data_dir, "receipts").select("cust_id", "seq")
    series = (
        Series.of(receipts_df, [], ["cust_id", "seq"])
        .add(row_no=row_number())
        .per("cust_id")
        .add(from_first=row_number(), purchases=series_size())
    )
    return series.rows.withColumn("from_last", expr("purchases - from_first + 1")).drop(
        "purchases"
    )


RECEIPT_ROW_NUMBERS_SQL = f"""
    SELECT cust_id, seq, row_number() OVER (ORDER BY cust_id, seq) AS row_no, row_number() OVER purchases AS from_first,
           row_number() OVER (PARTITION BY cust_id ORDER BY seq DESC) AS from_last
    {PURCHASES_SQL}
"""


def receipt_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer and table row counts, and the customer's running total and minimum price, to each receipt."""
    receipts_df = read_table(spark, data_dir, "receipts")
    row_count = receipts_df.count()
    series = Series.of(receipts_df, ["cust_id"], ["seq"], row_count=row_count).add(
        customer_rows=series_size(),
        running_total=running_sum("price"),
        running_min=running_min("price"),
    )
    row_count_col = lit(row_count).cast("long").alias("all_rows")
    return series.rows.select(
        "cust_id", "seq", "customer_rows", row_count_col, "running_total", "running_min"
    )


RECEIPT_RUNNING_TOTALS_SQL = f"""
    SELECT cust_id, seq, count(*) OVER (PARTITION BY cust_id) AS customer_rows, count(*) OVER () AS all_rows,
           (sum(price) OVER purchases)::BIGINT AS running_total, min(price) OVER purchases AS running_min
    {PURCHASES_SQL}
"""


def receipt_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt with the customer's previous and next receipt, regardless of gaps in ``seq``."""
    series = _read_purchase_series(spark, data_dir).add(
        before=lag_row("seq", "price"), after=lead_row("seq", "price")
    )
    return series.rows.selectExpr(
        "cust_id",
        "seq",
        "price",
        "before.seq AS pre_seq",
        "before.price AS pre_price",
        "after.seq AS next_seq",
        "after.price AS next_price",
    )


RECEIPT_NEIGHBOURS_SQL = f"""
    SELECT cust_id, seq, price, lag(seq) OVER purchases AS pre_seq, lag(price) OVER purchases AS pre_price,
           lead(seq) OVER purchases AS next_seq, lead(price) OVER purchases AS next_price
    {PURCHASES_SQL}
"""


def receipt_moving_frames(
    spark: SparkSession, data_dir: str, window_size: int = 3
) -> DataFrame:
    """Add the lagged price, the mean of the preceding prices and the maximum of the following prices.

    ``window_size`` sets the lag offset and the number of rows in each frame. Both frames exclude the current row.
    """
    windowed_df = with_bounded_window(
        _read_purchase_series(spark, data_dir),
        lambda window: {
            "earlier_price": lag("price", window_size).over(window),
            "recent_mean": avg("price").over(window.rowsBetween(-window_size, -1)),
            "upcoming_max": F.max("price").over(window.rowsBetween(1, window_size)),
        },
        back=window_size,
        ahead=window_size,
    )
    return windowed_df.drop("val")


RECEIPT_MOVING_FRAMES_SQL = f"""
    SELECT cust_id, seq, price, lag(price, 3) OVER purchases AS earlier_price,
           avg(price) OVER (purchases ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent_mean,
           max(price) OVER (purchases ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS upcoming_max
    {PURCHASES_SQL}
"""


def receipt_seq_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's islands of consecutive sequence numbers. Multiple islands indicate missing receipts."""
    return find_islands(_read_purchase_series(spark, data_dir)).toDF(
        "cust_id", "start_seq", "end_seq"
    )


RECEIPT_SEQ_ISLANDS_SQL = f"""
    WITH marked AS (SELECT cust_id, seq, seq - 1 IS DISTINCT FROM lag(seq) OVER purchases AS opens {PURCHASES_SQL}),
    runs AS (SELECT *, max(seq) FILTER (opens) OVER (PARTITION BY cust_id ORDER BY seq) AS start_seq FROM marked)
    SELECT cust_id, start_seq, max(seq) AS end_seq FROM runs GROUP BY ALL
"""


def omitted_value_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forward-fill bonus rates, which tills omit when unchanged; write and return the receipts."""
    return _update_bonus_rates(
        WorkingCopy(spark, data_dir, out_dir, "receipts"), fill_forward
    )


OMITTED_VALUE_FILL_SQL = f"SELECT * REPLACE (last_value(val IGNORE NULLS) OVER purchases AS val) {PURCHASES_SQL}"


def omitted_value_fill_from_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill later null bonus rates with the customer's first non-null rate; write and return the receipts."""
    return _update_bonus_rates(
        WorkingCopy(spark, data_dir, out_dir, "receipts"), fill_from_first
    )


OMITTED_VALUE_FILL_FROM_FIRST_SQL = f"""
    SELECT * REPLACE (coalesce(val, first_value(val IGNORE NULLS) OVER purchases) AS val) {PURCHASES_SQL}
"""


def repeated_value_suppress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Null out bonus rates that match the customer's previous receipt; write and return the receipts."""
    return _update_bonus_rates(
        WorkingCopy(spark, data_dir, out_dir, "receipts"), suppress_repeats
    )


REPEATED_VALUE_SUPPRESS_SQL = f"""
    SELECT * REPLACE (if(val = lag(val) OVER purchases, NULL, val) AS val) {PURCHASES_SQL}
"""


def unpaid_receipt_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete receipts with a price of 0 or less; write and return the remaining receipts."""
    return WorkingCopy(spark, data_dir, out_dir, "receipts").delete(col("price") <= 0)


UNPAID_RECEIPT_DELETE_SQL = "FROM receipts WHERE price > 0"


def receipt_successive_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete unpaid receipts without losing bonus rates recorded only on them; write and return the rest.

    The table is initialised from the source if it does not exist. Three jobs then run in sequence, each reading
    the previous job's output: forward-fill the rates, delete unpaid receipts, and null out repeated rates again.
    """
    out_dir = out_dir or resolve_output_location(spark, None, "receipt-changes")
    working_copy = WorkingCopy(spark, data_dir, out_dir, "receipts")
    if not working_copy.table.exists():
        working_copy.replace(working_copy.read())
    omitted_value_fill(spark, data_dir, out_dir)
    unpaid_receipt_delete(spark, data_dir, out_dir)
    return repeated_value_suppress(spark, data_dir, out_dir)


RECEIPT_SUCCESSIVE_CHANGES_SQL = f"""
    SELECT * REPLACE (nullif(val, lag(val) OVER (PARTITION BY cust_id ORDER BY seq)) AS val)
    FROM ({OMITTED_VALUE_FILL_SQL}) WHERE price > 0
"""


def _update_bonus_rates(
    working_copy: WorkingCopy, transform_fn: Callable[[Series, str], DataFrame]
) -> DataFrame:
    return working_copy.replace(
        transform_fn(Series.of(working_copy.read(), ["cust_id"], ["seq"]), "val")
    )


def _read_purchase_series(spark: SparkSession, data_dir: str) -> Series:
    return Series.of(read_table(spark, data_dir, "receipts"), ["cust_id"], ["seq"])
