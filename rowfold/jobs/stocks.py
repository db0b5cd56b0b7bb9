"""Time series jobs over stock quotes. The previous quote is the latest earlier one by trading day, regardless of gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from rowfold.functions.branching import trend_direction
from rowfold.operators.asof import join_as_of
from rowfold.operators.constraints import Constraints
from rowfold.operators.inequalities import Inequality, with_first_match
from rowfold.operators.joins import attach
from rowfold.operators.measures import lag_row
from rowfold.operators.runs import streaks
from rowfold.operators.series import Series
from rowfold.operators.trends import ARROWS, decumulate, fill_calendar, with_trend
from rowfold.plans.workspace import materialize, resolve_output_location
from rowfold.sources.datasets import read_deduplicated_feed, read_table
from rowfold.sources.tables import StoredTable

QUOTE_KEY = ["brand", "sale_date"]
TREND_SCHEMA = "brand STRING, sale_date DATE, price INT, trend STRING"
TREND_CONSTRAINTS = Constraints(key=QUOTE_KEY, required=["price"])

TRENDS_SQL = """
    WITH quotes AS (SELECT DISTINCT * FROM stocks),
    moves AS (SELECT *, price::BIGINT - lag(price) OVER (PARTITION BY brand ORDER BY sale_date) AS move FROM quotes),
    trends AS (SELECT *, ['↓', '→', '↑'][2 + sign(move)] AS trend FROM moves)
"""


def stock_trend_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every quote with its trend arrow to a table that enforces primary key and NOT NULL constraints.

    The table is created on the first run. Each run atomically overwrites its contents.
    """
    trends = with_trend(_read_quote_series(spark, data_dir, "price"), "price")
    table = StoredTable(spark, resolve_output_location(spark, out_dir, "stock_trends"))
    return (
        table.create_if_missing(TREND_SCHEMA, TREND_CONSTRAINTS)
        .overwrite(trends)
        .read()
    )


STOCK_TREND_LOAD_SQL = f"{TRENDS_SQL} SELECT brand, sale_date, price, trend FROM trends"


def merge_quotes(table: StoredTable, incoming_quotes: DataFrame, load_id: int) -> None:
    """Upsert quotes into a trend table, creating it if needed, and correct trends affected by late-arriving quotes.

    Only brands with incoming quotes are recomputed, and only new or changed rows are written, tagged with
    ``load_id`` and the ``change`` type. Quotes whose key already exists must be exact duplicates and are ignored.
    """
    quotes = incoming_quotes.selectExpr(
        *QUOTE_KEY, "price", "string(NULL) AS stored_trend", "true AS arrived"
    )
    if table.exists():
        affected_brands = materialize(
            incoming_quotes.select("brand").distinct(), "arriving-brands"
        )
        existing_quotes = attach(table.read(), affected_brands, ["brand"], "left_semi")
        quotes = quotes.union(
            existing_quotes.select(*QUOTE_KEY, "price", "trend", lit(False))
        )
    else:
        table.create(f"{TREND_SCHEMA}, load_id INT, change STRING", TREND_CONSTRAINTS)
    # An incoming duplicate sorts immediately after the existing row and is dropped because its sale_date matches.
    changes = (
        Series.of_feed(quotes, ["brand"], ["sale_date", "arrived"])
        .add(before=lag_row("sale_date", "price"))
        .rows.filter("before.sale_date IS DISTINCT FROM sale_date")
        .withColumn("trend", trend_direction(col("price"), col("before.price"), ARROWS))
        .filter("arrived OR trend IS DISTINCT FROM stored_trend")
        .select(
            *QUOTE_KEY,
            "price",
            "trend",
            lit(load_id),
            expr("if(arrived, 'inserted', 'updated')"),
        )
    )
    table.upsert(changes)


def stock_trend_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: date = date(2014, 1, 1),
) -> DataFrame:
    """Load quotes logged before a cutoff date, upsert the rest, and report how the second load affected each row."""
    feed = read_table(spark, data_dir, "stocks")
    in_first_load = col("logged_at") < lit(second_load_from).cast("timestamp_ntz")
    table = StoredTable(
        spark, resolve_output_location(spark, out_dir, "stock_trend_history")
    )
    merge_quotes(table, feed.filter(in_first_load), load_id=1)
    merge_quotes(table, feed.filter(~in_first_load), load_id=2)
    return table.read().selectExpr(
        *QUOTE_KEY, "price", "trend", "if(load_id = 2, change, 'kept') AS last_change"
    )


STOCK_TREND_INCREMENTAL_SQL = f"""
    {TRENDS_SQL},
    first_load AS (
        SELECT brand, sale_date, price::BIGINT - lag(price) OVER (PARTITION BY brand ORDER BY sale_date) AS first_move
        FROM quotes WHERE logged_at < TIMESTAMP '2014-01-01')
    SELECT brand, sale_date, price, trend, CASE
        WHEN logged_at >= TIMESTAMP '2014-01-01' THEN 'inserted'
        WHEN sign(move) IS DISTINCT FROM sign(first_move) THEN 'updated' ELSE 'kept' END AS last_change
    FROM trends LEFT JOIN first_load USING (brand, sale_date)
"""


def stock_trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each brand's streaks of consecutive rising, flat or falling prices, with the net price change of each."""
    return streaks(_read_quote_series(spark, data_dir, "price"), "price").selectExpr(
        "brand",
        "run_start AS start_date",
        "run_end AS end_date",
        "trend",
        "row_count AS quote_count",
        "bigint(last_value) - value_before AS price_change",
    )


STOCK_TREND_STREAKS_SQL = f"""
    {TRENDS_SQL},
    turns AS (
        SELECT *, trend IS DISTINCT FROM lag(trend) OVER (PARTITION BY brand ORDER BY sale_date) AS turned FROM trends),
    runs AS (
        SELECT *, max(sale_date) FILTER (turned) OVER (PARTITION BY brand ORDER BY sale_date) AS start_date FROM turns)
    SELECT brand, start_date, max(sale_date) AS end_date, trend, count(*) AS quote_count,
           sum(move)::BIGINT AS price_change
    FROM runs WHERE trend IS NOT NULL GROUP BY ALL
"""


def stock_sales_decumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the shares sold between quotes from cumulative totals. Downward corrections yield negative values."""
    period_sales = decumulate(
        _read_quote_series(spark, data_dir, "cumulative_sales"),
        "cumulative_sales",
        "period_sales",
    )
    return period_sales.drop("cumulative_sales")


STOCK_SALES_DECUMULATE_SQL = """
    SELECT brand, sale_date, cumulative_sales - ifnull(total_before, 0) AS period_sales
    FROM (SELECT *, lag(cumulative_sales) OVER (PARTITION BY brand ORDER BY sale_date) AS total_before
          FROM (SELECT DISTINCT * FROM stocks))
"""


def stock_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each brand's price for every calendar day from its first quote to its last."""
    daily_prices = fill_calendar(
        _read_quote_series(spark, data_dir, "price"), "calendar_date"
    )
    return daily_prices.selectExpr(
        "brand", "calendar_date", "sale_date AS quote_date", "price"
    )


STOCK_DAILY_FILL_SQL = """
    WITH calendar AS (
        SELECT brand, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS calendar_date
        FROM stocks GROUP BY brand)
    SELECT calendar.brand, calendar_date, sale_date AS quote_date, price
    FROM calendar ASOF JOIN stocks ON calendar.brand = stocks.brand AND calendar_date >= sale_date
"""


def order_prior_stock_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to the latest quote for its shop's parent company, strictly before the receive date."""
    orders = (
        read_table(spark, data_dir, "order_heads")
        .join(read_table(spark, data_dir, "shops"), "shop_id", "left")
        .selectExpr("order_id", "co_cd", "receive_date AS day")
    )
    quotes = read_table(spark, data_dir, "stocks").selectExpr(
        "brand AS co_cd", "sale_date AS day", "price"
    )
    joined = join_as_of(
        orders, quotes.withColumn("quote_date", col("day")), ["co_cd"], "day"
    )
    return joined.select("order_id", "co_cd", "quote_date", "price").distinct()


ORDER_PRIOR_STOCK_PRICE_SQL = """
    SELECT order_id, co_cd, sale_date AS quote_date, price
    FROM (SELECT DISTINCT order_id, co_cd, receive_date FROM order_heads LEFT JOIN shops USING (shop_id))
    ASOF LEFT JOIN stocks ON co_cd = brand AND receive_date > sale_date
"""


def stock_next_higher_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quote, add the date and price of the brand's next higher quote and the number of days until it.

    All three columns are null if no later quote has a higher price.
    """
    quotes = materialize(
        read_deduplicated_feed(spark, data_dir, "stocks", "price"), "quotes"
    )
    join_conditions = [
        Inequality("sale_date", ">", "sale_date"),
        Inequality("price", ">", "price"),
    ]
    output_cols = {"higher_date": "sale_date", "higher_price": "price"}
    joined = with_first_match(
        quotes, quotes, join_conditions, ["sale_date"], output_cols, on=["brand"]
    )
    return joined.withColumn("waiting_days", datediff("higher_date", "sale_date"))


STOCK_NEXT_HIGHER_QUOTE_SQL = """
    WITH quotes AS (SELECT DISTINCT brand, sale_date, price FROM stocks)
    SELECT own.*, min(other.sale_date) AS higher_date, arg_min(other.price, other.sale_date) AS higher_price,
           (min(other.sale_date) - own.sale_date)::INT AS waiting_days
    FROM quotes AS own LEFT JOIN quotes AS other
      ON other.brand = own.brand AND other.sale_date > own.sale_date AND other.price > own.price
    GROUP BY own.brand, own.sale_date, own.price
"""


def _read_quote_series(spark: SparkSession, data_dir: str, value_col: str) -> Series:
    return Series.of_feed(
        read_table(spark, data_dir, "stocks").select(*QUOTE_KEY, value_col),
        ["brand"],
        ["sale_date"],
    )
