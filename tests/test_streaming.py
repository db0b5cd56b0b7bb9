"""Tests that streaming results match batch results when queries stop, crash and restart between input files."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from rowfold.jobs.deliveries import late_delivery_orders
from rowfold.jobs.order_tables import order_mart_build
from rowfold.sources.datasets import read_table
from rowfold.sources.tables import StoredTable
from rowfold.streaming.feeds import read_feed
from rowfold.streaming.orders import (
    maintain_daily_area_orders,
    maintain_late_orders,
    maintain_order_mart,
)
from rowfold.streaming.scores import maintain_scores
from rowfold.streaming.sinks import STATE_STORE_SETTING, Sink
from rowfold.streaming.stocks import maintain_latest_trends
from tests.awkward_data import generate_edge_case_tables, write_rows
from tests.support import assert_matches_sql, assert_same_rows

TABLES = generate_edge_case_tables()


class StreamHarness:
    """Manages the source directories and sink table for a streaming query under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.sink = Sink(str(folder / "table"), partitions=3)

    def deliver(self, feed_name, rows):
        self.deliveries += 1
        staging_path = self.folder / feed_name / ".arriving"
        write_rows(staging_path, feed_name, rows)
        staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))

    def feed(self, name):
        return read_feed(self.spark, str(self.folder / name), name, files_per_batch=1)

    def finish(self, query):
        query.awaitTermination()
        return StoredTable(self.spark, self.sink.location).read()


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that fails a query just before or after a micro-batch write, forcing a replay on restart."""

    def run_with_failure(start_query, method_name, after_storing):
        original_write = getattr(StoredTable, method_name)

        def failing_write(*args, **kwargs):
            if after_storing:
                original_write(*args, **kwargs)
            raise RuntimeError("lost power")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost power"
        ):
            patch.setattr(StoredTable, method_name, failing_write)
            start_query().awaitTermination()

    return run_with_failure


def test_order_mart_stores_each_order_exactly_once(spark, site, crash, awkward_data):
    def start_query():
        return maintain_order_mart(site.feed("order_heads"), site.sink)

    headers = TABLES["order_heads"]
    site.deliver("order_heads", headers[::2])
    crash(start_query, "insert", after_storing=True)
    site.deliver("order_heads", headers)
    assert_same_rows(site.finish(start_query()), order_mart_build(spark, awkward_data))
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


@pytest.mark.parametrize("after_storing", [False, True])
def test_daily_counts_apply_each_batch_exactly_once(
    spark, site, crash, awkward_data, after_storing
):
    def start_query():
        shops_df = read_table(spark, awkward_data, "shops")
        return maintain_daily_area_orders(site.feed("order_heads"), shops_df, site.sink)

    headers = TABLES["order_heads"]
    site.deliver("order_heads", headers[::3])
    site.finish(start_query())
    site.deliver("order_heads", headers[1::3])
    crash(start_query, "overwrite", after_storing)
    site.deliver("order_heads", headers)
    expected_sql = """
        SELECT receive_date, area, count(DISTINCT order_id) AS order_count
        FROM order_heads LEFT JOIN shops USING (shop_id) GROUP BY ALL
    """
    assert_matches_sql(site.finish(start_query()), expected_sql, awkward_data)


def test_order_lines_can_arrive_before_or_after_header(
    spark, site, crash, awkward_data
):
    def start_query():
        return maintain_late_orders(
            site.feed("order_heads"), site.feed("order_receipts"), site.sink
        )

    headers = TABLES["order_heads"]
    lines = TABLES["order_receipts"]
    site.deliver("order_heads", [])
    site.deliver("order_receipts", lines[::2])
    assert site.finish(start_query()).isEmpty()
    site.deliver("order_heads", headers)
    crash(start_query, "upsert", after_storing=True)
    site.deliver("order_receipts", lines[1::2])
    assert_same_rows(
        site.finish(start_query()), late_delivery_orders(spark, awkward_data)
    )


def test_late_arriving_quote_can_change_latest_trend(site):
    def ingest(*quotes):
        site.deliver(
            "stocks",
            [
                (b, date(2013, 1, d), price, None, datetime(2014, 1, 1))
                for b, d, price in quotes
            ],
        )
        latest_df = site.finish(maintain_latest_trends(site.feed("stocks"), site.sink))
        return latest_df.selectExpr("brand", "day(sale_date)", "price", "trend")

    assert_same_rows(
        ingest(("A", 9, 50), ("A", 9, 50), ("B", 1, 5)),
        [("A", 9, 50, None), ("B", 1, 5, None)],
    )
    assert_same_rows(
        ingest(("A", 2, 40), ("A", 1, 99), ("B", 1, 5)),
        [("A", 9, 50, "↑"), ("B", 1, 5, None)],
    )
    assert_same_rows(
        ingest(("A", 5, 60), ("A", 9, 50)), [("A", 9, 50, "↓"), ("B", 1, 5, None)]
    )
    assert_same_rows(
        ingest(("A", 3, 0), ("B", 2, 5)), [("A", 9, 50, "↓"), ("B", 2, 5, "→")]
    )


def test_score_upserts_update_individual_columns_and_insert_new_students(
    spark, site, crash
):
    initial_df = spark.createDataFrame(
        [("old", 1, 2, 3), ("idle", 4, None, 6)],
        "student_id STRING, score_en INT, score_nl INT, score_mt INT",
    )

    def start_query():
        return maintain_scores(site.feed("score_rows"), initial_df, site.sink)

    site.deliver(
        "score_rows", [("old", "英語", None), ("new", "数学", 7), ("other", "理科", 8)]
    )
    crash(start_query, "upsert", after_storing=True)
    site.deliver("score_rows", [("old", "国語", 9), ("new", "英語", 10)])
    assert_same_rows(
        site.finish(start_query()),
        [("old", None, 9, 3), ("idle", 4, None, 6), ("new", 10, None, 7)],
    )


def test_query_with_trigger_interval_keeps_running(site):
    first, second = sorted(set(TABLES["order_heads"]), key=lambda row: row[0])[:2]
    site.deliver("order_heads", [first])
    query = maintain_order_mart(
        site.feed("order_heads"), replace(site.sink, every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        site.deliver("order_heads", [first, second])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(site.finish(query).select("order_id"), [first[:1], second[:1]])


def test_streaming_overwrites_leave_no_unused_directories(site):
    for day in (1, 2, 3):
        site.deliver(
            "stocks",
            [("A", date(2013, 1, day), 10 * day, None, datetime(2013, 1, day))],
        )
    latest_df = site.finish(
        maintain_latest_trends(site.feed("stocks"), replace(site.sink, kept_states=1))
    )
    assert_same_rows(latest_df.select("price", "previous_price"), [(30, 20)])
    assert StoredTable(site.spark, site.sink.location).unused_folders() == []
