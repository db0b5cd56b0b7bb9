"""Test jobs on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from rowfold.jobs import (
    address_books,
    deliveries,
    order_tables,
    people,
    postal,
    quality,
    scores,
    seeding,
    stocks,
)
from rowfold.jobs.order_corrections import (
    order_month_corrections,
    order_month_tidy,
    order_stage_delete,
)
from rowfold.jobs.order_database import order_tables_lifecycle
from rowfold.jobs.order_search import order_enquiries
from rowfold.jobs.order_summaries import order_summary_refresh
from rowfold.jobs.orders import order_arrival_rates
from rowfold.jobs.receipt_series import (
    receipt_successive_changes,
    unpaid_receipt_delete,
)
from rowfold.jobs.receipts import receipt_earlier_dearer_counts
from rowfold.jobs.scripts import stored_view_reopen
from rowfold.operators.constraints import Constraints
from rowfold.sources.datasets import SCHEMAS
from rowfold.sources.literal_rows import Insert, append_literal_rows
from rowfold.sources.tables import StoredTable
from tests.awkward_data import write_tables
from tests.support import assert_same_rows, get_parquet_mtimes


@pytest.fixture
def data_of(tmp_path):
    """Return a function that writes tables, each given as column names followed by rows. Omitted columns are null."""

    def write(**tables):
        rows_by_table = {}
        for name, (columns, *rows) in tables.items():
            schema_cols = [column.split()[0] for column in SCHEMAS[name].split(",")]
            rows_by_table[name] = [
                tuple(
                    map(dict(zip(columns.split(), row, strict=True)).get, schema_cols)
                )
                for row in rows
            ]
        return write_tables(tmp_path / "data", rows_by_table)

    return write


def test_shop_delivery_scorecard(spark, data_of):
    orders = [(1, "a", "2012/2/27"), (2, "a", "2012-03-01"), (3, "b", "2012/2/27")]
    orders += [(4, "b", "soon"), (5, "c", "2012/3/1")]
    deliveries_in_march = [
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 30),
        (5, 3),
        (9, 30),
    ]
    data_dir = data_of(
        shops=[
            "shop_id area",
            ("a", "north"),
            ("b", "north"),
            ("c", "north"),
            ("d", None),
        ],
        order_heads=["order_id shop_id order_date", *orders, orders[0]],
        order_receipts=[
            "order_id delivery_date",
            *[(order_id, date(2012, 3, day)) for order_id, day in deliveries_in_march],
        ],
    )
    assert_same_rows(
        deliveries.shop_delivery_scorecard(spark, data_dir),
        [
            ("a", "north", 2, 1, 2.5, 1),
            ("b", "north", 1, 1, 3.0, 1),
            ("c", "north", 1, 0, 2.0, 3),
            ("d", None, 0, 0, None, 1),
        ],
    )


def test_late_arriving_quote_updates_only_next_trend(spark, data_of):
    early = datetime(2013, 12, 31, 23, 59)
    late = datetime(2014, 1, 1)
    quotes = [
        (1, 10, early),
        (2, 30, late),
        (3, 20, early),
        (4, 21, late),
        (5, 25, early),
        (6, 25, early),
    ]
    data_dir = data_of(
        stocks=[
            "brand sale_date price logged_at",
            *[("k", date(2013, 5, day), *fields) for day, *fields in quotes * 2],
        ]
    )
    assert_same_rows(
        stocks.stock_trend_incremental(spark, data_dir).selectExpr(
            "day(sale_date)", "price", "trend", "last_change"
        ),
        [
            (1, 10, None, "kept"),
            (2, 30, "↑", "inserted"),
            (3, 20, "↓", "updated"),
            (4, 21, "↑", "inserted"),
            (5, 25, "↑", "kept"),
            (6, 25, "→", "kept"),
        ],
    )


def test_relocation_flows_exclude_cyclic_and_broken_chains(spark, data_of):
    moves = {
        "long": [("1000001", "5000001"), ("5000001", "2000001"), ("2000001", None)],
        "forked": [("1000002", "2000002"), ("3000001", "2000002"), ("2000002", None)],
        "settled": [("1000001", None)],
        "circling": [("7", "9"), ("9", "8"), ("8", "9")],
        "lost": [("1000001", "2000001")],
    }
    data_dir = data_of(
        postal_history=[
            "name pcode new_pcode",
            *[(name, *link) for name in moves for link in moves[name]],
        ]
    )
    assert_same_rows(
        postal.relocation_flows(spark, data_dir),
        [("100", "200", 2, 2), ("300", "200", 1, 1)],
    )
    assert_same_rows(
        postal.address_chain_faults(spark, data_dir).select(
            "pcode", "fault", "fault_pcode"
        ),
        [
            ("7", "into_cycle", "8"),
            ("8", "on_cycle", "8"),
            ("9", "on_cycle", "8"),
            ("1000001", "broken", "2000001"),
        ],
    )


def test_yearly_trends_compare_with_previous_available_year(spark, data_of):
    shop_years = [
        ("a", 2001),
        ("a", 2002),
        ("b", 2002),
        ("a", 2005),
        ("a", 2005),
        ("b", 2006),
        ("c", 2002),
        ("gone", 2002),
    ]
    orders = [
        (order_id, shop_id, date(year, 6, 1))
        for order_id, (shop_id, year) in enumerate(shop_years)
    ]
    data_dir = data_of(
        shops=["shop_id co_cd", ("a", "K"), ("b", "K"), ("c", "L")],
        order_heads=["order_id shop_id receive_date", *orders, orders[0]],
    )
    assert_same_rows(
        order_tables.company_year_trend_load(spark, data_dir),
        [
            ("K", 2001, 1, None),
            ("K", 2002, 2, "+"),
            ("K", 2005, 2, "="),
            ("K", 2006, 1, "-"),
            ("L", 2002, 1, None),
        ],
    )


def test_filter_conditions_treat_null_as_unknown(spark, data_of):
    entries = [
        ("a", "1", "東京都", 30, 160.0),
        ("b", None, "千葉県", 29, None),
        ("c", "1", None, 30, None),
    ]
    data_dir = data_of(
        addresses=[
            "name phone_nbr address age height",
            *entries,
            ("d", "", "三重県", None, 1.0),
        ]
    )
    matched_rules = {
        "a": "at_least both either listed pair",
        "b": "equal unequal listed no_phone pair",
        "c": "at_least either",
    }
    expected = [
        ("unequal", "d"),
        *[
            (rule, name)
            for name, rules in matched_rules.items()
            for rule in rules.split()
        ],
    ]
    assert_same_rows(
        people.address_condition_filters(spark, data_dir).select("rule_name", "name"),
        expected,
    )


def test_seed_load_assigns_one_outcome_per_row(spark, data_of):
    entries = [
        ("a", "x", "1", 1, 1),
        ("a", "y", "1", 1, 1),
        ("a", None, "other", 1, 1),
        ("a", "x", "other", 1, 2),
    ]
    data_dir = data_of(
        shops=["shop_id shop_name", ("1", "あ" * 64), ("2", "あ" * 65)],
        reservations=["reserve_id", (1,), (1,), (1,), (2,)],
        addresses=[
            "name address sex age book",
            *entries,
            ("a", "x", "1", 1, 2),
            ("", "", "", 0, 2),
        ],
    )
    outcomes = {
        "shops": {"loaded": 1, "too_long": 1},
        "reservations": {"loaded": 2, "repeated_key": 2},
        "address": {"loaded": 1, "repeated_key": 1, "missing_value": 1},
        "address2": {"loaded": 2, "too_long": 1},
    }
    expected = [
        (name, *outcome)
        for name, counts in outcomes.items()
        for outcome in counts.items()
    ]
    assert_same_rows(seeding.seed_database_load(spark, data_dir), expected)


def test_table_link_audit_reports_referential_integrity_counts(spark, data_of):
    reservations = [(1, "a"), (1, "a"), (2, "a"), (3, ""), (4, "A"), (5, None)]
    data_dir = data_of(
        shops=["shop_id", ("a",), ("",), ("b",)],
        reservations=["reserve_id shop_id", *reservations],
    )
    audits = {
        row.child_table: tuple(row[2:])
        for row in quality.table_link_audit(spark, data_dir).collect()
    }
    assert audits["reservations"] == (1, 1, 3, 1, 2) and audits["order_heads"] == (
        0,
        0,
        0,
        3,
        0,
    )
    assert audits["score_rows"] == (0, 0, 0, 0, 0) and len(audits) == 6


def test_update_does_not_restore_deleted_rows(spark, data_of, tmp_path):
    data_dir = data_of(
        addresses=[
            "name address age",
            ("a", "千葉県", 9),
            ("b", "東京都", 19),
            ("c", None, 40),
        ]
    )
    address_books.address_delete_where(spark, data_dir, str(tmp_path))
    updated_df = address_books.address_update_where(spark, data_dir, str(tmp_path))
    assert_same_rows(updated_df.select("name", "age"), [("b", 20), ("c", 40)])


def test_renumbering_preserves_merged_scores(spark, data_of, tmp_path):
    data_dir = data_of(
        score_cols=["student_id score_en class_id seq", ("s", 1, 7, 9), ("t", 2, 7, 9)],
        score_rows=["student_id subject score", ("t", "英語", 80)],
    )
    scores.score_cols_merge(spark, data_dir, str(tmp_path))
    renumbered_df = scores.class_seq_update(spark, data_dir, str(tmp_path))
    assert_same_rows(renumbered_df, [("s", 1, None, None, 7, 1), ("t", 80, 0, 0, 7, 2)])


def test_deleting_receipts_preserves_forward_filled_rates(spark, data_of, tmp_path):
    receipts = [("c", 1, 0, 5), ("c", 2, 9, None), ("c", 5, -1, 7), ("c", 6, 9, 5)]
    data_dir = data_of(receipts=["cust_id seq price val", *receipts])
    for _ in range(2):
        assert_same_rows(
            receipt_successive_changes(spark, data_dir, str(tmp_path)),
            [("c", 2, 9, 5), ("c", 6, 9, None)],
        )


def test_literal_inserts_are_atomic(spark, tmp_path):
    existing_df = spark.createDataFrame(
        [("fern", None, "old"), ("fern", 1, "twin")],
        "tag STRING, height INT, note STRING",
    )
    table = StoredTable(spark, str(tmp_path))
    table.create(
        existing_df.schema,
        Constraints(["tag"], ["height"]),
        rows=existing_df,
        check_rows=False,
    )
    inserts = [
        Insert([("moss", 1, "by position")]),
        Insert([("oak", 9, None), ("fern", 2, None)]),
        Insert([("elm",)], ["tag"]),
        Insert([("yew", 1, None), ("yew", 2, None)]),
        Insert([(3, "ivy"), (4, "Moss")], ["height", "tag"]),
    ]
    rejections = append_literal_rows(table, inserts)
    assert [rejection[:2] for rejection in rejections] == [
        (2, "repeated_key"),
        (3, "missing_value"),
        (4, "repeated_key"),
    ]
    assert_same_rows(
        table.read(),
        [
            *existing_df.collect(),
            ("moss", 1, "by position"),
            ("ivy", 3, None),
            ("Moss", 4, None),
        ],
    )
    assert not table.unused_folders()


def test_corrections_rewrite_only_affected_partitions_and_rerun_is_noop(
    spark, data_of, tmp_path
):
    orders = [
        (1, 8, "4"),
        (2, 10, "4"),
        (3, 10, "1"),
        (4, 11, "1"),
        (5, 11, "4"),
        (6, 11, "2"),
        (7, 12, "1"),
    ]
    delivery_months = [(1, 7), (4, 9), (4, 12), (5, 12), (7, 10), (9, 1)]
    data_dir = data_of(
        order_heads=[
            "order_id receive_date process_flg",
            *[
                (order_id, date(2013, month, 15), flag)
                for order_id, month, flag in orders * 2
            ],
        ],
        order_receipts=[
            "order_id delivery_date",
            *[(order_id, date(2013, month, 1)) for order_id, month in delivery_months],
        ],
    )
    out_dir = tmp_path / "out"
    result_df = order_month_corrections(spark, data_dir, str(out_dir)).selectExpr(
        "order_id", "month(receive_date)", "process_flg"
    )
    assert_same_rows(
        result_df,
        [
            (1, 8, "4"),
            (2, 10, "5"),
            (4, 9, "1"),
            (5, 11, "4"),
            (6, 11, "2"),
            (7, 12, "1"),
        ],
    )
    mtimes = get_parquet_mtimes(out_dir)
    assert sorted(int(file.parent.name[-2:]) for file in mtimes) == [
        8,
        9,
        10,
        10,
        10,
        11,
        11,
        12,
    ]
    assert (
        order_month_corrections(spark, data_dir, str(out_dir)).count() == 6
        and get_parquet_mtimes(out_dir) == mtimes
    )
    remaining_df = order_stage_delete(
        spark, data_dir, str(out_dir), month=date(2013, 9, 30)
    )
    assert_same_rows(remaining_df.select("order_id"), zip([1, 2, 5, 6, 7]))


def test_order_line_is_counted_only_after_its_order_is_appended(
    spark, data_of, tmp_path
):
    early = datetime(2013, 10, 31, 23, 59)
    late = datetime(2013, 11, 1)
    old_date = date(2012, 12, 31)
    new_date = date(2013, 1, 1)
    lines = [
        (1, 1, old_date, early),
        (1, 2, new_date, late),
        (2, 1, new_date, early),
        (2, 1, new_date, early),
        (9, 1, new_date, early),
    ]
    data_dir = data_of(
        order_heads=[
            "order_id shop_id logged_at",
            (1, "a", early),
            (1, "a", early),
            (2, "a", late),
            (3, "b", late),
        ],
        order_receipts=["order_id order_receipt_id delivery_date logged_at", *lines],
    )
    line_counts = {"appended": 3, "emptied": 0, "reloaded": 2}
    expected = [
        row
        for step, count in line_counts.items()
        for row in [(step, "a", 2, count), (step, "b", 1, 0)]
    ]
    assert_same_rows(
        order_tables_lifecycle(spark, data_dir, str(tmp_path / "out")),
        [("loaded", "a", 1, 1), *expected],
    )


def test_order_enquiries_reuse_stored_tables_for_new_queries(spark, data_of, tmp_path):
    orders = [
        (50, "00050", date(2013, 11, 3)),
        (2, "x", date(2013, 11, 4)),
        (3, "y", date(2013, 10, 28)),
    ]
    data_dir = data_of(
        shops=["shop_id co_cd", ("00050", "K"), ("x", "K"), ("y", "k")],
        order_heads=["order_id shop_id receive_date", *orders * 2],
        order_receipts=[
            "order_id order_receipt_id",
            (50, 1),
            (50, 1),
            (2, 1),
            (2, 2),
            (9, 1),
        ],
    )
    columns = ["enquiry", "order_id", "order_receipt_id"]
    out_dir = str(tmp_path / "out")
    company_rows = [("company", 50, 1), ("company", 2, 1), ("company", 2, 2)]
    expected = [("order", 50, 1), ("week", 50, 1), ("week", 3, None), *company_rows]
    assert_same_rows(
        order_enquiries(spark, data_dir, out_dir).select(*columns), expected
    )
    mtimes = get_parquet_mtimes(out_dir)
    day = date(2013, 11, 4)
    second_run_df = order_enquiries(
        spark, data_dir, out_dir, [3, 9], day, day, "unknown", store=False
    )
    assert_same_rows(
        second_run_df.select(*columns),
        [("order", 3, None), ("week", 2, 1), ("week", 2, 2)],
    )
    assert get_parquet_mtimes(out_dir) == mtimes


def test_counts_only_strictly_earlier_receipts_with_strictly_higher_price(
    spark, data_of
):
    expected = [
        ("a", 1, 9, 0),
        ("b", 1, 9, 0),
        ("c", 1, 2, 0),
        ("a", 2, 9, 0),
        ("b", 2, 2, 2),
        ("a", 7, -1, 5),
    ]
    data_dir = data_of(receipts=["cust_id seq price", *[row[:3] for row in expected]])
    assert_same_rows(receipt_earlier_dearer_counts(spark, data_dir), expected)


def test_same_day_orders_share_cumulative_line_counts(spark, data_of):
    orders = [(1, "a", 1), (2, "a", 2), (3, "a", 2), (4, "b", 2), (5, "b", 9)]
    data_dir = data_of(
        order_heads=[
            "order_id shop_id receive_date",
            *[
                (order_id, shop_id, date(2013, 5, day))
                for order_id, shop_id, day in orders * 2
            ],
        ],
        order_receipts=[
            "order_id order_receipt_id",
            (2, 1),
            (2, 1),
            (2, 2),
            (3, 1),
            (4, 1),
            (9, 1),
        ],
    )
    expected = [(1, 0, 0, 0), (2, 2, 3, 4), (3, 1, 3, 4), (4, 1, 1, 4), (5, 0, 1, 4)]
    assert_same_rows(
        deliveries.order_lines_to_date(spark, data_dir).drop("shop_id", "receive_date"),
        expected,
    )


def test_each_access_path_finds_loaded_and_appended_orders(spark, data_of):
    day = date(2013, 11, 1)
    early = datetime(2013, 10, 31)
    late = datetime(2013, 11, 1)
    data_dir = data_of(
        order_heads=[
            "order_id shop_id shop_name process_flg date_1 flg_1 date_3 flg_3 logged_at",
            *[(1, "00050", "北佐世保店", "4", day, "T", day, "F", early)] * 2,
            (2, "00050", "佐世", "5", day, "F", day, "T", late),
        ]
    )
    expected = [
        ("slot_1", 1),
        ("slot_3", 2),
        ("stage", 2),
        ("shop", 1),
        ("shop", 2),
        ("shop_name", 1),
    ]
    assert_same_rows(
        order_tables.order_access_paths(spark, data_dir).drop("receive_date"), expected
    )


def test_reopened_view_reflects_appends_and_deletes(spark, data_of):
    entries = [
        ("東京都", 1),
        ("東京都", 2),
        ("千葉県", 1),
        ("千葉県", 2),
        ("千葉県 ", 2),
        (None, 3),
    ]
    counts_df = stored_view_reopen(spark, data_of(addresses=["address book", *entries]))
    assert_same_rows(counts_df, [("東京都", 2), ("千葉県 ", 1), (None, 1)])


def test_receipts_without_a_positive_price_are_deleted(spark, data_of):
    data_dir = data_of(
        receipts=[
            "cust_id seq price val",
            ("a", 1, 0, 5),
            ("a", 2, 1, None),
            ("b", 1, -3, 2),
        ]
    )
    assert_same_rows(unpaid_receipt_delete(spark, data_dir), [("a", 2, 1, None)])


def test_summary_refresh_deduplicates_replayed_order_lines(spark, data_of, tmp_path):
    columns = "order_id order_receipt_id delivery_date logged_at"
    out_dir = str(tmp_path / "out")
    early = datetime(2013, 10, 1)
    late = datetime(2013, 12, 1)
    latest = datetime(2013, 12, 1, microsecond=1)
    jan_1, jan_2, jan_3 = (date(2014, 1, day) for day in (1, 2, 3))
    lines = [
        (1, 1, jan_2, early),
        (1, 1, jan_2, early),
        (1, 2, jan_3, late),
        (2, 1, jan_1, late),
    ]
    summary_df = order_summary_refresh(
        spark, data_of(order_receipts=[columns, *lines]), out_dir
    )
    assert_same_rows(summary_df, [(1, 2, jan_2, jan_3), (2, 1, jan_1, jan_1)])

    updated_data_dir = data_of(
        order_receipts=[
            columns,
            *lines * 2,
            (1, 3, jan_1, latest),
            (3, 1, jan_3, latest),
        ]
    )
    expected = [(1, 3, jan_1, jan_3), (2, 1, jan_1, jan_1), (3, 1, jan_3, jan_3)]
    assert_same_rows(order_summary_refresh(spark, updated_data_dir, out_dir), expected)
    mtimes = get_parquet_mtimes(out_dir)
    assert_same_rows(order_summary_refresh(spark, updated_data_dir, out_dir), expected)
    assert get_parquet_mtimes(out_dir) == mtimes


def test_compaction_rewrites_only_partition_that_received_corrected_order(
    spark, data_of, tmp_path
):
    data_dir = data_of(
        order_heads=[
            "order_id receive_date",
            (1, date(2013, 9, 5)),
            (2, date(2013, 11, 5)),
            (3, date(2013, 11, 6)),
        ],
        order_receipts=["order_id delivery_date", (2, date(2013, 9, 30))],
    )
    corrected_df = order_month_corrections(spark, data_dir, str(tmp_path / "out"))
    mtimes = get_parquet_mtimes(tmp_path)
    assert_same_rows(
        order_month_tidy(spark, data_dir, str(tmp_path / "out")), corrected_df
    )
    assert [
        file.parent.name for file in get_parquet_mtimes(tmp_path).keys() - mtimes.keys()
    ] == ["receive_month=201309"]


def test_next_higher_quote_skips_equal_prices_and_other_brands(spark, data_of):
    quotes = [
        ("a", 1, 10),
        ("a", 2, 10),
        ("a", 3, 7),
        ("a", 9, 11),
        ("a", 9, 11),
        ("a", 10, 50),
        ("b", 2, 99),
    ]
    data_dir = data_of(
        stocks=[
            "brand sale_date price",
            *[(brand, date(2012, 1, day), price) for brand, day, price in quotes],
        ]
    )
    result_df = stocks.stock_next_higher_quote(spark, data_dir).select(
        "price", "higher_price", "waiting_days"
    )
    assert_same_rows(
        result_df,
        [
            (10, 11, 8),
            (10, 11, 7),
            (7, 11, 6),
            (11, 50, 1),
            (50, None, None),
            (99, None, None),
        ],
    )


def test_arrival_rates_use_inclusive_one_day_trailing_window(spark, data_of):
    noon = datetime(2012, 1, 1, 12)
    next_noon = datetime(2012, 1, 2, 12)
    after_next_noon = datetime(2012, 1, 2, 12, 0, 0, 1)
    orders = [
        (1, "a", noon),
        (1, "a", noon),
        (2, "a", next_noon),
        (3, "b", next_noon),
        (4, "a", after_next_noon),
    ]
    rates_df = order_arrival_rates(
        spark, data_of(order_heads=["order_id shop_id logged_at", *orders])
    )
    assert_same_rows(
        rates_df.drop("shop_id", "logged_at"),
        [(1, 1, 1), (2, 2, 3), (3, 1, 3), (4, 2, 3)],
    )
