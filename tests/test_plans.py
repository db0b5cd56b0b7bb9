"""Test the query plan properties that determine whether a job scales."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowfold.jobs.catalog import discover_jobs
from rowfold.operators.constraints import Constraints
from rowfold.operators.extremes import rows_at_extreme
from rowfold.operators.intervals import merge_spans
from rowfold.operators.joins import (
    attach,
    look_up,
    outer_join,
    where_exists,
    where_not_exists,
)
from rowfold.operators.multiway import join_all
from rowfold.operators.ranking import Ranking, with_ranks
from rowfold.operators.runs import streaks
from rowfold.operators.screening import validate_load
from rowfold.operators.series import Series
from rowfold.plans.explain import plan_text
from rowfold.plans.shipping import ship_package
from rowfold.plans.sizing import measure_table_size
from rowfold.plans.workspace import materialize
from rowfold.session import temporary_settings
from tests.support import SHUFFLE_JOIN_CONFIG

JOBS = discover_jobs()


def max_id_per_key(df):
    return df.groupBy("key").agg(F.max("id").alias("most"))


SKEWED_JOINS = {
    "attach": (lambda df: attach(df, max_id_per_key(df), ["key"]).distinct(), 1),
    "look up": (
        lambda df: look_up(df, max_id_per_key(df), {"key": "key"}, {"found": "most"}),
        1,
    ),
    "exists": (lambda df: where_exists(df, df, ["key"]), 1),
    "not exists": (
        lambda df: where_not_exists(df, df.filter("key > 0"), ["key"]).distinct(),
        1,
    ),
    "optional side": (lambda df: outer_join(max_id_per_key(df), df, ["key"]), 1),
    "three tables": (
        lambda df: join_all(
            [max_id_per_key(df), df, max_id_per_key(df).toDF("key", "again")], ["key"]
        ),
        2,
    ),
    "tied extremes": (
        lambda df: rows_at_extreme(df.withColumn("v", col("key")), ["key"], "v"),
        1,
    ),
    "tied ranks": (lambda df: with_ranks(df, Ranking("key", rank="rank")), 1),
}


@pytest.mark.parametrize("case", SKEWED_JOINS)
def test_joins_split_skewed_partitions(spark, case):
    build_query, expected_skew_joins = SKEWED_JOINS[case]
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    )
    with temporary_settings(spark, SHUFFLE_JOIN_CONFIG):
        joined = build_query(df)
        joined.collect()
    assert plan_text(joined).count("skew=true") == expected_skew_joins


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("shop_lookup", "EqualTo(shop_id,00050)"),
        ("orders_in_date_range", "GreaterThanOrEqual(receive_date,2013-01-01)"),
        ("orders_by_shop_name", "StringContains(shop_name"),
        ("slot_match_any", "EqualTo(date_3,2013-11-01)"),
        ("slot_match_first", "EqualTo(date_3,2013-11-01)"),
        ("computed_value_filter", "GreaterThan(val,90)"),
        ("nearest_postal_code", "StringStartsWith(pcode,4)"),
        ("not_null_violations", "IsNull(age)"),
        ("shop_reservation_report", "EqualTo(area"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, name, pushed):
    assert pushed in plan_text(JOBS[name](spark, small_data), "formatted")


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("address_condition_filters", 1, 0),
        ("price_by_tax_rule", 1, 0),
        ("length_violations", 1, 0),
        ("population_by_sex", 1, 1),
        ("collapse_typed_rows", 1, 1),
        ("first_receipt", 1, 1),
        ("receipt_neighbours", 1, 1),
        ("customer_receipt_summary", 1, 1),
        ("oldest_address", 1, 1),
        ("room_occupancy_spans", 1, 1),
        ("stock_trend_streaks", 1, 1),
        ("address_books_except", 2, 1),
        ("late_delivery_orders", 2, 2),
        ("shop_item_group_grid", 4, 9),
        ("order_prior_stock_price", 5, 9),
    ],
)
def test_jobs_have_expected_scan_and_shuffle_counts(
    spark, small_data, name, scans, shuffles
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_text(JOBS[name](spark, small_data))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)


@pytest.mark.parametrize("two_windows", [streaks, merge_spans])
def test_chained_windows_reshuffle_only_sliced_series(spark, tiny_slices, two_windows):
    feed = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "id + id % 7 AS value"
    )
    result = two_windows(
        Series.of_feed(materialize(feed, "feed"), ["key"], ["id"]), "value"
    )
    result.collect()
    final_plan = plan_text(result).split("Initial Plan")[0]
    window_inputs = re.findall(
        r"- Exchange hashpartitioning\(__slice_hash.*\n(.*\n.*)", final_plan
    )
    assert sorted("Filter" in lines for lines in window_inputs) == [False, True]
    assert (final_plan.count("FileScan"), final_plan.count("- Exchange")) == (1, 8)


def test_late_delivery_lines_deduplicates_without_sort_aggregate(spark, small_data):
    assert "SortAggregate" not in plan_text(
        JOBS["late_delivery_lines"](spark, small_data)
    )


def test_prior_stock_price_does_not_materialize_intermediate_results(
    spark, small_data, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    assert JOBS["order_prior_stock_price"](spark, small_data).count() > 0


def test_load_shuffles_only_rejected_rows_after_counting_keys(spark):
    incoming = materialize(
        spark.range(1000).selectExpr("least(id, 990) AS key", "id"), "offered"
    )
    plans = map(plan_text, validate_load(incoming, Constraints(key=["key"])))
    assert [plan.count("- Exchange") for plan in plans] == [0, 1]


def test_scans_prune_unused_columns(spark, small_data):
    plan = plan_text(JOBS["late_delivery_orders"](spark, small_data), "formatted")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:bigint,order_name:string,order_date:string",
        "order_id:bigint,delivery_date:date",
    }


@pytest.mark.parametrize(
    "name",
    [
        "double_booked_rooms",
        "nearest_postal_code",
        "order_lines_to_date",
        "postal_code_neighbours",
        "postal_prefix_series",
        "receipt_earlier_dearer_counts",
        "receipt_running_totals",
        "shop_item_group_grid",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, small_data, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan_text(JOBS[name](spark, small_data))
    )


def test_table_size_counts_uncompressed_bytes(spark):
    size = measure_table_size(
        spark.range(10).selectExpr(
            "id", "repeat('あ', 1000) AS text", "array_repeat(id, 500) AS numbers"
        )
    )
    assert size.row_count == 10 and size.byte_count > 10 * (3000 + 1000)


def test_concurrent_jobs_ship_package_only_once(spark, monkeypatch):
    shipped_files = []
    monkeypatch.setattr(SparkContext, "listFiles", shipped_files)
    monkeypatch.setattr(
        SparkContext, "addPyFile", lambda _, path: shipped_files.append(path)
    )
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(ship_package.__wrapped__, [spark] * 6))
    assert len(shipped_files) == 1
