"""Tests for clustered-table data skipping across query patterns, using Parquet footers and scan metrics."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rowfold.functions.curves import z_order
from rowfold.operators.constraints import ConstraintViolation
from rowfold.operators.pruning import semi_join_with_pruning
from rowfold.plans.explain import plan_text
from rowfold.plans.sizing import BROADCAST_LIMIT_SETTING
from rowfold.plans.workspace import materialize
from rowfold.session import temporary_settings
from rowfold.sources.clustering import ClusteredTable
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    count_parquet_rows,
    collect_scan_metrics,
)

ROW_COUNT = 60_000
WEEK = date(2021, 3, 1), date(2021, 3, 7)


@pytest.fixture(scope="module")
def sales(spark):
    """Generate sales with independent ids, days and shops, skewed so that one shop has a third of the rows."""
    return spark.range(ROW_COUNT).selectExpr(
        "2 * id AS id",
        "date_add('2020-01-01', pmod(hash(id, 1), 1000)) AS day",
        "if(id % 3 = 0, 'shop 7', nullif('shop ' || pmod(hash(id, 2), 500), 'shop 0')) AS shop",
    )


@pytest.fixture(scope="module")
def items(spark):
    """Generate two items per sale, plus some orphan items with no matching sale."""
    return spark.range(2 * ROW_COUNT + 50).selectExpr(
        "id - id % 2 AS id", "id % 2 AS item"
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sales, items):
    folder = tmp_path_factory.mktemp("clustered")
    table = ClusteredTable.store(sales, str(folder / "sales"), ["day", "shop"], "id")
    table.store_details(items, str(folder / "items"))
    return folder


@pytest.fixture(scope="module")
def table(spark, folder):
    return ClusteredTable(spark, str(folder / "sales"))


def overlapping_file_fraction(directory, column, low, high):
    footers = [pq.read_metadata(file) for file in get_parquet_mtimes(directory)]
    column_stats = [
        footer.row_group(0).column(footer.schema.names.index(column)).statistics
        for footer in footers
    ]
    return sum(stats.min <= high and low <= stats.max for stats in column_stats) / len(
        column_stats
    )


def test_z_order_interleaves_bits(spark):
    grid_df = spark.range(512).selectExpr(
        "id div 64 AS a", "id div 8 % 8 AS b", "int(id % 8) AS c"
    )
    for *coordinates, z_value in grid_df.select(
        "*", z_order(grid_df.columns, 3)
    ).collect():
        assert f"{z_value:09b}" == "".join(
            map("".join, zip(*(f"{value:03b}" for value in coordinates)))
        )


def test_every_row_is_stored_once(table, folder, sales, items):
    assert_same_rows(table.read(), sales)
    assert_same_rows(table.details(str(folder / "items")), items)
    assert count_parquet_rows(get_parquet_mtimes(folder)) == 3 * ROW_COUNT + 50


def test_min_max_stats_exclude_most_files_on_either_clustering_column(folder):
    assert overlapping_file_fraction(folder / "sales", "day", *WEEK) < 0.3
    assert (
        overlapping_file_fraction(folder / "sales", "shop", "shop 250", "shop 250")
        < 0.3
    )


def test_z_order_clusters_both_columns_within_partition(sales, tmp_path):
    ClusteredTable.store(
        sales.filter("id % 3 > 0"), str(tmp_path), ["day", "shop"], "id", file_rows=160
    )
    for column, value in {"day": WEEK[0], "shop": "shop 250"}.items():
        assert overlapping_file_fraction(tmp_path, column, value, value) < 1 / 8


@pytest.mark.parametrize(
    "column, low, high",
    [("day", *WEEK), ("shop", "shop 25", "shop 26"), ("shop", "z", "zz")],
)
def test_range_query_prunes_partitions(table, folder, sales, column, low, high):
    result_df = table.between(column, low, high)
    assert (
        collect_scan_metrics(result_df, folder)["files"]
        < len(get_parquet_mtimes(folder / "sales")) / 3
    )
    assert_same_rows(result_df, sales.filter(col(column).between(low, high)))


@pytest.mark.parametrize(
    "keys", [[60_000], [60_001], list(range(50_001, 70_000, 1000))], ids=str
)
def test_bloom_filters_skip_row_groups_for_present_and_absent_keys(
    spark, table, folder, sales, keys
):
    assert_same_rows(table.look_up(keys), sales.filter(col("id").isin(keys)))
    assert collect_scan_metrics(table.look_up(keys), folder)["rows"] < ROW_COUNT / 5
    with temporary_settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert (
            collect_scan_metrics(table.look_up(keys), folder)["rows"] > 0.9 * ROW_COUNT
        )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_semi_join_prunes_parent_and_detail_tables(
    spark, table, folder, sales, items, broadcast_bytes
):
    shops_df = spark.sql(
        "VALUES ('shop 250'), ('shop 251'), ('shop 251'), ('shop 2511'), (NULL) AS chosen (shop)"
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        matched_df = table.matching(shops_df, "shop")
        details_df = table.details(str(folder / "items"), matched_df)
    for result_df, table_name, row_count in [
        (matched_df, "sales", ROW_COUNT),
        (details_df, "items", 2 * ROW_COUNT),
    ]:
        metrics = collect_scan_metrics(result_df, folder / table_name)
        assert (
            0 < metrics["rows"] < row_count / 3
            and metrics["files"] < len(get_parquet_mtimes(folder / table_name)) / 3
        )
        assert ("IN dynamicpruning" in plan_text(result_df, "formatted")) == (
            broadcast_bytes != "0"
        )
    expected_df = sales.join(shops_df, "shop", "left_semi").select(*sales.columns)
    assert_same_rows(matched_df, expected_df)
    assert_same_rows(details_df, items.join(expected_df, "id", "left_semi"))


def test_semi_join_with_many_keys_skips_files_by_key_range(spark):
    sorted_df = materialize(spark.range(0, 8000, numPartitions=8), "sorted")
    matched_df = semi_join_with_pruning(sorted_df, spark.range(1000, 2000, 2), ["id"])
    assert collect_scan_metrics(matched_df, "sorted")["rows"] == 1000
    assert_same_rows(matched_df, spark.range(1000, 2000, 2))
    assert_same_rows(
        semi_join_with_pruning(
            sorted_df, spark.range(2000).selectExpr("string(id)"), ["id"]
        ),
        spark.range(2000),
    )


def test_rejects_mismatched_detail_table_and_duplicate_keys(folder, sales, tmp_path):
    sample_df = sales.filter("id < 4")
    with pytest.raises(ValueError, match="another table"):
        ClusteredTable.store(sample_df, str(tmp_path), ["day"], "id").details(
            str(folder / "items")
        )
    with pytest.raises(ConstraintViolation):
        ClusteredTable.store(sample_df.union(sample_df), str(tmp_path), ["day"], "id")
