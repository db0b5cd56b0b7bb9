"""Tests for sorted projections and keeping them in sync with their base table."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from rowfold.jobs.order_tables import order_delivery_windows
from rowfold.plans.explain import plan_text
from rowfold.session import temporary_settings
from rowfold.sources.changes import delete_rows, update_rows
from rowfold.sources.layout import SortedProjections
from rowfold.sources.named_tables import TableCatalog
from rowfold.sources.tables import StoredTable
from tests.support import assert_same_rows, get_parquet_mtimes, count_parquet_rows


def numbers(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "id % 10 AS last_digit", "-id AS negative"
    )


def test_projections_reflect_appends_and_overwrites(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    projections = SortedProjections(
        table.create(numbers(spark, 0, 0).schema, rows=numbers(spark, 0, 50))
    )
    projections.add("digit", ["last_digit"], covering=["id"])
    projections.add("whole", ["negative"])
    initial_files = set(projections.read("digit").inputFiles())
    projections.append(numbers(spark, 50, 80))
    table.insert(numbers(spark, 80, 90))

    reopened = SortedProjections(StoredTable(spark, str(tmp_path)))
    assert_same_rows(reopened.read("digit"), [(n % 10, n) for n in range(90)])
    assert_same_rows(reopened.read("whole"), table.read())
    assert initial_files < set(reopened.read("digit").inputFiles())
    table.overwrite(table.read().filter("id > 87"))
    assert_same_rows(reopened.read("digit"), [(8, 88), (9, 89)])


def test_small_inserts_do_not_rewrite_initial_load_or_projections(spark, tmp_path):
    df = numbers(spark, 0, 20_000)
    table = StoredTable(spark, str(tmp_path)).create(df.schema, rows=df)
    projections = SortedProjections(table)
    projections.add("often", ["last_digit"])
    projections.add("seldom", ["negative"])
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for row_id in range(20_000, 20_040):
        table.insert_values([(row_id, row_id % 10, -row_id)])
        if row_id % 7 == 0:
            projections.read("often")
    for result_df in (
        table.read(),
        projections.read("often"),
        projections.read("seldom"),
    ):
        assert_same_rows(result_df, numbers(spark, 0, 20_040))
    assert (
        count_parquet_rows(get_parquet_mtimes(tmp_path).keys() - initial_mtimes.keys())
        < 5 * 40
    )
    assert len(table.read().inputFiles()) < 20


def test_projection_refreshes_incrementally_or_rebuilds_when_old_files_are_missing(
    spark, tmp_path
):
    df = spark.range(0, 4000, numPartitions=10).selectExpr(
        "id", "nullif(id % 10, 0) AS last_digit", "id % 7 AS mark"
    )
    table = StoredTable(spark, str(tmp_path)).create(df.schema, rows=df)
    projections = SortedProjections(table)
    read_expected = lambda: table.read().select("last_digit", "mark")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        projections.add("digit", ["last_digit"], covering=["mark"])
    update_rows(table, col("id") == 10, {"last_digit": 77})
    delete_rows(table.insert_values([(4000, 5, 5)]), col("id") == 19)
    assert_same_rows(projections.read("digit"), read_expected())
    assert count_parquet_rows(get_parquet_mtimes(tmp_path / "paths")) < 4000 + 1500

    delete_rows(table, col("id") == 3999)
    for file in table.unused_files():
        Path(file).unlink()
    assert_same_rows(projections.read("digit"), read_expected())


def test_bookmark_survives_compaction_but_not_overwrite(spark, tmp_path):
    table = (
        StoredTable(spark, str(tmp_path))
        .create("id BIGINT", rows=spark.range(5))
        .insert(spark.range(5, 7))
    )
    bookmark = table.bookmark()
    assert_same_rows(
        table.insert(spark.range(7, 9)).compact().appended_since(bookmark), [(7,), (8,)]
    )
    assert table.overwrite(table.read()).appended_since(bookmark) is None


def test_projection_enables_file_skipping(spark, tmp_path):
    df = numbers(spark, 0, 4000)
    projections = SortedProjections(
        StoredTable(spark, str(tmp_path)).create(df.schema, rows=df)
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        projections.add("digit", ["last_digit"], covering=["id"])
    footers = [
        pq.read_metadata(file) for file in (tmp_path / "paths").rglob("*.parquet")
    ]
    column_stats = [footer.row_group(0).column(0).statistics for footer in footers]
    assert (
        len(column_stats) == 8
        and sum(stats.min <= 3 <= stats.max for stats in column_stats) <= 2
    )
    assert "EqualTo(last_digit,3)" in plan_text(
        projections.read("digit").filter("last_digit = 3"), "formatted"
    )


def test_bucketed_join_avoids_shuffle_and_lookup_prunes_buckets(spark, small_data):
    windows_df = order_delivery_windows(spark, small_data, buckets=4)
    assert "Exchange" not in plan_text(windows_df)
    assert (
        plan_text(windows_df.filter("order_id = 7")).count(
            "SelectedBucketsCount: 1 out of 4"
        )
        == 2
    )


def test_bucketed_tables_are_replaced_on_rerun_and_persist_across_sessions(
    spark, small_data, tmp_path
):
    for _ in range(2):
        windows_df = order_delivery_windows(spark, small_data, str(tmp_path), buckets=4)
    catalog = TableCatalog(spark.newSession(), str(tmp_path / "delivery_windows"))
    assert (
        catalog.names() == ["deliveries", "orders"]
        and catalog.read("orders").count() == windows_df.count()
    )
    assert len(get_parquet_mtimes(tmp_path)) == 2 * 4
