"""Tests that row-level changes to a stored table write little data, match a full rewrite, and are atomic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, day, expr, lit

from rowfold.jobs.address_books import address_delete_where
from rowfold.jobs.scores import score_cols_merge
from rowfold.operators.constraints import Constraints, ConstraintViolation
from rowfold.operators.mutations import delete_where, merge_matched, update_where
from rowfold.session import temporary_settings
from rowfold.sources.arrangement import TableLayout
from rowfold.sources.changes import (
    delete_rows,
    merge_rows,
    compact_small_files,
    offered,
    update_rows,
)
from rowfold.sources.files import HadoopDirectory
from rowfold.sources.layout import SortedProjections, create_sorted_table
from rowfold.sources.tables import FILE, FILE_BYTES, MAX_PENDING_UPSERTS, StoredTable
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    get_parquet_mtimes,
    count_parquet_rows,
    collect_scan_metrics,
)

MONTHLY_LAYOUT = TableLayout(
    ["month"], ["id"], {"month": "month(day)"}, {"maxRecordsPerFile": "50"}
)
CONSTRAINTS = Constraints(key=["id"], rules=["amount >= 0"])


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with four monthly partitions, each with 100 rows in two files."""
    day_expr = "make_date(2020, 1 + id div 100, 1 + id % 28) AS day"
    df = spark.range(400).selectExpr("id", day_expr, "int(nullif(id % 5, 0)) AS amount")
    return create_sorted_table(
        df, str(tmp_path), MONTHLY_LAYOUT, constraints=CONSTRAINTS
    )


def reopen_and_read(table):
    return StoredTable(table.spark, table.location).read()


def test_successive_changes_match_full_rewrites(spark, table):
    amount = col("amount")
    source_df = spark.sql(
        "VALUES (3L, NULL), (260L, 7), (999L, 1) AS offers (id, amount)"
    )
    assignments = {"amount": day("day"), "day": date_add("day", 40 * amount)}
    steps = [
        (update_rows, update_where, [col("id") % 150 < 9, assignments]),
        (delete_rows, delete_where, [(amount > 3) & (col("id") < 160)]),
        (merge_rows, merge_matched, [source_df, ["id"]]),
        (update_rows, update_where, [amount != 1, {"amount": 12 / (amount - 1)}]),
    ]
    for apply_in_place, apply_full_rewrite, args in steps:
        expected_df = MONTHLY_LAYOUT.completed(apply_full_rewrite(table.read(), *args))
        apply_in_place(table, *args)
        assert_same_rows(reopen_and_read(table), expected_df)


def test_update_rewrites_only_files_with_changed_rows(table):
    mtimes_before = get_parquet_mtimes(table.location)
    change = update_rows(table, col("id").isin(101, 102, 103, 152), {"amount": 2})
    mtimes_after = get_parquet_mtimes(table.location)
    assert (
        change[:2] == (2, 1)
        and mtimes_before.items() <= mtimes_after.items()
        and count_parquet_rows(mtimes_after.keys() - mtimes_before.keys()) == 50
    )
    assert collect_scan_metrics(table.read(), table.location) == {
        "files": 8,
        "rows": 400,
    }
    assert collect_scan_metrics(table.read().filter("month = 2"), table.location) == {
        "files": 2,
        "rows": 100,
    }
    (replaced_file,) = map(Path, table.unused_files())
    assert (
        replaced_file in mtimes_before
        and replaced_file.stat().st_size == change.byte_count
    )


def test_noop_changes_write_nothing(spark, table):
    state_before = get_parquet_mtimes(table.location), table.bookmark()
    assert update_rows(table, col("amount") == 2, {"amount": 2}).row_count == 0
    assert delete_rows(table, col("amount") > 4).row_count == 0
    assert merge_rows(table, table.read().select("id", "amount"), ["id"]).row_count == 0
    assert (
        merge_rows(
            table, spark.range(9), ["id"], {"amount": 9}, within=col("month") == 12
        ).row_count
        == 0
    )
    assert (get_parquet_mtimes(table.location), table.bookmark()) == state_before


def test_merge_moves_rows_without_rewriting_destination_partition(spark, table):
    source_df = spark.range(0, 400, 130).selectExpr("id", "DATE '2020-01-31' AS due")
    mtimes_before = get_parquet_mtimes(table.location)
    is_earlier = offered("due") < col("day")
    merge_rows(
        table,
        source_df,
        ["id"],
        {"day": offered("due")},
        within=col("month") == 3,
        condition=is_earlier,
    )
    rows_written = {
        file.parent.name: count_parquet_rows([file])
        for file in get_parquet_mtimes(table.location).keys() - mtimes_before.keys()
    }
    assert rows_written == {"month=1": 1, "month=3": 49}
    assert_same_rows(
        reopen_and_read(table).filter("month = 1 AND id >= 100"),
        [(260, date(2020, 1, 31), None, 1)],
    )


def test_failed_change_leaves_all_partitions_unchanged(spark, table, monkeypatch):
    rows_before = table.read().collect()
    cross_partition_filter = col("id") % 100 == 1
    with pytest.raises(ConstraintViolation, match="broken_rule"):
        update_rows(table, cross_partition_filter, {"amount": 300 - col("id")})
    with pytest.raises(ConstraintViolation, match="repeated_key"):
        update_rows(table, col("id") == 1, {"id": 399})
    with pytest.raises(Exception, match="More than one row"):
        merge_rows(
            table, spark.sql("VALUES (1L, 8), (1L, 9) AS offers (id, amount)"), ["id"]
        )
    monkeypatch.delattr(HadoopDirectory, "publish_text")
    with pytest.raises(AttributeError):
        delete_rows(table, cross_partition_filter)
    assert_same_rows(reopen_and_read(table), rows_before)


def test_replace_files_detects_concurrent_write_conflict(table):
    file_sizes = dict(
        table.read_with_files().filter("id = 1").select(FILE, FILE_BYTES).collect()
    )
    stale_df = table.read_files(file_sizes)
    delete_rows(StoredTable(table.spark, table.location), col("id") == 2)
    with pytest.raises(RuntimeError, match="was changed"):
        table.replace_files(file_sizes, stale_df, assigned=())


def test_directories_become_unused_when_fully_replaced_or_compacted(table):
    update_rows(table, col("id") == 1, {"amount": 8})
    update_rows(table, col("id") == 1, {"amount": 9})
    assert len(table.unused_folders()) == len(table.unused_files()) == 1
    rows_before = table.insert_values([(400, date(2020, 7, 1), 1)]).read().collect()
    assert_same_rows(table.compact().read(), rows_before)
    assert len(table.unused_folders()) == 4 and not table.unused_files()
    delete_rows(table, lit(True))
    assert reopen_and_read(table).isEmpty()


def test_delete_handles_partition_values_that_need_escaping(spark, tmp_path):
    partition_values = ["a/b=c", "it's 100%", "東京 ", "#?", None]
    df = spark.createDataFrame(
        list(enumerate([*partition_values * 2, "untouched"])), "id INT, kind STRING"
    )
    table = create_sorted_table(
        df, str(tmp_path / "a table"), TableLayout(partition_by=["kind"])
    )
    assert delete_rows(table, col("id") < 5).row_count == 5
    assert_same_rows(
        reopen_and_read(table), enumerate([*partition_values, "untouched"], 5)
    )
    assert [Path(file).exists() for file in table.unused_files()] == [True] * 5


def test_update_applies_to_pending_upserts(spark, tmp_path):
    table = (
        StoredTable(spark, str(tmp_path))
        .create("id INT, amount INT", CONSTRAINTS)
        .insert_values([(1, 1), (2, 1)])
    )
    update_rows(
        table.upsert(spark.sql("VALUES (2, 5), (3, 5)")),
        col("amount") == 5,
        {"amount": 6},
    )
    assert_same_rows(reopen_and_read(table), [(1, 1), (2, 6), (3, 6)])


@pytest.mark.parametrize("job", [address_delete_where, score_cols_merge])
def test_job_rerun_is_idempotent_and_writes_nothing(spark, small_data, tmp_path, job):
    first_run_df = job(spark, small_data, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert_same_rows(job(spark, small_data, str(tmp_path)), first_run_df)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_small_upserts_do_not_rewrite_unaffected_files(spark, table):
    mtimes_before = get_parquet_mtimes(table.location)
    for i in range(MAX_PENDING_UPSERTS + 1):
        table.upsert(
            spark.sql(
                f"VALUES (7, DATE '2020-06-01', {i}), ({400 + i}, DATE '2020-01-01', 0)"
            )
        )
    assert (
        count_parquet_rows(
            get_parquet_mtimes(table.location).keys() - mtimes_before.keys()
        )
        == 2 * 9 + 50 + 9
    )
    assert_same_rows(reopen_and_read(table).select("id"), spark.range(409))
    assert_same_rows(
        reopen_and_read(table).filter("month = 6"), [(7, date(2020, 6, 1), 8, 6)]
    )


def test_uniqueness_check_on_large_table_scans_only_candidate_files(table, monkeypatch):
    scanned_row_counts = []
    original_enforce = Constraints.enforce

    def enforce_spy(constraints, rows, stored):
        scanned_row_counts.append(collect_scan_metrics(stored, table.location)["rows"])
        original_enforce(constraints, rows, stored)

    monkeypatch.setattr("rowfold.sources.tables.WHOLLY_CHECKED_BYTES", 0)
    monkeypatch.setattr(Constraints, "enforce", enforce_spy)
    table.insert_values([(-1, None, 0), (999, None, 0)])
    with pytest.raises(ConstraintViolation, match="repeated_key"):
        table.insert_values([(222, None, 0)])
    assert scanned_row_counts == [0, 50 + 2]


def test_update_supports_non_comparable_map_column(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "map('size', id) AS notes")
    table = StoredTable(spark, str(tmp_path)).create(df.schema, rows=df)
    update_rows(table, col("id") == 1, {"notes": expr("map('size', 9)")})
    assert_same_rows(
        reopen_and_read(table).selectExpr("notes['size']"), [(0,), (9,), (2,)]
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_merge_updates_deletes_and_inserts_in_single_commit(spark, table, settings):
    source_df = spark.sql(
        "VALUES (1L, 4), (2L, 0), (3L, NULL), (500L, 0) AS offers (id, amount)"
    )
    source_df = source_df.withColumn("day", lit(date(2020, 9, 9)))
    assignments = {"amount": 40 / offered("amount")}
    unchanged_rows = table.read().filter("id > 3").collect()
    mtimes_before = get_parquet_mtimes(table.location)
    version = table.bookmark()
    with temporary_settings(spark, settings):
        change = merge_rows(
            table,
            source_df,
            ["id"],
            assignments,
            delete_if=offered("amount") == 0,
            insert_unmatched=True,
        )
    january_rows = [
        (0, date(2020, 1, 1), None, 1),
        (1, date(2020, 1, 2), 10, 1),
        (3, date(2020, 1, 4), None, 1),
    ]
    assert_same_rows(
        reopen_and_read(table),
        [*unchanged_rows, *january_rows, (500, date(2020, 9, 9), 0, 9)],
    )
    assert change[:2] == (4, 1) and table.bookmark() == version + 1
    assert (
        count_parquet_rows(
            get_parquet_mtimes(table.location).keys() - mtimes_before.keys()
        )
        == 49 + 1
    )


def test_merge_does_not_reinsert_existing_key_outside_target_filter(spark, table):
    rows_before = table.read().collect()
    source_df = spark.sql("VALUES (1L, 9), (-7L, 9) AS offers (id, amount)")
    merge_rows(
        table,
        source_df,
        ["id"],
        within=col("month") == 4,
        insert_unmatched=True,
        properties={"batch": 1},
    )
    assert_same_rows(reopen_and_read(table), [*rows_before, (-7, None, 9, None)])
    assert table.properties == {"batch": 1}


@pytest.mark.parametrize(
    "new_rows", ["(500L, 1), (500L, 2)", "(NULL, 1)", "(500L, -1)"]
)
def test_merge_commits_nothing_when_inserts_violate_constraints(spark, table, new_rows):
    rows_before = table.read().collect()
    source_df = spark.sql(f"VALUES (1L, 9), {new_rows} AS offers (id, amount)")
    with pytest.raises(ConstraintViolation):
        merge_rows(
            table, source_df, ["id"], insert_unmatched=True, properties={"batch": 1}
        )
    assert_same_rows(reopen_and_read(table), rows_before)
    assert not table.properties


def test_compacts_only_partitions_with_multiple_small_files(table):
    for row_id, month in enumerate([1, 1, 1, 2, 3, 3], 400):
        table.insert_values([(row_id, date(2020, month, 1), 0)])
    projections = SortedProjections(table)
    projections.add("by_amount", ["amount"])
    rows_before = table.read().collect()
    mtimes_before = get_parquet_mtimes(table.location)
    assert compact_small_files(table, within=col("month") < 3)[:2] == (3, 3)
    assert [
        file.parent.name
        for file in get_parquet_mtimes(table.location).keys() - mtimes_before.keys()
    ] == ["month=1"]
    assert compact_small_files(table)[:2] == (2, 2)
    version = table.bookmark()
    assert compact_small_files(table) == (0, 0, 0) and table.bookmark() == version
    assert collect_scan_metrics(table.read(), table.location) == {
        "files": 8 + 3,
        "rows": 406,
    }
    assert_same_rows(reopen_and_read(table), rows_before)
    assert_same_rows(projections.read("by_amount"), rows_before)


def test_small_file_compaction_does_not_read_large_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).create(
        "id BIGINT", rows=spark.range(0, 50_000, numPartitions=1)
    )
    (large_file,) = get_parquet_mtimes(tmp_path)
    for i in range(3):
        table.insert_values([(-i,)])
    # Corrupt the file so that any attempt to read it fails.
    content = large_file.read_bytes()
    large_file.write_bytes(bytes(len(content)))
    assert compact_small_files(table, file_bytes=len(content))[:2] == (3, 3)
    large_file.write_bytes(content)
    assert collect_scan_metrics(table.read(), table.location) == {
        "files": 2,
        "rows": 50_003,
    }


def test_rejects_empty_partition_value_that_would_read_back_as_null(spark, tmp_path):
    df = spark.sql("VALUES (1, 'a'), (2, NULL), (3, ' ') AS rows (id, kind)")
    direct_partition_table = create_sorted_table(
        df, str(tmp_path / "direct"), TableLayout(["kind"])
    )
    derived_partition_table = create_sorted_table(
        df,
        str(tmp_path / "copied"),
        TableLayout(["folder"], derived={"folder": "kind"}),
    )
    with pytest.raises(Exception, match="read back as null"):
        update_rows(direct_partition_table, col("id") == 1, {"kind": ""})
    update_rows(derived_partition_table, col("id") == 1, {"kind": ""})
    assert_same_rows(reopen_and_read(direct_partition_table), df)
    assert_same_rows(
        reopen_and_read(derived_partition_table).drop("folder"),
        [(1, ""), (2, None), (3, " ")],
    )
