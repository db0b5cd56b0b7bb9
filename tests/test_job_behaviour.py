"""Test operational job behaviour: idempotency, restarts, quarantining, strict validation and the CLI."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rowfold.cli import main
from rowfold.jobs import quality, seeding
from rowfold.jobs.address_books import address_insert_checked
from rowfold.jobs.catalog import discover_jobs, get_reference_sql
from rowfold.jobs.order_tables import at_stage, order_layout_rewrite, received_between
from rowfold.jobs.orders import orders_in_date_range
from rowfold.jobs.people import address_count_view
from rowfold.jobs.postal import history_district_lookup
from rowfold.jobs.shops import shop_reservation_outer_join
from rowfold.plans.explain import plan_text
from rowfold.sources.datasets import read_table
from rowfold.sources.tables import StoredTable
from tests.awkward_data import generate_edge_case_tables, write_rows, write_tables
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "company_year_trend_load",
        "order_layout_rewrite",
        "order_mart_build",
        "sql_script_run",
        "stock_trend_incremental",
        "stock_trend_load",
        "table_statistics",
    ],
)
def test_job_is_idempotent(spark, small_data, tmp_path, name):
    job = discover_jobs()[name]
    job(spark, small_data, str(tmp_path))
    assert_matches_sql(
        job(spark, small_data, str(tmp_path)), get_reference_sql(job), small_data
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("company_year_trend_load", "company_years"),
        ("order_mart_build", "order_mart"),
        ("stock_trend_load", "stock_trends"),
    ],
)
def test_failed_reload_preserves_existing_rows(
    spark, small_data, tmp_path, monkeypatch, name, table
):
    def fail_write(*args, **kwargs):
        raise RuntimeError("lost power")

    existing_rows = discover_jobs()[name](spark, small_data, str(tmp_path)).collect()
    monkeypatch.setattr(DataFrameWriter, "parquet", fail_write)
    with pytest.raises(RuntimeError, match="lost power"):
        discover_jobs()[name](spark, small_data, str(tmp_path))
    assert_same_rows(StoredTable(spark, str(tmp_path / table)).read(), existing_rows)


def test_restart_skips_completed_tables_and_reset_reloads_all(
    spark, small_data, tmp_path, monkeypatch
):
    def load(**kwargs):
        return seeding.seed_database_load(spark, small_data, str(tmp_path), **kwargs)

    def store_with_injected_failure(df, location, original_store=seeding.store):
        if location.endswith("address2_quarantine"):
            raise RuntimeError("lost power")
        return original_store(df, location)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="lost power"
    ):
        patch.setattr(seeding, "store", store_with_injected_failure)
        load()
    StoredTable(spark, str(tmp_path / "database" / "shops")).truncate()
    sql_without_shops = f"FROM ({seeding.SEED_DATABASE_LOAD_SQL}) WHERE NOT (table_name = 'shops' AND outcome = 'loaded')"
    assert_matches_sql(load(), sql_without_shops, small_data)
    assert_matches_sql(load(reset=True), seeding.SEED_DATABASE_LOAD_SQL, small_data)


def test_rejected_rows_are_quarantined_with_reason(spark, tmp_path):
    entries = [
        ("in", 1, 1),
        ("in", 2, 2),
        ("new", 3, 2),
        ("twice", 4, 2),
        ("twice", 5, 2),
        ("ageless", None, 2),
    ]
    addresses = [
        (name, None, "here", "1", age, None, None, book) for name, age, book in entries
    ]
    address_book_df = address_insert_checked(
        spark, write_tables(tmp_path / "data", {"addresses": addresses}), str(tmp_path)
    )
    assert_same_rows(address_book_df.select("name", "age"), [("in", 1), ("new", 3)])
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "address_book_quarantine"))
        .read()
        .select("age", "reason"),
        [
            (2, "existing_key"),
            (4, "repeated_key"),
            (5, "repeated_key"),
            (None, "missing_value"),
        ],
    )


@pytest.mark.parametrize(
    "report",
    [
        quality.primary_key_violations,
        quality.not_null_violations,
        quality.check_rule_violations,
        quality.length_violations,
    ],
)
def test_strict_report_fails_only_on_violations(
    spark, awkward_data, empty_data, report
):
    assert report(spark, empty_data, strict=True).isEmpty()
    with pytest.raises(ValueError, match="for example"):
        report(spark, awkward_data, strict=True)


def test_layout_rewrite_preserves_orders_and_enables_data_skipping(
    spark, awkward_data, tmp_path
):
    order_layout_rewrite(spark, awkward_data, str(tmp_path))
    rewritten_df = StoredTable(spark, str(tmp_path / "orders_arranged")).read()
    assert_same_rows(
        rewritten_df.drop("stage", "receive_year"),
        read_table(spark, awkward_data, "order_heads").distinct(),
    )
    assert_same_rows(
        rewritten_df.filter(at_stage("")), rewritten_df.filter("process_flg = ''")
    )
    filtered_df = rewritten_df.filter(
        received_between(date(2012, 3, 1), date(2012, 3, 9))
    ).filter(at_stage("1"))
    plan = plan_text(filtered_df.filter("shop_id = '00007'"), "formatted").splitlines()
    assert any(
        "PartitionFilters" in line and "stage" in line and "receive_year" in line
        for line in plan
    )
    assert any(
        "PushedFilters" in line
        and "EqualTo(shop_id" in line
        and "Equal(receive_date" in line
        for line in plan
    )
    for file in tmp_path.rglob("part-*.parquet"):
        sort_keys = [
            (row["receive_date"].month, row["shop_id"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_dates_are_bound_as_query_parameters(spark, small_data):
    rows = orders_in_date_range(
        spark, small_data, start_date=date(2012, 3, 1), end_date=date(2012, 3, 31)
    ).collect()
    assert {(row.receive_date.year, row.receive_date.month) for row in rows} == {
        (2012, 3)
    }
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        orders_in_date_range(
            spark, small_data, end_date="2012-01-01' OR '1' = '1"
        ).collect()


def test_view_is_queryable_after_job_completes(spark, small_data):
    address_count_view(spark, small_data, view="people_per_address")
    (total,) = spark.sql("SELECT sum(cnt) FROM people_per_address").first()
    assert total == read_table(spark, small_data, "addresses").count()


def test_outer_join_supports_preserved_table_on_right(spark, awkward_data):
    job = shop_reservation_outer_join
    assert_matches_sql(
        job(spark, awkward_data, shops_first=False),
        get_reference_sql(job),
        awkward_data,
    )


def test_lookup_fails_on_duplicate_postal_code(spark, tmp_path):
    tables = {
        "postal_history": [("a", "1", "2")],
        "postal_codes": [("2", "north"), ("2", "south")],
    }
    with pytest.raises(Exception, match="More than one row matches"):
        history_district_lookup(spark, write_tables(tmp_path, tables)).collect()


def test_cli_lists_and_runs_jobs(spark, small_data, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["run", "shop_lookup", small_data, "shop_id=00007"])
    assert "00007" in capsys.readouterr().out
    main(
        ["run", "orders_in_date_range", small_data, "end_date=2013-02-03", "--explain"]
    )
    assert "LessThanOrEqual(receive_date,2013-02-03)" in capsys.readouterr().out
    main(
        ["run", "top_receipts", small_data, "count=3", "--save", str(tmp_path / "top")]
    )
    assert pq.read_table(tmp_path / "top").num_rows == 3
    with pytest.raises(SystemExit):
        main(["run", "top_receipts", small_data, "colour=red"])


@pytest.mark.parametrize("file", ["stocks.parquet/first.parquet", "stocks.parquet"])
def test_cli_stream_processes_all_available_input(spark, tmp_path, file):
    quotes = generate_edge_case_tables()["stocks"]
    write_rows(tmp_path / file, "stocks", quotes)
    main(["stream", "latest_trends", str(tmp_path), str(tmp_path / "latest")])
    assert StoredTable(spark, str(tmp_path / "latest")).read().count() == len(
        {quote[0] for quote in quotes}
    )
