"""Test that catalog tables, including their bucketing and statistics, persist across sessions."""

import re
import shutil

import pytest
from pyspark.sql.functions import lit

from rowfold.jobs.profiles import query_size_estimates, table_statistics
from rowfold.plans.estimates import create_cbo_session, estimated_rows
from rowfold.plans.explain import plan_text
from rowfold.plans.sizing import joined_by_shuffle
from rowfold.session import create_sibling_session, temporary_settings
from rowfold.sources.named_tables import SKEWED_BUCKET_SETTING, TableCatalog
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_parquet_mtimes,
    count_parquet_rows,
)

TRUE_SIZES_SQL = """
    SELECT (SELECT count(*) FROM shops), (SELECT count(*) FROM reservations),
           (SELECT count(*) FROM shops WHERE shop_id = '00050'), count(*), count(*) FILTER (area = '東京都')
    FROM reservations JOIN shops USING (shop_id)
"""


@pytest.fixture
def location(spark, tmp_path):
    """Return the path to two co-bucketed tables that are no longer registered in the Spark catalog."""
    with TableCatalog(spark, str(tmp_path / "it's here")) as catalog:
        catalog.create(
            "heads", "id BIGINT", rows=spark.range(100), bucket_by=["id"], buckets=4
        )
        catalog.create(
            "parts",
            "id BIGINT, part INT",
            rows=parts(spark, 0, 100),
            bucket_by=["id"],
            buckets=4,
        )
    assert not spark.catalog.tableExists(catalog.sql_name("heads"))
    return str(tmp_path / "it's here")


def parts(spark, start, end):
    return spark.range(2 * start, 2 * end).selectExpr(
        "int(id div 2) AS owner", "id % 2"
    )


def join_tables(catalog):
    joined = catalog.read("heads").join(joined_by_shuffle(catalog.read("parts")), "id")
    assert "Exchange" not in plan_text(joined)
    return joined


def test_new_session_supports_append_shuffle_free_join_truncate_and_reload(
    spark, location
):
    initial_files = get_parquet_mtimes(location)
    catalog = TableCatalog(create_sibling_session(spark), location)
    assert catalog.read("parts").dtypes == [("id", "bigint"), ("part", "int")]
    catalog.append("heads", spark.range(100, 150))
    catalog.append("parts", parts(spark, 100, 170))
    files_after_append = get_parquet_mtimes(location)
    assert (
        initial_files.items() <= files_after_append.items()
        and count_parquet_rows(files_after_append) == 150 + 340
    )
    assert_same_rows(join_tables(catalog), parts(spark, 0, 150))

    catalog.truncate("parts")
    assert (
        join_tables(catalog).isEmpty()
        and spark.sql(f"TABLE {catalog.sql_name('parts')}").isEmpty()
    )
    catalog.append("parts", parts(spark, 5, 9))
    catalog.reload("parts", catalog.read("parts").filter("id > 5"))
    assert_same_rows(
        join_tables(TableCatalog(create_sibling_session(spark), location)),
        parts(spark, 6, 9),
    )
    assert (
        count_parquet_rows(get_parquet_mtimes(location)) == 150 + 6
        and not catalog.unused_folders()
    )


def test_failed_write_preserves_existing_rows(spark, location):
    catalog = TableCatalog(spark, location)
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('stopped'), id)"
    )
    for write in (catalog.append, catalog.reload):
        with pytest.raises(Exception, match="stopped"):
            write("heads", failing_df)
    with pytest.raises(Exception, match="absent"):
        catalog.create("heads", "id BIGINT", bucket_by=["absent"])
    assert_same_rows(
        TableCatalog(create_sibling_session(spark), location).read("heads"),
        spark.range(100),
    )


def test_folders_from_other_runs_are_listed_but_never_deleted(
    spark, location, tmp_path
):
    copied_location = str(shutil.copytree(location, tmp_path / "elsewhere"))
    catalog = TableCatalog(spark, copied_location)
    files = get_parquet_mtimes(copied_location)
    assert join_tables(catalog).count() == 200
    catalog.truncate("parts")
    catalog.drop("heads")
    assert (
        get_parquet_mtimes(copied_location) == files
        and len(catalog.unused_folders()) == 2
    )
    with pytest.raises(LookupError, match="there are: parts"):
        TableCatalog(spark, copied_location).read("heads")


def test_create_does_not_overwrite_unowned_table(spark, tmp_path):
    catalog = TableCatalog(spark, str(tmp_path), database="shared_by_others")
    spark.range(3).write.saveAsTable("shared_by_others.theirs")
    with pytest.raises(ValueError, match="another table"):
        catalog.create("theirs", "id BIGINT")
    assert spark.table("shared_by_others.theirs").count() == 3 and not catalog.names()


def test_skewed_bucket_is_not_read_by_single_task(spark, location):
    catalog = TableCatalog(spark, location)
    catalog.append("parts", spark.range(50_000).selectExpr("7", "id"))
    with temporary_settings(spark, {SKEWED_BUCKET_SETTING: "1000"}):
        counts = {
            name: catalog.read_evenly(name).groupBy("id").count()
            for name in catalog.names()
        }
    assert {name: "Exchange" in plan_text(df) for name, df in counts.items()} == {
        "heads": False,
        "parts": True,
    }
    assert_same_rows(counts["parts"].filter("count > 2"), [(7, 50_002)])


def test_statistics_change_join_order_and_persist_across_sessions(spark, tmp_path):
    def build_query(catalog):
        big, other, rare = (catalog.read(name) for name in ("big", "other", "rare"))
        return big.join(other, "kind").join(rare.filter("mark = 7"), "id")

    def get_first_join(df):
        return set(re.findall(r"\.(big|other|rare)\b", plan_text(df))[:2])

    with TableCatalog(create_cbo_session(spark), str(tmp_path)) as catalog:
        catalog.create(
            "big",
            "id BIGINT, kind BIGINT",
            rows=spark.range(5000).selectExpr("id", "id % 10"),
        )
        catalog.create(
            "other", "kind BIGINT", rows=spark.range(2000).selectExpr("id % 10")
        )
        catalog.create(
            "rare",
            "id BIGINT, mark BIGINT",
            rows=spark.range(5000).selectExpr("id", "id % 1000"),
        )
        assert estimated_rows(build_query(catalog)) is None and get_first_join(
            build_query(catalog)
        ) == {"big", "other"}
        for name in catalog.names():
            catalog.analyze(name)
    catalog = TableCatalog(create_cbo_session(spark), str(tmp_path))
    assert get_first_join(build_query(catalog)) == {"big", "rare"}
    assert estimated_rows(build_query(catalog)) == pytest.approx(
        build_query(catalog).count(), rel=0.3
    )


def test_write_invalidates_statistics_and_histograms_capture_skew(spark, location):
    session = create_sibling_session(
        create_cbo_session(spark), {"spark.sql.statistics.histogram.enabled": "true"}
    )
    with TableCatalog(session, location) as catalog:
        catalog.analyze("heads")
        catalog.append("heads", spark.range(900).select(lit(7)))
        assert (
            estimated_rows(catalog.read("heads")) is None
            and catalog.statistics("heads").isEmpty()
        )
        catalog.analyze("heads")
    heads = TableCatalog(session, location).read("heads")
    assert estimated_rows(heads) == 1000 and estimated_rows(
        heads.filter("id = 7")
    ) == pytest.approx(901, rel=0.05)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_row_estimates_and_catalog_statistics_are_within_tolerance(
    request, spark, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    names, actual, estimated = zip(
        *query_size_estimates(spark, data_dir, str(tmp_path)).collect()
    )
    assert names == ("shops", "reservations", "lookup", "join", "area_join")
    assert [actual] == connect_duckdb(data_dir).sql(TRUE_SIZES_SQL).fetchall()
    assert (
        estimated[:2] == actual[:2]
        and 0 <= estimated[2] <= 2
        and 0 <= estimated[4] <= estimated[3] <= 2 * actual[1]
    )

    catalog = TableCatalog(spark, str(tmp_path / "bookings"))
    stats = {
        (name, row.column_name): row
        for name in catalog.names()
        for row in catalog.statistics(name).collect()
    }
    for exact in (
        table_statistics(spark, data_dir).filter("table_name != 'receipts'").collect()
    ):
        stored = stats[exact.table_name, exact.column_name]
        assert (stored.row_count, stored.null_count) == (
            exact.row_count,
            exact.null_count,
        )
        assert stored.distinct_estimate == pytest.approx(exact.distinct_count, rel=0.2)
        is_string = (
            dict(catalog.read(exact.table_name).dtypes)[exact.column_name] == "string"
        )
        assert is_string or (stored.min_value, stored.max_value) == (
            exact.min_value,
            exact.max_value,
        )
