"""Tests for collated keys that ignore case, accents and trailing spaces. All names are synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from rowfold.jobs.address_books import address_books_reconcile
from rowfold.operators.collated import join_collated
from rowfold.operators.constraints import (
    Constraints,
    ConstraintViolation,
    find_collated_key_violations,
)
from rowfold.operators.reconciliation import reconcile
from rowfold.operators.screening import validate_inserts, validate_load
from rowfold.plans.explain import plan_text
from rowfold.session import temporary_settings
from rowfold.sources.changes import update_rows
from rowfold.sources.datasets import read_table
from rowfold.sources.named_tables import TableCatalog
from rowfold.sources.tables import StoredTable
from tests.support import (
    LARGE_DATA_CONFIG,
    SHUFFLE_JOIN_CONFIG,
    assert_same_rows,
    normalize_for_collation,
)

PEOPLE_SCHEMA = "name STRING, age INT"
COLLATED_KEY_CONSTRAINTS = Constraints(key=["name"], loose_key=True)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_collated_join_matches_variants_and_preserves_original_keys(spark, settings):
    expected_ages = {
        "ann": 1,
        "ÁNN  ": 1,
        "Ánn": 1,
        "Ａｎｎ": 1,
        "あん": 2,
        " ": 3,
        " Ann": None,
        "An n": None,
        None: None,
    }
    left_df = spark.createDataFrame(zip(expected_ages), "name STRING")
    right_df = spark.sql(
        "VALUES ('Ann ', 1), ('ｱﾝ', 2), ('', 3), (NULL, 4) AS people (name, age)"
    )
    with temporary_settings(spark, settings):
        joined_df = join_collated(left_df, right_df, ["name"], "left")
        assert joined_df.dtypes == [("name", "string"), ("age", "int")]
        assert_same_rows(joined_df, expected_ages.items())
        assert_same_rows(
            join_collated(left_df, right_df, ["name"], "left_anti"),
            zip([" Ann", "An n", None]),
        )


def test_collated_duplicate_check_uses_all_composite_key_columns(spark):
    rows = [("ann", 1), ("Ánn ", 1), ("ann", 1), ("ann", 2), ("Bo", 1), (None, 1)]
    violations_df = find_collated_key_violations(
        spark.createDataFrame(rows, PEOPLE_SCHEMA), ["name", "age"]
    )
    assert_same_rows(violations_df, [("ann", 1, 3, 2), (None, 1, 1, 1)])


def test_stored_table_enforces_collated_key_uniqueness(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).create(
        PEOPLE_SCHEMA, COLLATED_KEY_CONSTRAINTS
    ).insert_values([("Ann", 1), ("Bo", 2)])
    table = StoredTable(spark, str(tmp_path))
    for duplicate_rows in ([("ÁNN ", 3)], [("Cy", 3), ("cy", 4)]):
        with pytest.raises(ConstraintViolation, match="repeated_key"):
            table.insert_values(duplicate_rows)
    with pytest.raises(ConstraintViolation, match="repeated_key"):
        update_rows(table, col("name") == "Bo", {"name": "ann"})
    table.upsert(spark.sql("VALUES ('ann', 5)")).upsert(
        spark.sql("VALUES ('ANN', 6), (' Ann', 7)")
    )
    assert_same_rows(table.read(), [("ANN", 6), (" Ann", 7), ("Bo", 2)])


def test_stored_and_catalog_tables_preserve_column_collation(spark, tmp_path):
    schema = "name STRING COLLATE UNICODE_CI"
    df = spark.sql("VALUES ('Ann'), ('Bo')")
    StoredTable(spark, str(tmp_path / "stored")).create(schema, rows=df)
    with TableCatalog(spark, str(tmp_path / "named")) as catalog:
        catalog.create("people", schema, rows=df)
    table = StoredTable(spark, str(tmp_path / "stored"))
    reopened_catalog = TableCatalog(spark, str(tmp_path / "named"))
    for people_df in (table.read(), reopened_catalog.read("people")):
        assert_same_rows(people_df.filter("name = 'ANN'"), [("Ann",)])
    update_rows(table, col("name") == "ann", {"name": "ANN"})
    assert_same_rows(table.read(), [("ANN",), ("Bo",)])


def test_validation_rejects_collated_duplicates(spark):
    source_df = spark.createDataFrame(
        [("ann", 1), ("Ann ", 2), ("Bo", 3), ("Cy", 4)], PEOPLE_SCHEMA
    )
    valid_df, rejected_df = validate_load(source_df, COLLATED_KEY_CONSTRAINTS)
    assert_same_rows(valid_df, [("Ann ", 2), ("Bo", 3), ("Cy", 4)])
    assert_same_rows(rejected_df, [("ann", 1, 1, "repeated_key")])
    validated_df = validate_inserts(
        source_df,
        spark.createDataFrame([("BÖ", 9)], PEOPLE_SCHEMA),
        COLLATED_KEY_CONSTRAINTS,
    ).select("age", "reason")
    assert_same_rows(
        validated_df,
        [(1, "repeated_key"), (2, "repeated_key"), (3, "existing_key"), (4, None)],
    )


@pytest.mark.parametrize(
    "data, settings",
    [("medium_data", {}), ("awkward_data", LARGE_DATA_CONFIG), ("empty_data", {})],
)
def test_address_books_are_reconciled_on_collated_names(request, spark, data, settings):
    data_dir = request.getfixturevalue(data)
    entries_by_key = defaultdict(list)
    expected = []
    entries = (
        read_table(spark, data_dir, "addresses").filter("book IN (1, 2)").collect()
    )
    for entry in (entry for entry in entries if entry.name is not None):
        entries_by_key[entry.book, normalize_for_collation(entry.name)].append(entry)
    for entry in entries:
        same_book_entries, matches = (
            entries_by_key[book, normalize_for_collation(entry.name)]
            for book in (entry.book, 3 - entry.book)
        )
        violation = (
            "missing_key"
            if entry.name is None
            else "repeated_key" if len(same_book_entries) > 1 else None
        )
        has_matching_address = normalize_for_collation(entry.address) in {
            normalize_for_collation(match.address) for match in matches
        } - {None}
        min_matched_name = min((match.name for match in matches), default=None)
        expected.append(
            (
                entry.book,
                entry.name,
                entry.address,
                violation,
                len(matches),
                min_matched_name,
                has_matching_address,
            )
        )
    with temporary_settings(spark, settings):
        assert_same_rows(address_books_reconcile(spark, data_dir), expected)


def test_strict_reconciliation_raises_on_key_violations(
    spark, awkward_data, empty_data
):
    with pytest.raises(ConstraintViolation, match="address book 1"):
        address_books_reconcile(spark, awkward_data, strict=True)
    assert address_books_reconcile(spark, empty_data, strict=True).isEmpty()


def test_reconcile_uses_skew_join_for_hot_key(spark):
    name_expr = "if(id % 3 = 0, if(id % 9 = 0, 'ANN ', 'ann'), string(id)) AS name"
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "xxhash64(id) AS phone", name_expr
    )
    with temporary_settings(spark, SHUFFLE_JOIN_CONFIG):
        reconciled_df = reconcile(df, col("id") % 2 == 0, "name")
        assert {row.partner_count for row in reconciled_df.collect()} == {0, 5000}
    assert "skew=true" in plan_text(reconciled_df)
