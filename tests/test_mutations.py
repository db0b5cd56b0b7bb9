"""Test update, delete and merge operators, reshaping, and validation of incoming rows."""

import pytest
from pyspark.sql.functions import col

from rowfold.operators.constraints import Constraints, ConstraintViolation
from rowfold.operators.mutations import (
    PivotSpec,
    delete_where,
    merge_into_wide,
    merge_matched,
    refresh_long,
    refresh_wide,
    update_where,
)
from rowfold.operators.reshape import label_by_group_size, pivot_sums
from rowfold.operators.screening import validate_inserts, validate_load
from tests.support import assert_same_rows

WIDE = "id INT, a INT, b INT"
LONG = "id INT, kind STRING, n INT"
PIVOT_SPEC = PivotSpec(["id"], "kind", "n", {"A": "a", "B": "b"})
CONSTRAINTS = Constraints(
    key=["id"], required=["kind"], max_lengths={"kind": 2}, rules=["n >= 0"]
)


@pytest.fixture(scope="module")
def wide(spark):
    return spark.createDataFrame(
        [(1, 10, 11), (2, 20, None), (3, None, 31)], WIDE
    ).checkpoint()


@pytest.fixture(scope="module")
def long(spark):
    return spark.createDataFrame(
        [(1, "A", 5), (1, "B", None), (2, "C", 6), (9, "A", 7)], LONG
    ).checkpoint()


def test_update_assignments_use_original_values(wide):
    swapped = update_where(wide, col("a") < 15, {"a": col("b"), "b": col("a")})
    assert_same_rows(swapped, [(1, 11, 10), (2, 20, None), (3, None, 31)])


def test_delete_keeps_rows_where_condition_is_null(wide):
    assert_same_rows(delete_where(wide, col("a") > 15).select("id"), [(1,), (3,)])


def test_merge_writes_nulls_and_does_not_insert_rows(spark, wide):
    source = spark.createDataFrame(
        [(1, None), (8, 0), (8, 1), (None, 0)], "id INT, a INT"
    )
    assert_same_rows(
        merge_matched(wide, source, ["id"]),
        [(1, None, 11), (2, 20, None), (3, None, 31)],
    )


def test_merge_rejects_multiple_source_matches(spark, wide):
    with pytest.raises(Exception, match="More than one row matches"):
        merge_matched(
            wide, spark.createDataFrame([(1, 0), (1, 1)], "id INT, a INT"), ["id"]
        ).collect()


def test_refresh_updates_all_rows_and_merge_updates_only_matches(wide, long):
    assert_same_rows(
        refresh_wide(wide, long, PIVOT_SPEC),
        [(1, 5, None), (2, None, None), (3, None, None)],
    )
    merged = merge_into_wide(wide, long, PIVOT_SPEC, default=0)
    assert_same_rows(merged, [(1, 5, 0), (2, 0, 0), (3, None, 31)])
    assert_same_rows(merge_into_wide(merged, long, PIVOT_SPEC, default=0), merged)


@pytest.mark.parametrize("default", [None, 0])
def test_refresh_long_reads_wide_column_for_each_category(wide, long, default):
    expected = [(1, "A", 10), (1, "B", 11), (2, "C", default), (9, "A", default)]
    assert_same_rows(refresh_long(long, wide, PIVOT_SPEC, default), expected)


def test_refresh_long_can_skip_default_for_unknown_keys(wide, long):
    refreshed = refresh_long(
        long, wide, PIVOT_SPEC, default=0, default_for_unknown_keys=False
    )
    assert_same_rows(
        refreshed, [(1, "A", 10), (1, "B", 11), (2, "C", 0), (9, "A", None)]
    )


@pytest.mark.parametrize("absent", [0, None])
def test_pivot_fills_missing_categories(long, absent):
    pivoted = pivot_sums(
        long, ["id"], col("kind"), {"A": "a", "C": "c"}, col("n"), absent
    )
    assert_same_rows(pivoted, [(1, 5, absent), (2, absent, 6), (9, 7, absent)])


def test_last_size_label_applies_to_all_larger_groups(spark):
    df = spark.createDataFrame(
        [(size, "x") for size in range(1, 5) for _ in range(size)], "id INT, v STRING"
    )
    labelled = label_by_group_size(df, ["id"], "v", ["two", "many"], "label")
    assert_same_rows(labelled, [(1, "x"), (2, "two"), (3, "many"), (4, "many")])


@pytest.mark.parametrize(
    "row, fault",
    [
        ((None, "a", 1), "missing_value"),
        ((2, None, 1), "missing_value"),
        ((2, "ab ", 1), "too_long"),
        ((2, "a", -1), "broken_rule"),
        ((1, "b", 1), "repeated_key"),
    ],
)
def test_each_constraint_type_raises_violation(spark, row, fault):
    with pytest.raises(ConstraintViolation, match=fault):
        CONSTRAINTS.enforce(spark.createDataFrame([(1, "a", 0), row], LONG))


def test_constraints_allow_null_rule_results_empty_strings_and_multibyte_characters(
    spark,
):
    CONSTRAINTS.enforce(spark.createDataFrame([(1, "", None), (2, "𠮷𠮷", 0)], LONG))


def test_every_incoming_row_is_loaded_or_quarantined(spark):
    incoming = spark.createDataFrame(
        [(1, "a", 1)] * 3 + [(1, "b", 1), (1, None, 1), (2, "long", 1), (3, "c", 1)],
        LONG,
    )
    loaded, rejected = validate_load(incoming, CONSTRAINTS)
    assert_same_rows(loaded, [(1, "a", 1), (3, "c", 1)])
    assert_same_rows(
        rejected.drop("n"),
        [
            (1, "a", 2, "repeated_key"),
            (1, "b", 1, "repeated_key"),
            (1, None, 1, "missing_value"),
            (2, "long", 1, "too_long"),
        ],
    )


def test_invalid_row_still_counts_toward_duplicate_key_check(spark):
    target = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (None, "a", 1)], LONG)
    incoming = spark.createDataFrame(
        [(1, "z", 1), (2, "b", 1), (2, None, 1), (3, "c", 1), (3, "c", 1)], LONG
    )
    validated = validate_inserts(incoming, target, CONSTRAINTS)
    assert_same_rows(
        validated.drop("n"),
        [
            (1, "z", 1, "existing_key"),
            (2, "b", 1, "repeated_key"),
            (2, None, 1, "missing_value"),
            (3, "c", 2, None),
        ],
    )
    updated_target = target.union(
        validated.filter("reason IS NULL").select(*target.columns)
    )
    assert (
        validate_inserts(incoming, updated_target, CONSTRAINTS)
        .filter("reason IS NULL")
        .isEmpty()
    )
