"""Tests for column profiling across different schemas and table sizes."""

from datetime import date

from rowfold.operators.statistics import (
    column_statistics,
    estimate_percentiles,
    compute_selectivities,
)
from tests.support import assert_same_rows


def test_min_and_max_use_native_type_ordering(spark):
    rows = [
        (9, "", date(999, 1, 1), None),
        (10, "𠮷", date(2000, 1, 1), None),
        (10, "￮", None, None),
    ]
    df = spark.createDataFrame(
        rows, "frequency INT, column_name STRING, day DATE, nothing INT"
    )
    assert_same_rows(
        column_statistics(df),
        [
            ("frequency", 3, 0, 2, "9", "10"),
            ("column_name", 3, 0, 3, "", "𠮷"),
            ("day", 3, 1, 2, "0999-01-01", "2000-01-01"),
            ("nothing", 3, 3, 0, None, None),
        ],
    )


def test_statistics_support_tables_wider_than_grouping_limit(spark):
    wide_df = spark.range(100).selectExpr(*[f"id % {n} AS c{n}" for n in range(1, 71)])
    assert_same_rows(
        column_statistics(wide_df),
        [(f"c{n}", 100, 0, n, "0", str(n - 1)) for n in range(1, 71)],
    )


def test_selectivities_include_null_values(spark):
    df = spark.range(4).selectExpr("nullif(sign(id), 0) > 0 AS a", "'x' AS b")
    expected = [("a", None, 1, 0.25), ("a", "true", 3, 0.75), ("b", "x", 4, 1.0)]
    assert_same_rows(compute_selectivities(df, ["a", "b"]), expected)


def test_percentiles_stay_within_tolerance_when_merging_many_sketches(spark):
    df = spark.range(0, 3_000_000, numPartitions=24).selectExpr(
        "id * 7 % 3000000 / 3000000 AS share"
    )
    estimates = estimate_percentiles(df, "share").collect()
    assert len(estimates) == 99 and all(
        abs(estimate - percent / 100) < 0.001 for percent, estimate in estimates
    )
