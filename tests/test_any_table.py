"""Tests that operators do not depend on column names or on unrelated columns."""

import pytest
from pyspark.sql.functions import col, lit

from rowfold.operators import (
    asof,
    extremes,
    grids,
    hierarchy,
    intervals,
    median,
    multiway,
    ranking,
    runs,
    trends,
)
from rowfold.operators.constraints import Constraints
from rowfold.operators.screening import validate_inserts
from rowfold.operators.series import Series
from rowfold.operators.sets import intersect_distinct
from rowfold.operators.statistics import estimated_statistics, find_frequent_values
from tests.support import assert_same_rows

SIMPLE_COLUMN_NAMES = ("key", "n", "first", "after", "extra")
EDGE_CASE_COLUMN_NAMES = ("the key", "count", "select", "終了 日", "in_first")


def make_series(df, key, order_col):
    return Series.of(df, [key], [order_col])


OPERATORS = {
    "as of": lambda df, key, n, *_: asof.join_as_of(
        df, df.select(key, n, col(n).alias("was")), [key], n
    ),
    "chains": lambda df, key, n, start, end, _: hierarchy.find_deepest_rows(
        df, hierarchy.Links([key], start, end)
    ),
    "coverage": lambda df, key, n, *_: intervals.audit_coverage(
        df.withColumn("m", lit(9)), [key], n, "m", 0, 9
    ),
    "estimates": lambda df, *_: estimated_statistics(df).drop("column_name"),
    "extremes": lambda df, key, n, *_: extremes.rows_at_extreme(df, [key], n),
    "frequent": lambda df, key, n, *_: find_frequent_values(df, n, 0.02, 0.001),
    "grid": lambda df, key, n, *_: grids.cross_join_categories(df.drop(key), df, key),
    "intersection": lambda df, *_: intersect_distinct(df, df),
    "median": lambda df, key, n, *_: median.exact_median(df, n, [key]),
    "overlaps": lambda df, key, n, start, end, _: intervals.find_overlapping_pairs(
        df, [key], n, start, end
    ),
    "ranks": lambda df, key, n, *_: ranking.with_ranks(
        df, ranking.Ranking(n, [key], rank="rank")
    ),
    "salted join": lambda df, key, *_: multiway.join_salted(
        df, df.select(key), [key], tile_rows=20
    ),
    "screening": lambda df, key, n, *_: validate_inserts(
        df, df.limit(0), Constraints(key=[key])
    ),
    "streaks": lambda df, key, n, start, *_: runs.streaks(
        make_series(df, key, n), start
    ),
    "suppression": lambda df, key, n, start, end, extra: trends.suppress_repeats(
        make_series(df, key, n), extra
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_names_and_nested_columns(spark, tiny_slices, name):
    df = spark.range(24).selectExpr(
        "id div 20",
        "int(id)",
        "date_from_unix_date(int(id))",
        "if(id < 17, date_from_unix_date(int(id) + 2), NULL)",
        "named_struct('part', id div 3)",
    )
    actual, expected = (
        OPERATORS[name](df.toDF(*columns), *columns).collect()
        for columns in (EDGE_CASE_COLUMN_NAMES, SIMPLE_COLUMN_NAMES)
    )
    assert expected
    assert_same_rows(actual, expected)
