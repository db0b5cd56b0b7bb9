"""Test inequality join aggregates against a naive join that produces every matching pair."""

import math
import random
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from rowfold.operators import inequalities
from rowfold.operators.inequalities import (
    COMPARISONS,
    Inequality,
    with_first_match,
    with_match_aggregates,
)
from rowfold.operators.totals import count_of, max_of, min_of, sum_of
from rowfold.plans.explain import plan_text
from rowfold.plans.slicing import SLICE_ROWS_SETTING
from rowfold.plans.workspace import materialize
from rowfold.session import temporary_settings
from tests.support import LARGE_DATA_CONFIG, assert_same_rows

VALUES = {
    "key STRING": ["hot", "hot", "hot", "a", "b", ""],
    "number BIGINT": [-(2**63), 2**63 - 1, 0, 0, 0, *range(-4, 5)],
    "word STRING": ["", " ", "a", "B", "é", "￮", "𠮷"],
    "ratio DOUBLE": [math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, -2.0],
    "day DATE": [date(2020, 1, day) for day in range(1, 20)],
    "amount INT": [-(2**31), 2**31 - 1, 1, 5],
}
AGGREGATES = {
    "count(other.id)": count_of(),
    "count(other.day)": count_of("day"),
    "sum(other.amount)": sum_of("amount"),
    "sum(other.ratio)": sum_of("ratio"),
    "min(other.ratio)": min_of("ratio"),
    "max(other.ratio)": max_of("ratio"),
    "min(other.day)": min_of("day"),
    "max(other.number)": max_of("number"),
}


@pytest.fixture(scope="module")
def tables(spark):
    """Return two DataFrames with ties, extreme values and nulls in every value column."""
    rng = random.Random(7)

    def make_table(size):
        rows = [
            (row_id, *(rng.choice([*values, None]) for values in VALUES.values()))
            for row_id in range(size)
        ]
        return materialize(
            spark.createDataFrame(rows, ", ".join(["id INT", *VALUES])), "values"
        )

    return make_table(150), make_table(250)


def assert_matches_naive_join(
    left_df, right_df, conditions, on=(), aggregates=AGGREGATES
):
    predicates = [
        f"other.{condition.theirs} {condition.comparison} own.{condition.own}"
        for condition in conditions
    ]
    join_condition = expr(
        " AND ".join([*predicates, *(f"other.{name} = own.{name}" for name in on)])
    )
    expected_df = (
        left_df.alias("own")
        .join(right_df.alias("other"), join_condition, "left")
        .groupBy("own.id")
        .agg(*map(expr, aggregates))
    )
    named_aggs = {
        f"total{index}": aggregate
        for index, aggregate in enumerate(aggregates.values())
    }
    result_df = with_match_aggregates(left_df, right_df, conditions, named_aggs, on)
    assert result_df.columns == [*left_df.columns, *named_aggs]
    assert [dtype for _, dtype in result_df.select("id", *named_aggs).dtypes] == [
        dtype for _, dtype in expected_df.dtypes
    ]
    assert_same_rows(result_df.select("id", *named_aggs), expected_df)


@pytest.mark.parametrize(
    "comparison, column", list(zip(COMPARISONS, ["number", "word", "ratio", "day"]))
)
def test_one_inequality(tables, tiny_slices, comparison, column):
    assert_matches_naive_join(
        *tables,
        [Inequality(column, comparison, column)],
        ["key"] if "=" in comparison else [],
    )


@pytest.mark.parametrize(
    "first, second, on",
    [
        ("number < number", "word <= word", []),
        ("ratio >= ratio", "day > day", []),
        ("number <= amount", "day > day", ["key"]),
        ("word > word", "ratio >= ratio", ["key"]),
        ("number < amount", "amount < number", ["key", "day"]),
    ],
)
def test_two_inequalities(tables, tiny_slices, first, second, on):
    assert_matches_naive_join(
        *tables, [Inequality(*first.split()), Inequality(*second.split())], on
    )


def test_empty_right_table_produces_no_matches(tables):
    left_df, right_df = tables
    assert_matches_naive_join(
        left_df,
        right_df.limit(0),
        [Inequality("day", "<", "day"), Inequality("word", ">", "word")],
    )


def test_float_precision_loss_does_not_drop_or_duplicate_rows(spark):
    left_df = spark.range(2**60, 2**60 + 3)
    right_df = spark.sql("SELECT 0.5D AS ratio")
    counts_df = with_match_aggregates(
        left_df, right_df, [Inequality("ratio", "<", "id")], {"lower": count_of()}
    )
    assert_same_rows(counts_df, left_df.selectExpr("id", "1"))


@given(
    st.lists(st.integers(-9, 9), min_size=1).flatmap(
        lambda values: st.permutations(list(enumerate(values)))
    )
)
def test_reducer_aggregates_preceding_values_with_lower_rank(events):
    ranks, values = np.array(events).T
    expected = [
        sum(value for rank, value in events[:index] if rank < current_rank)
        for index, (current_rank, _) in enumerate(events)
    ]
    assert (
        inequalities._Reducer(np.add, 0).of_earlier_and_lower(values, ranks).tolist()
        == expected
    )


def test_counts_billions_of_pairs_in_balanced_tasks_despite_skew(spark, monkeypatch):
    oversized_groups = spark.sparkContext.accumulator(0)
    row_count = 90_000

    def track_oversized_groups(sweep):
        return lambda events, **kwargs: oversized_groups.add(
            len(events) > row_count / 5
        ) or sweep(events, **kwargs)

    for name in ("_sweep_stripe", "_sweep_band"):
        monkeypatch.setattr(
            inequalities, name, track_oversized_groups(getattr(inequalities, name))
        )
    df = spark.range(row_count).selectExpr(
        "id", "greatest(id, 30000) AS x", "-least(id, 60000) AS y"
    )
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        counts_df = with_match_aggregates(
            df, df, [Inequality(*"x<x"), Inequality(*"y>y")], {"before": count_of()}
        )
    assert (
        counts_df.filter("before = if(id <= 30000, 0, least(id, 60000))").count()
        == row_count
        and oversized_groups.value == 0
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_text(counts_df))


def test_rejects_overflow_and_unsupported_types_or_operators(tables):
    conditions = [Inequality("id", "<", "id"), Inequality("id", "<", "id")]
    with pytest.raises(OverflowError):
        with_match_aggregates(*tables, conditions, {"total": sum_of("number")})
    with pytest.raises(OverflowError):
        with_match_aggregates(
            *tables,
            conditions,
            {"total": sum_of(expr("CAST(if(id = 1, 10, 0) AS DECIMAL(38, 18))"))},
        )
    with pytest.raises(ValueError, match="type interval"):
        with_match_aggregates(*tables, conditions, {"total": sum_of(expr("day - day"))})
    with pytest.raises(ValueError, match="comparison"):
        Inequality("id", "<>", "id")


@pytest.mark.parametrize(
    "settings",
    [{}, {**LARGE_DATA_CONFIG, "spark.sql.ansi.enabled": "false"}],
    ids=["whole", "sliced"],
)
def test_two_inequalities_aggregate_strings_timestamps_and_decimals_exactly(
    spark, tables, settings
):
    left_df, right_df = tables
    typed_df = right_df.selectExpr(
        "*",
        "timestamp_micros(amount) AS moment",
        "CAST(amount / 8 AS DECIMAL(14, 3)) AS money",
        "CAST(amount * 1E-20BD AS DECIMAL(38, 20)) AS trace",
    )
    aggregates = {
        "min(other.word)": min_of("word"),
        "max(moment)": max_of("moment"),
        "max(trace)": max_of("trace"),
    }
    aggregates |= {"sum(money)": sum_of("money"), "sum(trace)": sum_of("trace")}
    conditions = [Inequality("day", "<", "day"), Inequality("number", ">=", "number")]
    with temporary_settings(spark, settings):
        assert_matches_naive_join(left_df, typed_df, conditions, ["key"], aggregates)


@pytest.mark.parametrize(
    "condition_count, descending", [(1, False), (2, False), (2, True)]
)
def test_first_match_returns_values_from_one_row_including_nulls(
    tables, tiny_slices, condition_count, descending
):
    left_df, right_df = tables
    comparison_cols = ["day", "number"][:condition_count]
    right_rows = right_df.collect()

    def find_first_match(left_row):
        matches = [
            row
            for row in right_rows
            if left_row.key is not None and row.key == left_row.key
        ]
        for name in comparison_cols:
            matches = [
                row
                for row in matches
                if None not in (row[name], left_row[name])
                and row[name] > left_row[name]
            ]
        sort_keys = [
            [(value is not None, value) for value in (row.amount, row.word, row.id)]
            for row in matches
        ]
        return (
            [value for _, value in (max if descending else min)(sort_keys)[1:]]
            if sort_keys
            else [None, None]
        )

    conditions = [Inequality(name, ">", name) for name in comparison_cols]
    output_cols = {"their_word": "word", "their_id": "id"}
    matched_df = with_first_match(
        left_df, right_df, conditions, ["amount"], output_cols, ["key"], descending
    )
    assert_same_rows(
        matched_df.select("id", *output_cols),
        [(row.id, *find_first_match(row)) for row in left_df.collect()],
    )
