"""Test ranking, median, ID sequence and min/max operators against brute-force results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from rowfold.operators.extremes import (
    first_minus_last,
    first_per_group,
    rows_at_extreme,
    top_n_rows,
)
from rowfold.operators.median import exact_median, median_of_series
from rowfold.operators.ranking import (
    IdSequence,
    Ranking,
    with_ranks,
    with_row_numbers,
    with_sequence_ids,
)
from rowfold.operators.series import Series
from tests.support import assert_same_rows

SCHEMA = "id INT, key STRING, value INT"
RNG = random.Random(5)
ROWS = [
    (
        n,
        RNG.choice(["a", "a", "b", None]),
        RNG.choice([None, 7, 7, RNG.randint(-40, 40)]),
    )
    for n in range(200)
]
ROWS += [
    (200, "only null", None),
    (201, "one", 3),
    (202, "two", 2**31 - 1),
    (203, "two", 2**31 - 2),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA).checkpoint()


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("descending", [False, True])
def test_rank_and_dense_rank_match_brute_force(rows, tiny_slices, keys, descending):
    def sort_key(value):
        return (-1 if descending else 1) * (-1000 if value is None else value)

    expected = []
    for row in ROWS:
        preceding = [
            v
            for _, key, v in ROWS
            if (not keys or key == row[1]) and sort_key(v) < sort_key(row[2])
        ]
        expected.append((*row, len(preceding) + 1, len(set(preceding)) + 1))
    assert_same_rows(
        with_ranks(rows, Ranking("value", keys, descending, "rank", "dense")), expected
    )


def test_medians_are_exact_and_ignore_nulls(rows, tiny_slices):
    values_by_key = {
        key: [row[2] for row in ROWS if row[1] == key and row[2] is not None]
        for _, key, _ in ROWS
    }
    expected = [
        (key, float(statistics.median(values)) if values else None)
        for key, values in values_by_key.items()
    ]
    assert_same_rows(exact_median(rows, "value", ["key"]), expected)
    assert_same_rows(
        median_of_series(Series.of(rows, ["key"], ["value", "id"])), expected
    )


@pytest.mark.parametrize(
    "values, median",
    [
        ([1, 1, 1, 4, 4, 9], 2.5),
        ([1, 4, 4, 9], 4.0),
        ([None, 1, 2, 9], 2.0),
        ([], None),
    ],
)
def test_median_handles_ties_at_midpoint(spark, values, median):
    assert_same_rows(
        exact_median(spark.createDataFrame([(v,) for v in values], "v INT"), "v"),
        [(median,)],
    )


def test_renumbering_preserves_column_type_and_position(spark):
    df = spark.createDataFrame([(9, "a", 20), (None, "a", 10), (9, "b", 30)], SCHEMA)
    renumbered = with_row_numbers(df, ["key"], ["value"], "id")
    assert renumbered.dtypes == df.dtypes
    assert_same_rows(renumbered, [(2, "a", 20), (1, "a", 10), (1, "b", 30)])


@pytest.mark.parametrize(
    "sequence, drawn, ids",
    [
        (IdSequence(), 0, [1, 2, 3, 4, 5, 6]),
        (IdSequence(start=0, low=0), 0, [0, 1, 2, 3, 4, 5]),
        (IdSequence(high=4, cycle=True), 2, [3, 4, 1, 2, 3, 4]),
        (IdSequence(start=5, step=3, low=1, high=9, cycle=True), 0, [5, 8, 1, 4, 7, 1]),
        (
            IdSequence(start=2, step=-2, low=0, high=5, cycle=True),
            0,
            [2, 0, 5, 3, 1, 5],
        ),
    ],
)
def test_sequences_step_and_cycle(spark, sequence, drawn, ids):
    assert_same_rows(
        with_sequence_ids(Series.of(spark.range(6), [], ["id"]), sequence, "n", drawn),
        enumerate(ids),
    )


def test_non_cycling_sequence_raises_when_exhausted(spark):
    with pytest.raises(Exception, match="sequence ends at 5"):
        with_sequence_ids(
            Series.of(spark.range(6), [], ["id"]), IdSequence(high=5), "n"
        ).collect()


def test_first_per_group_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(2, "a", 5), (1, "a", None), (None, None, 8), (0, None, 9)], SCHEMA
    )
    assert_same_rows(
        first_per_group(df, ["key"], ["id"]), [(1, "a", None), (None, None, 8)]
    )
    assert_same_rows(
        first_per_group(df, ["key"], ["value", "id"]), [(1, "a", None), (None, None, 8)]
    )


def test_first_minus_last_does_not_overflow(spark):
    df = spark.createDataFrame(
        [(3, "a", -(2**31)), (1, "a", 2**31 - 1), (2, "a", 0), (1, "b", 6)], SCHEMA
    )
    assert_same_rows(
        first_minus_last(df, ["key"], ["id"], "value", "d"),
        [("a", 2**32 - 1), ("b", 0)],
    )


def test_rows_at_extreme_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, 2), (2, None, 2), (3, None, 3), (4, "b", None), (5, "c", 3)], SCHEMA
    )
    assert_same_rows(
        rows_at_extreme(df, ["key"], "value").select("id"), [(1,), (2,), (5,)]
    )
    assert_same_rows(rows_at_extreme(df, [], "value", F.max).select("id"), [(3,), (5,)])


def test_top_rows_are_numbered_in_order(spark):
    assert_same_rows(
        top_n_rows(spark.range(1000), 2, [desc("id")]), [(1, 999), (2, 998)]
    )
    assert_same_rows(top_n_rows(spark.range(1), 5, ["id"]), [(1, 0)])
