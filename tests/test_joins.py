"""Test join operators against brute-force results, including null and duplicate keys."""

import os.path
import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from rowfold.operators.asof import join_as_of
from rowfold.operators.grids import cross_join_categories
from rowfold.operators.joins import look_up, outer_join, where_exists, where_not_exists
from rowfold.operators.multiway import JOIN_STRATEGIES, join_all, join_salted
from rowfold.operators.prefixes import match_longest_prefix, find_longest_prefix_codes
from rowfold.operators.sets import intersect_distinct, except_distinct
from rowfold.plans.explain import plan_text
from rowfold.plans.sizing import BROADCAST_LIMIT_SETTING
from rowfold.session import temporary_settings
from tests.support import assert_same_rows

LEFT = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
RIGHT_ROWS = [(1, "x"), (1, "y"), (2, None), (4, "z"), (None, "w")]


@pytest.fixture(scope="module")
def left(spark):
    return spark.createDataFrame(LEFT, "key INT, ours STRING").checkpoint()


@pytest.fixture(scope="module")
def right(spark):
    return spark.createDataFrame(RIGHT_ROWS, "key INT, theirs STRING").checkpoint()


def test_null_keys_never_match_in_semi_and_anti_joins(left, right):
    assert_same_rows(where_exists(left, right, ["key"]), LEFT[:3])
    assert_same_rows(where_not_exists(left, right, ["key"]), LEFT[3:])


@pytest.mark.parametrize("keep", ["left", "right"])
def test_outer_join_matches_builtin_join(left, right, keep):
    assert_same_rows(
        outer_join(left, right, ["key"], keep), left.join(right, "key", keep)
    )


def test_lookup_fails_only_when_duplicate_key_is_matched(left, right):
    result = look_up(left, right, {"key": "key"}, {"found": "theirs"})
    assert_same_rows(
        result.filter("ours <> 'a'"),
        [(2, "b", None), (3, "c", None), (None, "d", None)],
    )
    with pytest.raises(Exception, match="More than one row matches"):
        result.collect()


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_all_join_strategies_return_same_rows(left, right, strategy):
    joined = join_all([left, right, right.toDF("key", "again")], ["key"], strategy)
    triples = product(LEFT, RIGHT_ROWS, RIGHT_ROWS)
    assert_same_rows(
        joined,
        [(*a, b[1], c[1]) for a, b, c in triples if a[0] == b[0] == c[0] is not None],
    )
    operator_by_strategy = {
        "broadcast": "BroadcastHash",
        "merge": "SortMerge",
        "shuffle_hash": "ShuffledHash",
    }
    assert operator_by_strategy.get(strategy, "Join") in plan_text(joined)


def test_salted_join_preserves_duplicate_row_pairs(spark):
    rng = random.Random(8)
    left, right = (
        [
            (key, rng.choice([None, 0, 0, rng.randrange(50)]))
            for key, count in counts.items()
            for _ in range(count)
        ]
        for counts in (
            {1: 40, 2: 90, 3: 1, 4: 2, 5: 50, None: 9},
            {1: 23, 2: 1, 3: 70, 4: 2, None: 9},
        )
    )
    tables = spark.createDataFrame(left, "key INT, a INT"), spark.createDataFrame(
        right, "key INT, b INT"
    )
    expected = [(*a, b[1]) for a, b in product(left, right) if a[0] == b[0] is not None]
    assert_same_rows(join_salted(*tables, ["key"], tile_rows=10), expected)


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    duplicates = spark.range(1000).selectExpr("'hot' AS key")
    joined = join_salted(duplicates, duplicates, ["key"], tile_rows=10_000)
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 250_000


def test_salted_join_detects_skew_that_appears_only_in_last_join(spark):
    tables = [
        spark.range(110).selectExpr("id div 105 AS key", f"id AS {name}")
        for name in "abc"
    ]
    joined = join_all(tables, ["key"], "salted")
    assert "__left_share" in plan_text(joined)
    checksums = ("count(*)", "sum(hash(key, a, b, c))")
    assert (
        joined.selectExpr(*checksums).first()
        == join_all(tables, ["key"]).selectExpr(*checksums).first()
    )


def test_broadcast_request_is_ignored_above_size_limit(spark, left, right):
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        assert "Broadcast" not in plan_text(
            join_all([left, right], ["key"], "broadcast")
        )


@pytest.mark.parametrize(
    "join",
    [
        where_exists,
        where_not_exists,
        outer_join,
        lambda left, right, on: join_all([left, right], on),
    ],
)
def test_join_without_keys_is_rejected(left, right, join):
    with pytest.raises(ValueError, match="key column"):
        join(left, right, [])


@pytest.mark.parametrize("bundle_size, limit", [(1000, 10**6), (2, 0)])
def test_cross_join_pairs_each_row_with_each_category_once(
    spark, left, right, bundle_size, limit
):
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        grid = cross_join_categories(left, right.union(right), "theirs", bundle_size)
        assert_same_rows(
            grid, [(*row, category) for row in LEFT for _, category in RIGHT_ROWS]
        )


def test_set_operations_treat_nulls_as_equal(spark):
    left_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "b"), (2, "b"), (None, None)], "n INT, s STRING"
    )
    right_df = spark.createDataFrame(
        [(1, None), (2, "B"), (None, None)], "other INT, names STRING"
    )
    assert_same_rows(intersect_distinct(left_df, right_df), [(1, None), (None, None)])
    assert_same_rows(except_distinct(left_df, right_df), [(2, "b")])


@pytest.mark.parametrize("same_time_counts", [False, True])
def test_as_of_join_matches_latest_prior_row(spark, tiny_slices, same_time_counts):
    rng = random.Random(1)
    keys = ["a", "a", "b", "c", None]
    rows = [
        (n, rng.choice(keys), rng.choice([None, 10, 10, rng.randint(0, 20)]))
        for n in range(120)
    ] * 2
    history = [
        (key, ts, rng.choice([None, ts]))
        for key in ("a", "b", None)
        for ts in (None, 3, 9, 10, 17)
    ]

    def get_value_as_of(key, ts):
        if key is None or ts is None:
            return None
        matches = [
            row
            for row in history
            if row[0] == key and row[1] is not None and row[1] < ts + same_time_counts
        ]
        return matches[-1][2] if matches else None

    joined = join_as_of(
        spark.createDataFrame(rows, "id INT, key STRING, at INT"),
        spark.createDataFrame(history, "key STRING, at INT, value INT"),
        ["key"],
        "at",
        same_time_counts=same_time_counts,
    )
    assert_same_rows(joined, [(*row, get_value_as_of(*row[1:])) for row in rows])


def test_longest_prefix_matches_brute_force(spark):
    rng = random.Random(2)
    candidates = {"".join(rng.choices("01𠮷", k=rng.randint(0, 4))) for _ in range(25)}
    codes = [
        "",
        "9",
        None,
        "0" * 5000,
        *["".join(rng.choices("012𠮷", k=rng.randint(1, 6))) for _ in range(60)],
    ]
    expected = []
    for code in codes:
        prefix_lengths = {
            other: len(os.path.commonprefix([code or "", other]))
            for other in candidates
        }
        best_matches = [
            other
            for other in candidates
            if 0 < prefix_lengths[other] == max(prefix_lengths.values())
        ]
        expected.append(
            (
                code,
                max(prefix_lengths.values()),
                len(best_matches),
                min(best_matches, default=None),
            )
        )

    def create_codes_df(values):
        return spark.createDataFrame([(value,) for value in values], "code STRING")

    assert_same_rows(
        match_longest_prefix(
            create_codes_df(codes), create_codes_df(candidates), "code"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "wanted, nearest", [("527", ["520", "521"]), ("520", ["520"]), ("777", [])]
)
def test_longest_prefix_codes_include_ties(spark, wanted, nearest):
    candidates = spark.createDataFrame(
        [("520",), ("521",), ("530",), ("620",), (None,)], "code STRING"
    )
    assert_same_rows(
        find_longest_prefix_codes(candidates, "code", wanted),
        [(code,) for code in nearest],
    )
