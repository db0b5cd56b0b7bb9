"""Test interval operators on date and age ranges against brute-force and hand-computed results."""

import random
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql.functions import count, expr, spark_partition_id

from rowfold.operators import intervals
from rowfold.operators.intervals import (
    audit_coverage,
    merge_spans,
    find_overlapping_pairs,
    find_keys_with_total_length,
    total_days,
)
from rowfold.operators.series import Series
from rowfold.session import temporary_settings
from tests.support import assert_same_rows

INTERVALS_SCHEMA = "id INT, room STRING, first DATE, after DATE"
BANDS_SCHEMA = "list STRING, low INT, high INT"


def day(offset):
    return date(1970, 1, 1) + timedelta(days=offset)


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(4)
    spans = [(-1, "a", date(1, 1, 1), date(9999, 12, 31))]
    for span_id in range(150):
        start = rng.randint(-70, 70)
        spans.append(
            (
                span_id,
                rng.choice(["a", "b", None]),
                day(start),
                day(start + rng.randint(-2, 34)),
            )
        )
    candidate_pairs = [
        (a[0], b[0], a[1], (min(a[3], b[3]) - max(a[2], b[2])).days)
        for a, b in combinations(spans, 2)
        if a[1] == b[1] is not None
    ]
    df = spark.createDataFrame([*spans, (999, "a", None, day(0))], INTERVALS_SCHEMA)
    assert_same_rows(
        find_overlapping_pairs(df, ["room"], "id", "first", "after"),
        [row for row in candidate_pairs if row[3] > 0],
    )


def test_hot_key_without_overlaps_produces_no_pairs(spark):
    adjacent_df = spark.range(200_000).selectExpr(
        "id",
        "'a' AS room",
        "date_from_unix_date(int(id * 3)) AS first",
        "date_from_unix_date(int(id * 3 + 3)) AS after",
    )
    assert (
        find_overlapping_pairs(adjacent_df, ["room"], "id", "first", "after").count()
        == 0
    )


def test_pairs_for_skewed_date_are_distributed_across_partitions(spark):
    stays_df = spark.range(3000).selectExpr(
        "id", "'a' AS room", "DATE '2013-11-01' AS first", "first + 1 AS after"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        pairs_df = find_overlapping_pairs(stays_df, ["room"], "id", "first", "after")
        aggregates = count("*"), expr("sum(first_id * second_id * shared_days)")
        _, counts, checksums = zip(
            *pairs_df.groupBy(spark_partition_id()).agg(*aggregates).collect()
        )
    assert sum(counts) == 4_498_500 and max(counts) < sum(counts) / 8
    assert sum(checksums) == sum(
        second_id * second_id * (second_id - 1) // 2 for second_id in range(3000)
    )


def test_open_ended_interval_adds_no_probe_rows_for_other_keys(spark, monkeypatch):
    spans = [
        (0, "a", day(0), date(9999, 12, 31)),
        (1, "b", day(0), day(1)),
        (2, "b", day(0), day(2)),
    ]
    probe_dfs = []
    monkeypatch.setattr(
        intervals, "joined_by_shuffle", lambda df: probe_dfs.append(df) or df
    )
    pairs_df = find_overlapping_pairs(
        spark.createDataFrame(spans * 2, INTERVALS_SCHEMA),
        ["room"],
        "id",
        "first",
        "after",
    )
    assert_same_rows(pairs_df, [(1, 2, "b", 1)])
    assert_same_rows(probe_dfs[0].groupBy("room").count(), [("a", 22), ("b", 4)])


def test_merges_nested_and_adjacent_spans(spark, tiny_slices):
    bounds = [
        (0, 30),
        *[(n, n + 1) for n in range(1, 24, 2)],
        (30, 31),
        (32, 33),
        (32, 35),
    ]
    df = spark.createDataFrame(
        [(n, "a", day(start), day(end)) for n, (start, end) in enumerate(bounds)],
        INTERVALS_SCHEMA,
    )
    merged_df = merge_spans(Series.of(df, ["room"], ["first", "id"]), "after")
    assert_same_rows(
        merged_df, [("a", day(0), day(31), 14), ("a", day(32), day(35), 2)]
    )


def test_total_days_sums_overlapping_and_reversed_spans_without_adjustment(spark):
    spans = [
        (1, "a", day(0), day(40)),
        (2, "a", day(0), day(5)),
        (3, "a", day(9), day(7)),
        (4, None, day(0), day(1)),
    ]
    assert_same_rows(
        total_days(
            spark.createDataFrame(spans, INTERVALS_SCHEMA),
            ["room"],
            "first",
            "after",
            "n",
        ),
        [("a", 43)],
    )


def test_audit_coverage_detects_gap_masked_by_overlap_in_total_length(spark):
    bands_df = spark.createDataFrame(
        [
            *[("whole", 0, 4), ("whole", 5, 9), ("whole", 5, 9)],
            *[("hidden", 0, 5), ("hidden", 4, 7)],
            *[("beyond", -9, 20), ("beyond", -8, 0)],
            *[("void", None, 9), ("void", 9, 0)],
        ],
        BANDS_SCHEMA,
    )
    assert_same_rows(
        find_keys_with_total_length(bands_df, ["list"], "low", "high", 10),
        [("whole",), ("hidden",)],
    )
    assert_same_rows(
        audit_coverage(bands_df, ["list"], "low", "high", 0, 9),
        [
            ("whole", 0, 0, None),
            ("hidden", 2, 2, 8),
            ("beyond", 0, 1, None),
            ("void", 10, 0, 0),
        ],
    )
