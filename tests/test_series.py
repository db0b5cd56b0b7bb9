"""Tests that sliced windows match standard windows for any slice boundaries and distribute hot keys across tasks."""

import math
import random
import time
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    first,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from rowfold.operators import measures
from rowfold.operators.frames import with_bounded_window
from rowfold.operators.runs import find_gaps, find_islands, streaks
from rowfold.operators.series import SLICE, Series
from rowfold.operators.trends import (
    SIGNS,
    decumulate,
    fill_calendar,
    fill_forward,
    fill_from_first,
    suppress_repeats,
    with_trend,
)
from rowfold.plans.explain import plan_text
from rowfold.plans.slicing import MAX_SLICES, SLICE_ROWS_SETTING
from rowfold.session import temporary_settings
from tests.support import assert_same_rows

SCHEMA = "key STRING, seq BIGINT, val INT"
with_few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_series(spark, values):
    return Series.of(
        spark.createDataFrame([("a", *pair) for pair in enumerate(values)], SCHEMA),
        ["key"],
        ["seq"],
    )


def column(df, name="val"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.seq)]


@pytest.fixture(scope="module")
def ragged(spark):
    """Return a skewed DataFrame with a null key, null sequence numbers and long runs of null values."""
    rng = random.Random(3)
    rows = [
        (
            key,
            None if index == 0 else index * 7,
            None if 10 < index < 40 or rng.random() < 0.3 else rng.randint(-5, 5),
        )
        for key, count in [(None, 45), ("", 1), ("hot", 90), ("few", 3), ("z", 30)]
        for index in range(count)
    ]
    return spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA).checkpoint()


@pytest.mark.parametrize("keys, order", [(["key"], ["seq"]), ([], ["key", "seq"])])
def test_measures_match_native_window_functions(ragged, tiny_slices, keys, order):
    series = Series.of(ragged, keys, order)
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cases = [
        (measures.row_number(), row_number().over(window)),
        (measures.lag_row("seq", "val"), lag(struct("seq", "val")).over(window)),
        (measures.lead_row("val"), lead(struct("val")).over(window)),
        (measures.latest("val"), last("val", True).over(window)),
        (measures.earliest("val"), first("val", True).over(window)),
        (measures.running_sum("val"), F.sum("val").over(window)),
        (measures.running_min("val"), F.min("val").over(window)),
        (measures.running_max("val"), F.max("val").over(window)),
        (
            measures.running_max("val", include_current=False),
            F.max("val").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        (measures.series_sum("val"), F.sum("val").over(unbounded_window)),
        (measures.series_size(), F.count("*").over(unbounded_window)),
    ]
    assert len(series.cuts.points) > 50
    assert_same_rows(
        series.add(**{f"m{n}": measure for n, (measure, _) in enumerate(cases)}).rows,
        ragged.select("*", *[window_expr for _, window_expr in cases]),
    )


@pytest.mark.parametrize(
    "kind, values",
    [
        ("DOUBLE", [None, -math.inf, -1.5, 0.0, 1e-300, math.inf, math.nan]),
        ("STRING", [None, "", '"', "\\", "a", "￮", "𠮷"]),
        (
            "DECIMAL(30, 10)",
            [
                Decimal("-1e19"),
                Decimal("1e-10"),
                Decimal("10000000000000000000.0000000001"),
            ],
        ),
        ("TIMESTAMP_NTZ", [datetime(2020, 1, 1, microsecond=n) for n in range(4)]),
        ("DATE", [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]),
    ],
)
def test_slice_boundaries_support_multiple_data_types(spark, tiny_slices, kind, values):
    rows = [(value, repetition) for value in values for repetition in range(5)]
    series = Series.of(
        spark.createDataFrame(rows[::-1], f"value {kind}, turn INT"),
        [],
        ["value", "turn"],
    )
    assert series.is_sliced
    assert_same_rows(
        series.add(n=measures.row_number()).rows,
        [(*row, n) for n, row in enumerate(rows, start=1)],
    )


def test_partition_keys_respect_collation(spark, tiny_slices):
    df = spark.range(40).selectExpr(
        "if(id < 30 OR id % 2 = 0, 'key', 'KEY') COLLATE UTF8_LCASE AS key", "id"
    )
    series = Series.of(df, ["key"], ["id"])
    assert series.is_sliced
    assert series.add(n=measures.row_number()).rows.filter("n <> id + 1").isEmpty()


def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key", "id * id AS seq"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        series = Series.of(df, ["key"], ["seq"]).add(n=measures.row_number())
        hot_key_df = series.rows.withColumn("task", spark_partition_id()).filter(
            "key = -1"
        )
        task_stats = (
            hot_key_df.groupBy("task")
            .agg(F.count("n").alias("rows"), F.max("n").alias("last"))
            .collect()
        )
    assert {point["key"] for point in series.cuts.points} == {-1}
    assert max(task.last for task in task_stats) == 100_000
    assert max(task.rows for task in task_stats) < 300_000 / 8


def test_short_series_use_unsliced_window_plan(spark):
    series = Series.of(
        spark.range(100_000).selectExpr("id div 10 AS key", "id"), ["key"], ["id"]
    )
    plan = plan_text(series.add(n=measures.row_number()).rows)
    assert plan.count("Exchange") == 1 and SLICE not in plan


def test_hot_key_rows_are_deduplicated_before_shuffle(spark):
    feed_df = (
        spark.range(90_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS seq")
        .selectExpr("seq div 10 AS key", "seq")
    )
    deduplicated_df = (
        Series.of_feed(feed_df, ["key"], ["seq"]).add(n=measures.row_number()).rows
    )
    assert "HashAggregate" in plan_text(deduplicated_df).split("Exchange")[-1]
    assert deduplicated_df.count() == 60_001


def test_planning_stays_fast_at_max_slices(spark):
    with temporary_settings(
        spark, {SLICE_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "20000"}
    ):
        series = Series.of(spark.range(4 * MAX_SLICES), [], ["id"])
    start_time = time.monotonic()
    result_df = (
        series.add(n=measures.row_number()).add(total=measures.running_sum("n")).rows
    )
    assert MAX_SLICES / 2 < len(series.cuts.points) <= MAX_SLICES
    assert (
        result_df.filter("total = (id + 1) * (id + 2) div 2").count() == 4 * MAX_SLICES
    )
    assert time.monotonic() - start_time < 120


def test_per_requires_prefix_of_order_columns(ragged):
    with pytest.raises(ValueError, match="prefix"):
        Series.of(ragged, [], ["key", "seq"]).per("seq")


@pytest.mark.parametrize("block_rows", [2, 16])
def test_window_frames_span_block_boundaries(ragged, tiny_slices, block_rows):
    def build_exprs(window):
        return {
            "lagged": lag("val", 5).over(window),
            "around": F.sum("val").over(window.rowsBetween(-2, 3)),
        }

    assert_same_rows(
        with_bounded_window(
            Series.of(ragged, ["key"], ["seq"]),
            build_exprs,
            back=5,
            ahead=3,
            block_rows=block_rows,
        ),
        ragged.withColumns(build_exprs(Window.partitionBy("key").orderBy("seq"))),
    )


def test_fill_forward_and_fill_from_first_differ_after_value_changes(spark):
    series = make_series(spark, [None, 4, None, 9, None])
    assert column(fill_forward(series, "val")) == [None, 4, 4, 9, 9]
    assert column(fill_from_first(series, "val")) == [None, 4, 4, 9, 4]


def test_suppress_repeats_compares_with_original_previous_value(spark):
    assert column(
        suppress_repeats(make_series(spark, [2, 2, 2, None, 2, 3]), "val")
    ) == [2, None, None, None, 2, 3]


def test_trends_do_not_overflow(spark):
    series = make_series(spark, [-(2**31), 2**31 - 1, 2**31 - 1, -(2**31), None, 1])
    assert column(with_trend(series, "val", SIGNS), "trend") == [
        None,
        "+",
        "=",
        "-",
        None,
        None,
    ]


def test_nonadjacent_streaks_with_same_trend_are_not_merged(spark):
    df = streaks(make_series(spark, [1, 2, 4, 4, 5, 3, 0]), "val", SIGNS).drop("key")
    assert_same_rows(
        df,
        [
            ("+", 1, 2, 2, 1, 4),
            ("=", 3, 3, 1, 4, 4),
            ("+", 4, 4, 1, 4, 5),
            ("-", 5, 6, 2, 5, 0),
        ],
    )


def test_fill_calendar_includes_leap_day(spark):
    quotes_df = spark.createDataFrame(
        [(date(2012, 2, 28), 1), (date(2012, 3, 1), 2)], "day DATE, price INT"
    )
    filled_df = fill_calendar(Series.of(quotes_df, [], ["day"]), "each").select(
        "each", "price"
    )
    assert_same_rows(
        filled_df,
        [(date(2012, 2, 28), 1), (date(2012, 2, 29), 1), (date(2012, 3, 1), 2)],
    )


@with_few_examples
@given(st.lists(st.integers(0, 2), min_size=12, max_size=40))
def test_fill_forward_inverts_suppress_repeats(spark, tiny_slices, values):
    suppressed_df = suppress_repeats(make_series(spark, values), "val")
    assert (
        column(fill_forward(make_series(spark, column(suppressed_df)), "val")) == values
    )


@with_few_examples
@given(st.lists(st.integers(-1000, 1000), min_size=12, max_size=40))
def test_decumulate_inverts_running_sum(spark, tiny_slices, values):
    totals = make_series(spark, values).add(total=measures.running_sum("val"))
    assert column(decumulate(totals, "total", "amount"), "amount") == values


@with_few_examples
@given(st.sets(st.integers(-20, 20), min_size=12))
def test_gaps_and_islands_cover_range_without_overlap(spark, tiny_slices, numbers):
    series = Series.of(
        spark.createDataFrame([(n,) for n in numbers], "n INT"), [], ["n"]
    )
    gaps = find_gaps(series).collect()
    islands = find_islands(series).collect()
    assert len(islands) == len(gaps) + 1
    assert sorted(n for low, high in islands for n in range(low, high + 1)) == sorted(
        numbers
    )
    covered_values = sorted(
        n for low, high in gaps + islands for n in range(low, high + 1)
    )
    assert covered_values == list(range(min(numbers), max(numbers) + 1))


def test_gaps_and_islands_handle_bigint_limits(spark):
    low, high = -(2**63), 2**63 - 1
    series = Series.of(
        spark.createDataFrame([(low,), (low + 1,), (high,)], "n BIGINT"), [], ["n"]
    )
    assert_same_rows(find_gaps(series), [(low + 2, high - 1)])
    assert_same_rows(find_islands(series), [(low, low + 1), (high, high)])
