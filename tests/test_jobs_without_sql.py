"""Test jobs with no SQL equivalent against brute-force results or their error bounds."""

import bisect
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowfold.jobs.address_books import ENTRY_COLUMNS, addresses_sorted_export
from rowfold.jobs.deliveries import ORDERS_AND_LINES_SQL
from rowfold.jobs.delivery_model import (
    late_delivery_model,
    evaluate_model,
    score_lines,
    train_model,
)
from rowfold.jobs.profiles import (
    approx_distinct_statistics,
    approx_frequent_customers,
    approx_price_quantiles,
)
from rowfold.jobs.quality import name_collation_groups
from rowfold.operators.statistics import find_frequent_values
from rowfold.sources.tables import StoredTable
from tests.support import assert_same_rows, normalize_for_collation, connect_duckdb


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table_columns(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()


def test_names_are_grouped_by_collation_key(spark, data_dir):
    groups = defaultdict(list)
    for name in read_table_columns(data_dir, "addresses")["name"]:
        if name is not None:
            groups[normalize_for_collation(name)].append(name)
    result = name_collation_groups(spark, data_dir)
    assert result.dtypes == [
        ("name", "string"),
        ("spelling_count", "bigint"),
        ("row_count", "bigint"),
    ]
    assert_same_rows(
        result, [(min(names), len(set(names)), len(names)) for names in groups.values()]
    )


@pytest.mark.parametrize("file_count", [None, 8])
def test_export_is_sorted_within_and_across_files(
    spark, data_dir, tmp_path, file_count
):
    result = addresses_sorted_export(spark, data_dir, str(tmp_path), file_count)
    files = sorted(tmp_path.rglob("part-*.parquet"), key=lambda path: path.name)
    exported_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    ages = [row[-1] for row in exported_rows]
    source = read_table_columns(data_dir, "addresses")
    assert ages == sorted(ages, key=lambda age: (age is None, -(age or 0)))
    assert len(files) == (file_count if file_count and exported_rows else 1)
    assert_same_rows(exported_rows, zip(*[source[name] for name in ENTRY_COLUMNS]))
    assert_same_rows(
        result,
        [(row_number, *row) for row_number, row in enumerate(exported_rows, start=1)],
    )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    column_stats = {
        (row[0], row[1]): row[2:]
        for row in approx_distinct_statistics(spark, data_dir).collect()
    }
    for table in ("receipts", "order_heads", "order_receipts"):
        for name, values in read_table_columns(data_dir, table).items():
            distinct_count = pytest.approx(len(set(values) - {None}), rel=0.05)
            assert column_stats.pop((table, name)) == (
                len(values),
                values.count(None),
                distinct_count,
            )
    assert not column_stats


def test_percentiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices = sorted(read_table_columns(data_dir, "receipts")["price"])
    estimates = sorted(approx_price_quantiles(spark, data_dir).collect())
    assert [percent for percent, _ in estimates] == (
        list(range(1, 100)) if prices else []
    )
    assert estimates == sorted(estimates, key=lambda row: row.price_estimate)
    for percent, price in estimates:
        rank = len(prices) * percent / 100
        tolerance = len(prices) / 1000 + 1
        lower_rank = bisect.bisect_left(prices, price)
        upper_rank = bisect.bisect_right(prices, price)
        assert (
            lower_rank < upper_rank
            and lower_rank <= rank + tolerance
            and upper_rank >= rank - tolerance
        )


def test_finds_all_frequent_customers(spark, data_dir):
    counts = Counter(read_table_columns(data_dir, "receipts")["cust_id"])
    total = counts.total()
    estimates = dict(approx_frequent_customers(spark, data_dir).collect())
    assert estimates.keys() >= {
        customer for customer, count in counts.items() if count >= 0.005 * total
    }
    for customer, estimate in estimates.items():
        assert counts[customer] >= 0.004 * total
        assert abs(estimate - counts[customer]) <= 0.001 * total


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 WHEN id % 10 = 2 THEN NULL ELSE id END AS v"
    ((value, estimate),) = find_frequent_values(
        spark.range(1_000_000).selectExpr(expr), "v", 0.005, 0.001
    ).collect()
    assert value == -1 and abs(estimate - 5000) <= 1000


@pytest.mark.parametrize(
    "data", ["small_data", "medium_data", "awkward_data", "empty_data"]
)
def test_model_is_no_worse_than_baseline_on_holdout_set(request, spark, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    baseline = connect_duckdb(data_dir).sql(f"""{ORDERS_AND_LINES_SQL},
        examples AS (
            SELECT *, delivery_date - ordered_on >= 3 AS late, ordered_on < DATE '2014-01-01' AS past
            FROM heads JOIN lines USING (order_id))
        SELECT order_id, order_receipt_id, late, coalesce(
            avg(late::INT) FILTER (past) OVER (PARTITION BY item_group), avg(late::INT) FILTER (past) OVER (), 0.5)
        FROM examples QUALIFY NOT past""").fetchall()
    scored = late_delivery_model(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows([row[:3] for row in scored], [row[:3] for row in baseline])
    assert all(0 <= row.late_probability <= 1 for row in scored)
    if scored:
        brier_scores = [
            sum((row[3] - row[2]) ** 2 for row in rows) / len(rows)
            for rows in (scored, baseline)
        ]
        assert (
            brier_scores[0]
            <= (0.98 if data == "medium_data" else 1.02) * brier_scores[1]
        )
        report = (
            StoredTable(spark, str(Path(tmp_path, "late_delivery_model_errors")))
            .read()
            .first()
        )
        assert list(report) == pytest.approx([len(scored), *brier_scores])


def test_model_falls_back_for_unseen_feature_values(spark):
    schema = "item_group STRING, weekday INT, rating INT, is_late BOOLEAN"
    train_df = spark.createDataFrame(
        [("always", 1, 1, True)] * 3 + [("never", 2, None, False)], schema
    )
    train_df = train_df.withColumn("order_id", train_df.weekday)
    test_df = spark.createDataFrame(
        [("always", 6, 9, True), ("never", 1, None, False), ("unseen", 1, 1, True)],
        schema,
    )
    scored = score_lines(test_df, train_model(train_df))
    assert dict(scored.select("item_group", "late_probability").collect()) == {
        "always": 1,
        "never": 0,
        "unseen": 0.75,
    }
    assert_same_rows(
        evaluate_model(score_lines(test_df, train_model(train_df.limit(0)))),
        [(3, 0.25, 0.25)],
    )


def test_single_large_order_does_not_bias_model(spark):
    lines = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS order_id")
    train_df = lines.selectExpr(
        "order_id",
        "'tea' AS item_group",
        "order_id % 7 AS weekday",
        "order_id % 5 AS rating",
        "order_id % 2 = 0 AS is_late",
    )
    weights = train_model(train_df).filter("feature IN ('weekday', 'rating')").collect()
    assert len(weights) == 12 and all(abs(row.weight) < 0.25 for row in weights)


@pytest.mark.parametrize(
    "orders, rating, chance, most_error",
    [
        (140_000, "id % 5", "if(weekday = 4, 0.3, 0.02)", 0.86),
        (140_000, "if(id % 101 = 0, 1, 2 + id % 4)", "if(rating = 1, 0.6, 0.01)", 0.82),
        (140_000, "least(id % 7, 4)", "if(weekday >= 4, 0.25, 0.01)", 0.88),
        (140_000, "id % 5", "0.05", 1.002),
        (2_000, "id % 500", "0.05", 1.02),
    ],
    ids=[
        "late on Fridays",
        "a rare risky rating",
        "correlated features",
        "noise",
        "little noise with many ratings",
    ],
)
def test_model_learns_strong_effects_on_rare_outcome_without_fitting_noise(
    spark, orders, rating, chance, most_error
):
    features = (
        "id AS order_id",
        "string(id % 3) AS item_group",
        "id % 7 AS weekday",
        f"{rating} AS rating",
    )
    lines = spark.range(orders).selectExpr(
        *features, f"pmod(hash(id), 10000) < 10000 * {chance} AS is_late"
    )
    is_train = lines.order_id < 0.75 * orders
    metrics = evaluate_model(
        score_lines(lines.filter(~is_train), train_model(lines.filter(is_train)))
    ).first()
    assert metrics.model_error <= most_error * metrics.baseline_error
