"""Table-driven tests for column expressions."""

import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from rowfold.functions.branching import (
    bucketize,
    trend_direction,
    case_when,
    recode,
    scaled_ratio,
)
from rowfold.functions.dates import try_parse_date
from rowfold.functions.predicates import (
    any_slot_matches,
    compare_tuples,
    first_slot_matches,
)
from rowfold.functions.text import to_collation_key, prefix_distance
from tests.support import assert_same_rows


def assert_expression_results(spark, schema, expression, cases):
    """Check an expression against cases, each a tuple of input values followed by the expected result."""
    assert_same_rows(
        spark.createDataFrame([case[:-1] for case in cases], schema).select(
            "*", expression
        ),
        cases,
    )


def test_try_parse_date_accepts_only_complete_valid_dates(spark):
    valid = {
        "2012-02-29": date(2012, 2, 29),
        "2012/3/7": date(2012, 3, 7),
        "0001/01/1": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "2013-02-29",
        "1900/2/29",
        "2012-3-7",
        "2012/3-7",
        "2012-03",
        "0000-01-01",
        "12/3/7",
        "2012/13/1",
    ]
    invalid += [
        "2012/0/1",
        " 2012-03-07",
        "2012-03-07\n",
        "2012-03-07 00:00",
        "+2012-03-07",
        "２０１２/3/7",
        "2012/003/7",
    ]
    assert_expression_results(
        spark,
        "text STRING",
        try_parse_date("text"),
        [*valid.items(), *[(text, None) for text in invalid]],
    )


def test_bucketize_assigns_boundary_values_to_upper_bucket(spark):
    cases = [(-1.0, "low"), (1.99, "low"), (2.0, "middle"), (5.0, "high"), (None, None)]
    assert_expression_results(
        spark, "x DOUBLE", bucketize(col("x"), [2, 5], ["low", "middle", "high"]), cases
    )
    with pytest.raises(ValueError):
        bucketize(col("x"), [5, 2], ["low", "middle", "high"])


def test_scaled_ratio_requires_finite_inputs_and_nonzero_divisor(spark):
    cases = [
        (8.0, 200.0, 2.0),
        (8.0, 0.0, None),
        (math.nan, 1.0, None),
        (1.0, -math.inf, None),
        (None, 1.0, None),
    ]
    assert_expression_results(
        spark,
        "a DOUBLE, b DOUBLE",
        scaled_ratio(col("a"), col("b"), scale=100, power=2),
        cases,
    )


def test_branches_evaluate_in_order_and_never_match_null(spark):
    x = col("x")
    assert_expression_results(
        spark,
        "x INT",
        case_when([(x > 5, x), (x > 0, 0)]),
        [(9, 9), (1, 0), (-1, None), (None, None)],
    )
    assert_expression_results(
        spark,
        "x INT",
        recode(x, {1: "one", None: "never"}, "other"),
        [(1, "one"), (2, "other"), (None, "other")],
    )
    assert_expression_results(
        spark,
        "x INT",
        trend_direction(x, lit(0)),
        [(7, 1), (0, 0), (-7, -1), (None, None)],
    )


@pytest.mark.parametrize("comparison", ["<", "<=", ">", ">=", "=", "<>"])
def test_compare_tuples_follows_sql_null_semantics(spark, comparison):
    def expected_result(row):
        if comparison in ("=", "<>"):
            differs = any(value not in (None, 1) for value in row)
            return (
                None if not differs and None in row else differs == (comparison == "<>")
            )
        first_mismatch = next((value for value in row if value != 1), 1)
        return None if first_mismatch is None else "<=>"[first_mismatch] in comparison

    cases = [(*row, expected_result(row)) for row in product([None, 0, 1, 2], repeat=3)]
    assert_expression_results(
        spark,
        "a INT, b INT, c INT",
        compare_tuples(["a", "b", "c"], comparison, [1, 1, 1]),
        cases,
    )


def test_any_slot_checks_all_slots_and_first_slot_stops_at_first_key_match(spark):
    schema = "k1 INT, f1 STRING, k2 INT, f2 STRING"
    slots = [("k1", "f1"), ("k2", "f2")]
    rows = [
        (1, "T", 1, "F"),
        (None, "F", 1, "T"),
        (1, "F", 1, "T"),
        (1, None, 1, "T"),
        (1, "F", 2, "T"),
    ]
    df = spark.createDataFrame(rows, schema)
    assert_same_rows(df.filter(any_slot_matches(slots, (1, "T"))), rows[:4])
    assert_same_rows(df.filter(first_slot_matches(slots, 1, "T")), rows[:2])


def test_prefix_distance_handles_variable_length_codes(spark):
    cases = [
        ("5%78", 0),
        ("5%789", 1),
        ("5%7", 1),
        ("5%00", 2),
        ("5678", 3),
        ("6", None),
        ("", None),
        (None, None),
    ]
    assert_expression_results(
        spark, "code STRING", prefix_distance(col("code"), "5%78"), cases
    )


def test_collation_key_ignores_case_accents_width_kana_type_and_trailing_spaces(spark):
    cases = [
        ("Éa", "ea  ", True),
        ("Ａ", "a", True),
        ("かな", "カナ", True),
        (" a", "a", False),
        ("a b", "ab", False),
    ]
    assert_expression_results(
        spark,
        "a STRING, b STRING",
        to_collation_key("a") == to_collation_key("b"),
        cases,
    )
