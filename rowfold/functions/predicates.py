"""Predicates that follow SQL three-valued logic: comparing with null yields unknown, which filters the row out."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit

from rowfold.functions.branching import case_when

# Comparison -> (operator for the last field, strict operator for the preceding fields).
ORDERING_OPERATORS = {
    "<": (operator.lt, operator.lt),
    "<=": (operator.le, operator.lt),
    ">": (operator.gt, operator.gt),
    ">=": (operator.ge, operator.gt),
}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``DataFrame.dropna``, this does not treat NaN as missing."""
    return all_of(map(isnotnull, columns))


def compare_tuples(
    columns: Sequence[str], comparison: str, values: Sequence[Any]
) -> Column:
    """Compare ``(a, b, ...)`` lexicographically with literals or columns.

    ``comparison`` is one of ``= <> < <= > >=``. The result is unknown if it depends on a null field,
    whereas Spark's struct comparison would treat null as the smallest value.
    """
    pairs = [(col(name), value) for name, value in zip(columns, values, strict=True)]
    if comparison in ("=", "<>"):
        is_equal = all_of(field == value for field, value in pairs)
        return is_equal if comparison == "=" else ~is_equal
    if comparison not in ORDERING_OPERATORS:
        raise ValueError(f"Unknown comparison {comparison!r}")
    last_field_op, strict_op = ORDERING_OPERATORS[comparison]
    result = last_field_op(*pairs[-1])
    for field, value in reversed(pairs[:-1]):
        result = strict_op(field, value) | ((field == value) & result)
    return result


def any_slot_matches(slots: Sequence[Sequence[str]], values: Sequence[Any]) -> Column:
    """Check whether any repeating column group, such as a (date, flag) pair, equals ``values``."""
    return any_of(compare_tuples(slot, "=", values) for slot in slots)


def first_slot_matches(slots: Sequence[tuple[str, str]], key: Any, flag: Any) -> Column:
    """Check whether the first (key, flag) slot matching ``key`` also matches ``flag``. Later slots are ignored."""
    first_match_flag = case_when(
        (col(key_column) == key, col(flag_column)) for key_column, flag_column in slots
    )
    # The first condition is implied by the second, but only the first supports predicate pushdown.
    return any_slot_matches(slots, (key, flag)) & (first_match_flag == flag)
