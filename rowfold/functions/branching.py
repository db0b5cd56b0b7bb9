"""CASE expressions built from branch lists, lookup tables and numeric buckets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching (condition, result) branch. Results may be literals or columns."""
    case_expr = None
    for condition, result in branches:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    if case_expr is None:
        return lit(default)
    return case_expr if default is None else case_expr.otherwise(default)


def recode(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Map ``value`` through a lookup table. Null never matches a key and returns the default."""
    return case_when(
        ((value == key, result) for key, result in mapping.items()), default
    )


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[Any]) -> Column:
    """Return the bucket label for ``value``, or null for null input. Each bucket includes its lower edge."""
    if not edges or len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError(
            "Bands need ascending edges and one label more than there are edges"
        )
    upper_bound_branches = [(value < edge, label) for edge, label in zip(edges, labels)]
    return case_when([*upper_bound_branches, (value >= edges[-1], labels[-1])])


def scaled_ratio(
    numerator: Column, denominator: Column, scale: float = 1, power: float = 1
) -> Column:
    """Compute ``numerator / (denominator / scale) ** power``, or null if an input is not finite or the divisor is 0."""
    is_finite = (F.abs(numerator) < math.inf) & (F.abs(denominator) < math.inf)
    return when(is_finite, try_divide(numerator, F.pow(denominator / scale, power)))


def trend_direction(
    value: Column, previous: Column, labels: Sequence[Any] = (1, 0, -1)
) -> Column:
    """Return the up, flat or down label (by default, the sign of the difference), or null if either value is null.

    The values are compared rather than subtracted to avoid overflow.
    """
    up, flat, down = labels
    return case_when(
        [(value > previous, up), (value == previous, flat), (value < previous, down)]
    )
