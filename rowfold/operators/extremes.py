"""Select first, last, minimum and maximum rows. Each task pre-aggregates its own rows, so no group is ever sorted."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by
from pyspark.sql.types import IntegralType

from rowfold.functions.positions import position
from rowfold.operators.joins import attach


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return exactly one complete row per key: the first by ``order_by``."""
    sort_key = position(df.schema, order_by)
    first_values = [
        min_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values).select(*df.columns)


def first_minus_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Return the first ``value_col`` minus the last for each key. Integers are widened to 64 bits."""
    sort_key = position(df.schema, order_by)
    value = (
        col(value_col).cast("long")
        if isinstance(df.schema[value_col].dataType, IntegralType)
        else col(value_col)
    )
    return df.groupBy(*keys).agg(
        (min_by(value, sort_key) - max_by(value, sort_key)).alias(name)
    )


def rows_at_extreme(
    df: DataFrame, keys: Sequence[str], value_col: str, agg_func: Callable = F.min
) -> DataFrame:
    """Return all rows whose ``value_col`` equals the ``F.min`` or ``F.max`` per key, or globally without keys."""
    if not keys:
        return df.filter(col(value_col) == df.agg(agg_func(value_col)).scalar())
    candidates = df.filter(isnotnull(value_col))
    extremes = candidates.groupBy(*keys).agg(agg_func(value_col).alias(value_col))
    return attach(candidates, extremes, [*keys, value_col], "left_semi")


def top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with their row numbers. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(name), "*")
