"""Encode columns of any type as numbers for summing or comparing in NumPy, and decode the results."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    isnotnull,
    lit,
    try_multiply,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, DecimalType, DoubleType, FloatType, IntegralType

from rowfold.operators.joins import attach
from rowfold.operators.ranking import with_row_numbers
from rowfold.plans.sizing import broadcast_if_small
from rowfold.plans.workspace import materialize

MAX_LONG = 2**63 - 1


class NumericEncoding(NamedTuple):
    """``rows`` with a column encoded as a long or double, and a function to decode its aggregates in any DataFrame."""

    rows: DataFrame
    restore: Callable[[DataFrame], DataFrame]


def encode_as_numeric(rows: DataFrame, name: str, for_sums: bool) -> NumericEncoding:
    """Encode the column ``name`` as numbers, preserving nulls and either sort order or, with ``for_sums``, sums.

    For sums, a decimal is encoded as its unscaled value, or as ``MAX_LONG`` if that overflows 64 bits.
    """
    value = col(name)
    value_type = rows.schema[name].dataType

    def make_encoding(encoded: Column, decoded: Column) -> NumericEncoding:
        return NumericEncoding(
            rows.withColumn(name, encoded), lambda df: df.withColumn(name, decoded)
        )

    if isinstance(value_type, IntegralType):
        return make_encoding(value.cast("long"), value.cast(value_type))
    if isinstance(value_type, (FloatType, DoubleType)):
        return make_encoding(value.cast("double"), value.cast(value_type))
    if isinstance(value_type, DateType):
        return make_encoding(
            unix_date(value).cast("long"), date_from_unix_date(value.cast("int"))
        )
    if not for_sums:
        return _encode_by_rank(rows, name)
    if isinstance(value_type, DecimalType):
        unscaled = try_multiply(value, lit(Decimal(10**value_type.scale))).try_cast(
            "long"
        )
        decoded = concat(value.cast("string"), lit(f"E-{value_type.scale}")).cast(
            value_type
        )
        return make_encoding(
            when(isnotnull(value), coalesce(unscaled, lit(MAX_LONG))), decoded
        )
    raise ValueError(
        f"Values of type {value_type.simpleString()} cannot be summed as numbers"
    )


def _encode_by_rank(rows: DataFrame, name: str) -> NumericEncoding:
    """Encode each value as its dense rank. Ranks are computed in slices, then joined to encode and decode."""
    rows = materialize(rows, "unranked")
    distinct_values = materialize(
        rows.select(name).filter(isnotnull(name)).distinct(), "different-values"
    )
    ranks = broadcast_if_small(
        materialize(
            with_row_numbers(distinct_values, [], [name], "__rank"), "value-ranks"
        )
    )
    return NumericEncoding(
        attach(rows, ranks, [name]).withColumn(name, col("__rank")).drop("__rank"),
        lambda df: attach(df.withColumnRenamed(name, "__rank"), ranks, ["__rank"]).drop(
            "__rank"
        ),
    )
