"""Sort keys that encode a row's ordering columns as a single comparable value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, unix_date
from pyspark.sql.types import DateType, IntegralType, StructType

MIN_LONG = -(2**63)


def position(schema: StructType, order_by: Sequence[str]) -> Column:
    """Build a non-null sort key over ``order_by`` (ascending, nulls first) for use with ``min_by`` and ``max_by``.

    A single integer or date column uses a numeric key, because a struct makes Spark fall back from hash aggregation
    to sort aggregation.
    """
    first_type = schema[order_by[0]].dataType
    if len(order_by) > 1 or not isinstance(first_type, (IntegralType, DateType)):
        return struct(*order_by)
    return coalesce(
        unix_date(order_by[0]) if isinstance(first_type, DateType) else order_by[0],
        lit(MIN_LONG),
    )
