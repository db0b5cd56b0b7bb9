"""Choose between broadcast and shuffle joins using measured table sizes rather than estimates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, to_json
from pyspark.sql.types import AtomicType, BinaryType, StringType

BROADCAST_LIMIT_SETTING = "spark.rowfold.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
FIELD_BYTES = 8


class TableSize(NamedTuple):
    """A table's exact row count and uncompressed data size in bytes."""

    row_count: int
    byte_count: int


def measure_table_size(df: DataFrame) -> TableSize:
    """Compute the row count and uncompressed size of ``df`` in a single pass."""
    variable_lengths = []
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            variable_lengths.append(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            variable_lengths.append(octet_length(to_json(field.name)))
    row_count, *column_bytes = df.agg(count("*"), *map(F.sum, variable_lengths)).first()
    fixed_bytes = row_count * FIELD_BYTES * (len(df.columns) + 1)
    return TableSize(row_count, fixed_bytes + sum(size or 0 for size in column_bytes))


def broadcast_if_small(df: DataFrame, size: TableSize | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise leave it unhinted for a shuffle join.

    The DataFrame is measured unless ``size`` is given. No hint is added if the session has disabled
    broadcast joins.
    """
    return broadcast(df) if fits_broadcast(df, size) else df


def fits_broadcast(df: DataFrame, size: TableSize | None = None) -> bool:
    """Return whether broadcast joins are enabled and ``df`` is within the broadcast size limit."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    max_bytes = int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    return (size or measure_table_size(df)).byte_count <= max_bytes


def joined_by_shuffle(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast when both sides of the join grow with the data.

    Spark estimates from compressed file size and ignores ``explode``, so it can treat millions of rows as small.
    """
    return df.hint("merge")
