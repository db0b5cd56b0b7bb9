"""Compute cut points (range boundaries) that split the rows of hot keys into ordered slices.

Cut points are sampled, then embedded in the plan as literals. Slice assignment is therefore
deterministic across passes and task retries. An unrepresentative sample produces skewed slices
but cannot affect correctness.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

# Small slices sort faster, so this size is used unless it would produce too many slices.
SLICE_ROWS_SETTING = "spark.rowfold.sliceRows"
DEFAULT_SLICE_ROWS = 4096
MAX_SLICES_PER_PARTITION = 256
MAX_SLICES = 65536
# Slicing costs a second scan, which is worthwhile once a key fills this many slices and an average shuffle partition.
LONG_SERIES_SLICES = 4
# Together with MAX_SLICES, this bounds the sample collected to the driver, regardless of table size.
SAMPLES_PER_SLICE = 4
SAMPLES_PER_EVEN_SLICE = 16
MIN_SAMPLE = 1024
SAMPLE_SEED = 1
FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CutPoints:
    """Sort key values in ascending order, each the inclusive lower bound of a slice.

    Attributes:
        has_hot_key: whether any key has too many rows for one task. If true with no points, those rows are mostly ties.
    """

    schema: StructType
    points: Sequence[dict] = ()
    has_hot_key: bool = False

    def with_slice_numbers(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the number of cut points at or before each row, non-decreasing in sort order.

        Uses a binary search with one projection per level so that code generation covers all of it. The
        final single-element ``explode`` is a barrier for optimizer rules that trace column lineage,
        which would otherwise inline the levels into an expression of exponential size.
        """
        sort_key = struct(*self.schema.names)
        node = col(name)
        left_child = shiftleft(node, 1)
        right_child = left_child.bitwiseOR(1)
        df = df.withColumn(name, lit(0))
        for level in reversed(range(len(self.points).bit_length())):
            midpoints = self._literal(
                self.points[(1 << level) - 1 :: 2 << level], self.schema.names
            )
            df = df.withColumn(
                name,
                when(get(midpoints, node) <= sort_key, right_child).otherwise(
                    left_child
                ),
            )
        return df.withColumn(name, explode(array(node)))

    def slice_of(self, *values: Column) -> Column:
        """Return a sort key's slice number as one expression. Uses a linear search, so it suits few rows or points."""
        sort_key = struct(
            *[
                value.cast(field.dataType).alias(field.name)
                for value, field in zip(values, self.schema)
            ]
        )
        return size(
            F.filter(
                self._literal(self.points, self.schema.names),
                lambda point: point <= sort_key,
            )
        )

    def is_cut(self, keys: Sequence[str], slice_number: Column) -> Column:
        """Return whether a row's key is split across slices, i.e. either slice boundary matches the row on ``keys``."""
        point_keys = self._literal(
            [_select_fields(point, keys) for point in self.points], keys
        )
        row_key = struct(*keys)
        return get(point_keys, slice_number - 1).eqNullSafe(row_key) | get(
            point_keys, slice_number
        ).eqNullSafe(row_key)

    def _literal(self, points: Sequence[dict], columns: Sequence[str]) -> Column:
        return from_json(
            lit(json.dumps(points)),
            ArrayType(StructType([self.schema[name] for name in columns])),
        )


def find_cut_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> CutPoints:
    """Choose cut points for hot keys in ``df`` that would cause straggler tasks. Often there are none."""
    conf = df.sparkSession.conf
    sort_keys_df = df.select(*keys, *order_by)
    if row_count is None:
        row_count = sort_keys_df.count()
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_slices = min(num_partitions * MAX_SLICES_PER_PARTITION, MAX_SLICES)
    rows_per_slice = max(get_min_slice_rows(df.sparkSession), row_count / max_slices)
    hot_key_threshold = max(
        LONG_SERIES_SLICES * rows_per_slice, row_count / num_partitions
    )
    if row_count <= hot_key_threshold:
        return CutPoints(sort_keys_df.schema)

    fraction = min(1.0, max(SAMPLES_PER_SLICE / rows_per_slice, MIN_SAMPLE / row_count))
    stride = round(rows_per_slice * fraction)
    key_samples = (
        list(group)
        for _, group in groupby(
            _collect_sorted_sample(sort_keys_df, fraction),
            lambda point: _select_fields(point, keys),
        )
    )
    hot_key_samples = [
        sample
        for sample in key_samples
        if len(sample) >= hot_key_threshold * fraction or not keys
    ]
    points = []
    for sample in hot_key_samples:
        points += [point for point, _ in groupby(sample)][stride::stride]
    return CutPoints(sort_keys_df.schema, points, bool(hot_key_samples))


def find_even_cut_points(
    sort_keys_df: DataFrame, row_count: int, num_slices: int
) -> CutPoints:
    """Return approximate quantiles that split a table into ``num_slices`` equal slices. Frequent values may repeat."""
    if num_slices < 2 or not row_count:
        return CutPoints(sort_keys_df.schema)
    sample_size = min(
        max(SAMPLES_PER_EVEN_SLICE * num_slices, MIN_SAMPLE),
        SAMPLES_PER_SLICE * MAX_SLICES,
    )
    sample = _collect_sorted_sample(sort_keys_df, min(1.0, sample_size / row_count))
    return CutPoints(
        sort_keys_df.schema,
        [sample[len(sample) * i // num_slices] for i in range(1, num_slices)],
    )


def get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _select_fields(point: dict, columns: Sequence[str]) -> dict:
    return {name: point.get(name) for name in columns}


def _collect_sorted_sample(sort_keys_df: DataFrame, fraction: float) -> list[dict]:
    """Collect a sample of the sort keys, sorted in Spark so that its null ordering and collations apply."""
    sorted_keys = sort_array(collect_list(struct(*sort_keys_df.columns)))
    (sample_json,) = (
        sort_keys_df.sample(fraction, SAMPLE_SEED)
        .agg(to_json(sorted_keys, FULL_PRECISION_OPTIONS))
        .first()
    )
    return json.loads(sample_json)
