"""Z-order clustering, so that one copy of a table supports multi-column filters, key lookups and selective joins.

Each clustering column is split into quantile buckets (bands), which handles skewed values and any sortable type.
Adjacent bands form a zone, each combination of zones is a partition, and each partition is Z-ordered by band number.
A filter on any clustering column therefore prunes most partitions, and most files and row groups in the rest. The
table is not clustered by its key, so key lookups use Parquet Bloom filters.

A detail table, such as order lines, inherits the bands of its parent rows. Any selection of parent rows can then
also be used to prune the detail table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rowfold.functions.curves import z_order
from rowfold.operators.constraints import Constraints
from rowfold.operators.joins import attach
from rowfold.operators.pruning import semi_join_with_pruning
from rowfold.plans.slicing import CutPoints, find_even_cut_points
from rowfold.plans.workspace import materialize, release
from rowfold.sources.arrangement import TableLayout, bloom_filter_options
from rowfold.sources.layout import create_sorted_table
from rowfold.sources.tables import StoredTable

FILE_ROWS, LEAST_FILE_ROWS = 3_000_000, 2000
# Target about one full file per partition, with the partition count clamped between 2 ** 6 and 2 ** 12.
PARTITION_BITS = (6, 12)
BAND_BITS_PER_ZONE = 6
CURVE_COLUMN = "__curve"


class ClusteredTable:
    """A Z-order clustered table stored at ``location``. Its physical layout never affects query results."""

    def __init__(self, spark: SparkSession, location: str):
        table = StoredTable(spark, location)
        self._notes = table.properties
        self._stored = table.read()
        self.key: str = self._notes["key"]
        self._bands = {
            name: CutPoints(StructType([table.schema[name]]), points)
            for name, points in self._notes["cuts"].items()
        }
        self._hidden = [
            CURVE_COLUMN,
            *map(_band, self._bands),
            *map(_zone, self._bands),
        ]

    @classmethod
    def store(
        cls,
        df: DataFrame,
        location: str,
        by: Sequence[str],
        key: str,
        file_rows: int = FILE_ROWS,
    ) -> ClusteredTable:
        """Write ``df`` clustered on the ``by`` columns, overwriting any existing table. ``key`` must be unique."""
        if not by:
            raise ValueError("There must be a column to cluster by")
        df = banded_df = materialize(df, "unclustered")
        row_count, points_by_column = df.count(), {}
        partition_bits = min(
            max(math.log2(1 + row_count / file_rows), PARTITION_BITS[0]),
            PARTITION_BITS[1],
        )
        band_bits = max(round(partition_bits / len(by)), 1) + BAND_BITS_PER_ZONE
        for name in by:
            cut_points = find_even_cut_points(
                df.select(name), row_count, 1 << band_bits
            )
            banded_df, points_by_column[name] = (
                cut_points.with_slice_numbers(banded_df, _band(name)),
                cut_points.points,
            )
        properties = {"key": key, "cuts": points_by_column, "edition": uuid.uuid4().hex}
        clustered_df = banded_df.withColumn(
            CURVE_COLUMN, z_order(list(map(_band, by)), band_bits)
        )
        layout = _build_layout(properties, row_count, file_rows)
        create_sorted_table(
            clustered_df,
            location,
            layout,
            constraints=Constraints(key=[key]),
            properties=properties,
        )
        release(df)
        return cls(df.sparkSession, location)

    def store_details(
        self, df: DataFrame, location: str, file_rows: int = FILE_ROWS
    ) -> None:
        """Write ``df`` as a detail table co-partitioned with its parent rows. Orphan rows get a separate partition."""
        parent_bands_df = self._stored.select(
            self.key, CURVE_COLUMN, *map(_band, self._bands)
        )
        clustered_df = materialize(
            attach(df, parent_bands_df, [self.key]), "unclustered"
        )
        layout = _build_layout(self._notes, clustered_df.count(), file_rows)
        create_sorted_table(
            clustered_df,
            location,
            layout,
            properties={"details_of": self._notes["edition"]},
        )
        release(clustered_df)

    def read(self) -> DataFrame:
        """Return all rows. A plain filter on a clustering column skips data by statistics but still opens each file."""
        return self._stored.drop(*self._hidden)

    def look_up(self, keys: Sequence[Any]) -> DataFrame:
        """Return the rows whose key is in ``keys``. Bloom filters skip almost all non-matching row groups."""
        return self.read().filter(col(self.key).isin(list(keys)))

    def between(self, column: str, low: Any, high: Any) -> DataFrame:
        """Return the rows where a clustering column is between ``low`` and ``high`` inclusive, pruning other zones."""
        zone_filter = col(_zone(column)).between(
            self._zone_of(column, lit(low)), self._zone_of(column, lit(high))
        )
        return self._stored.filter(zone_filter & col(column).between(low, high)).drop(
            *self._hidden
        )

    def matching(self, values_df: DataFrame, column: str) -> DataFrame:
        """Semi-join the table with ``values_df`` on a clustering column, reading only the matching zones."""
        zone_column = _zone(column)
        value = col(column).cast(self._stored.schema[column].dataType)
        keys_df = values_df.select(
            value.alias(column), self._zone_of(column, value).alias(zone_column)
        )
        return semi_join_with_pruning(
            self._stored, keys_df, [zone_column, column], folders=[zone_column]
        ).drop(*self._hidden)

    def details(self, location: str, parent_df: DataFrame | None = None) -> DataFrame:
        """Read the detail table at ``location``, optionally limited to the children of the rows in ``parent_df``.

        ``parent_df`` must include this table's key and clustering columns.
        """
        table = StoredTable(self._stored.sparkSession, location)
        if table.properties.get("details_of") != self._notes["edition"]:
            raise ValueError(
                f"The details at {location} were placed for another table; store them again"
            )
        if parent_df is None:
            return table.read().drop(*self._hidden)
        for name, cut_points in self._bands.items():
            parent_df = cut_points.with_slice_numbers(parent_df, _band(name))
        zone_columns = table.arrangement.partition_by
        join_keys = [*zone_columns, *map(_band, self._bands), self.key]
        return semi_join_with_pruning(
            table.read(),
            table.arrangement.completed(parent_df),
            join_keys,
            zone_columns,
        ).drop(*self._hidden)

    def _zone_of(self, column: str, value: Column) -> Column:
        cut_points = self._bands[column]
        bands_per_zone = 1 << BAND_BITS_PER_ZONE
        return replace(
            cut_points, points=cut_points.points[bands_per_zone - 1 :: bands_per_zone]
        ).slice_of(value)


def _build_layout(
    properties: Mapping[str, Any], row_count: int, file_rows: int
) -> TableLayout:
    """Build the layout for a clustered table. Small tables get smaller files, which keeps their Bloom filters small."""
    zone_exprs = {
        _zone(name): f"shiftright(`{_band(name)}`, {BAND_BITS_PER_ZONE})"
        for name in properties["cuts"]
    }
    file_rows = min(file_rows, max(2 * row_count >> PARTITION_BITS[0], LEAST_FILE_ROWS))
    return TableLayout(
        list(zone_exprs),
        [CURVE_COLUMN, f"`{properties['key']}`"],
        zone_exprs,
        bloom_filter_options(properties["key"], file_rows),
    )


def _band(column: str) -> str:
    return f"__{column}_band"


def _zone(column: str) -> str:
    return f"__{column}_zone"
