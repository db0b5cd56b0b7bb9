"""Physical layout of a stored table: partitioning, sort order and Parquet writer options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, raise_error, when
from pyspark.sql.types import AtomicType, StringType


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout, stored with the table so that updates, merges and compaction preserve it.

    Attributes:
        partition_by: partition columns, used for partition pruning. Partition paths cannot distinguish an empty string
            from null, so writing one is an error; partition by a derived copy of a column that may be empty.
        sort_by: SQL sort expressions. Filters on a leading one use statistics to skip files, row groups and pages.
        derived: generated columns, mapped to the SQL that recomputes them on every write. For example, updating a
            row's date moves it to the partition for its new month.
        options: Parquet writer options.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def completed(self, df: DataFrame) -> DataFrame:
        """Add or recompute the derived columns of ``df``."""
        return (
            df.withColumns({name: expr(sql) for name, sql in self.derived.items()})
            if self.derived
            else df
        )

    def across_files(
        self, df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Range-partition ``df`` in layout order, with a hash tiebreaker to spread skewed values across tasks."""
        if not self._order:
            return df.coalesce(num_partitions) if num_partitions else df
        atomic_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, AtomicType)
        ]
        df, sort_keys = self.completed(df), [
            *self._order,
            F.hash(*atomic_columns, lit(0)),
        ]
        return (
            df.repartitionByRange(num_partitions, *sort_keys)
            if num_partitions
            else df.repartitionByRange(*sort_keys)
        )

    def write(self, df: DataFrame, location: str) -> None:
        """Write ``df`` to a new directory, sorted within partitions (no shuffle). Derived columns must be present."""
        for name in self.partition_by:
            if name not in self.derived and isinstance(
                df.schema[name].dataType, StringType
            ):
                error_expr = raise_error(
                    f"An empty {name} would be read back as null; partition by a derived copy"
                )
                df = df.withColumn(
                    name, when(octet_length(name) == 0, error_expr).otherwise(col(name))
                )
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        sorted_df.write.options(**self.options).parquet(
            location, partitionBy=list(self.partition_by) or None
        )

    @property
    def _order(self) -> list[Column]:
        return [*map(col, self.partition_by), *map(expr, self.sort_by)]


def bloom_filter_options(
    column: str, max_rows_per_file: int, false_positive_rate: float = 0.01
) -> dict[str, str]:
    """Return Parquet writer options that add a Bloom filter on ``column`` to each row group.

    An ``=`` or ``IN`` lookup then reads only the matching row groups, plus ``false_positive_rate`` of the others,
    regardless of sort order. Bloom filters have a fixed size, so files are capped at ``max_rows_per_file``.
    """
    return {
        "maxRecordsPerFile": str(max_rows_per_file),
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": str(max_rows_per_file),
        f"parquet.bloom.filter.fpp#{column}": str(false_positive_rate),
        "parquet.bloom.filter.max.bytes": str(128 * 1024 * 1024),
    }
