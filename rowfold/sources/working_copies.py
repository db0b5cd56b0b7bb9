"""Writable copies of input tables. The input is never modified; changes accumulate in a stored copy."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from rowfold.operators.constraints import Constraints
from rowfold.operators.mutations import delete_where, merge_matched, update_where
from rowfold.plans.workspace import resolve_output_location
from rowfold.sources.changes import delete_rows, merge_rows, update_rows
from rowfold.sources.datasets import read_table
from rowfold.sources.tables import StoredTable, store


class WorkingCopy:
    """A writable copy of table ``name`` under ``out_dir``. Reads fall back to ``data_dir`` until the first write."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, name: str
    ):
        self.table = StoredTable(spark, resolve_output_location(spark, out_dir, name))
        self._data_dir, self._name = data_dir, name

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else read_table(self.table.spark, self._data_dir, self._name)
        )

    def replace(
        self, df: DataFrame, constraints: Constraints | None = None
    ) -> DataFrame:
        """Create or replace the table with ``df``, and return the stored data."""
        return store(df, self.table.location, constraints)

    def update(self, condition: Column, assignments: Mapping[str, Any]) -> DataFrame:
        return self._changed(update_where, update_rows, condition, assignments)

    def delete(self, condition: Column) -> DataFrame:
        return self._changed(delete_where, delete_rows, condition)

    def merge(self, source_df: DataFrame, on: Sequence[str]) -> DataFrame:
        return self._changed(merge_matched, merge_rows, source_df, on)

    def _changed(
        self, transform_input: Callable, mutate_table: Callable, *args: Any
    ) -> DataFrame:
        """Apply a mutation. The first one writes the full table; later ones rewrite only the affected files."""
        if not self.table.exists():
            return self.replace(transform_input(self.read(), *args))
        mutate_table(self.table, *args)
        return self.table.read()
