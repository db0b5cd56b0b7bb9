"""Sorted layouts that act as indexes by enabling data skipping for selective reads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowfold.plans.concurrency import run_concurrently
from rowfold.sources.arrangement import TableLayout
from rowfold.sources.changes import apply_row_changes, supports_exact_equality
from rowfold.sources.files import HadoopDirectory
from rowfold.sources.tables import StoredTable


def create_sorted_table(
    df: DataFrame, location: str, layout: TableLayout, **table_options
) -> StoredTable:
    """Create the table at ``location`` from ``df``, sorted across its files. See ``StoredTable.create``."""
    table = StoredTable(df.sparkSession, location)
    return table.create(
        df.schema, rows=layout.across_files(df), arrangement=layout, **table_options
    )


class SortedProjections:
    """Sorted copies of a stored table's columns, each optimized for reads that filter on its sort key.

    Each projection keeps a bookmark into the base table and is refreshed before it is read, so it is never stale,
    even after a direct write to the table or a partial job failure. Appended rows are sorted and added incrementally,
    and changed rows rewrite only the affected files. A projection is rebuilt if most of the table was rewritten.
    """

    def __init__(self, table: StoredTable):
        self.table = table
        self._folder = HadoopDirectory(table.spark, f"{table.location}/paths")

    def names(self) -> list[str]:
        return [name for name in self._folder.names() if self._path(name).exists()]

    def add(
        self, name: str, by: Sequence[str], covering: Sequence[str] | None = None
    ) -> None:
        """Create a projection sorted on ``by`` that also includes the ``covering`` columns (all by default)."""
        df = self.table.read()
        df = df if covering is None else df.select(*dict.fromkeys([*by, *covering]))
        layout = TableLayout(sort_by=[f"`{column}`" for column in by])
        create_sorted_table(
            df,
            self._path(name).location,
            layout,
            properties={"bookmark": self.table.bookmark()},
        )

    def drop_all(self) -> None:
        for name in self.names():
            self._path(name).drop()

    def append(self, df: DataFrame) -> None:
        """Insert ``df`` into the base table, then refresh every projection."""
        self.table.insert(df)
        run_concurrently(
            self.table.spark, [partial(self.read, name) for name in self.names()]
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows through a projection. Filters on its sort key skip files, row groups and pages."""
        projection = self._path(name)
        if projection.properties["bookmark"] != self.table.bookmark():
            self._catch_up(projection)
        return projection.read()

    def _catch_up(self, projection: StoredTable) -> None:
        last_bookmark = projection.properties["bookmark"]
        properties = {"bookmark": self.table.bookmark()}
        columns = projection.schema.names
        if (appended_df := self.table.appended_since(last_bookmark)) is not None:
            projection.insert(
                projection.arrangement.across_files(appended_df.select(*columns)),
                properties=properties,
            )
        elif supports_exact_equality(projection.schema) and (
            change_dfs := self.table.replaced_since(last_bookmark)
        ):
            apply_row_changes(
                projection, *(df.select(*columns) for df in change_dfs), properties
            )
        else:
            projection.overwrite(
                projection.arrangement.across_files(self.table.read().select(*columns)),
                properties,
            )

    def _path(self, name: str) -> StoredTable:
        return StoredTable(self.table.spark, f"{self._folder.location}/{name}")
