"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and Spark cannot overwrite
a directory that it is reading. Here each write goes to a new directory, is validated, and only then is
committed in a small version file. A job that fails at any point leaves either the old snapshot or the new one::

    <location>/versions/000000000002.json    the schema and data directories of the current snapshot
    <location>/data/<id>/part-*.parquet

Row-level changes rewrite only the affected files. The next snapshot marks the old files as retired, and
Spark prunes them when it plans a scan.

Only ``reclaim`` deletes files, so previously read DataFrames stay valid. A table supports one writer at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate
from posixpath import dirname
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    struct,
    substring_index,
)
from pyspark.sql.types import ArrayType, StructType

from rowfold.operators.collated import comparison_keys, join_on
from rowfold.operators.constraints import Constraints
from rowfold.operators.pruning import build_pushdown_filter
from rowfold.sources.arrangement import TableLayout
from rowfold.sources.files import HadoopDirectory
from rowfold.sources.table_states import DataSegment, TableState

MAX_PENDING_UPSERTS = 8
FOLDERS_PER_MERGE = 16
# Above this table size, it is cheaper to check for duplicates only in row groups that could contain the new keys.
WHOLLY_CHECKED_BYTES = 128 * 1024 * 1024
# Metadata columns available in a scan: a row's file, the file size, the version that appended it, and its directory.
FILE = "__file"
FILE_BYTES = "__file_bytes"
ADDED_IN = "__added_in"
WRITE = "__write"
METADATA_SCHEMA = (
    StructType()
    .add(FILE, "string")
    .add(FILE_BYTES, "long")
    .add(ADDED_IN, "long")
    .add(WRITE, "string")
)


class StoredTable:
    """A versioned table at ``location``. Writes that violate its constraints are rejected."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._versions = HadoopDirectory(spark, f"{self.location}/versions")
        self._last_seen = TableState()
        # Maps each directory written by this instance to the last version known to reference it.
        self._written: dict[str, int] = {}

    def exists(self) -> bool:
        return self._latest().schema is not None

    @property
    def schema(self) -> StructType:
        return self._current().row_type

    @property
    def arrangement(self) -> TableLayout:
        return self._current().arrangement

    @property
    def properties(self) -> Mapping[str, Any]:
        """Table properties committed atomically with the data, such as the last batch applied."""
        return self._current().properties

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._rows_of(self._current())

    def read_with_files(self) -> DataFrame:
        """Read the current snapshot with the FILE and FILE_BYTES columns. Pending upserts are compacted first."""
        if self._current().upserts:
            self._publish(self._folded(self._current()))
        state = self._current()
        return self._scan(state, state.loads, FILE, FILE_BYTES)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read a subset of the files reported by ``read_with_files``. No other file is opened."""
        return self._scan_files(self._current(), files)

    def bookmark(self) -> int:
        """Return the current version as a bookmark for ``appended_since`` and ``replaced_since``. It survives compaction."""
        return self._current().version

    def appended_since(self, bookmark: int) -> DataFrame | None:
        """Return the rows appended since ``bookmark``, or None if any rows were updated or deleted."""
        state = self._current()
        if state.upserts or not state.changed_in <= bookmark <= state.version:
            return None
        recent_df = self._scan(
            state,
            [segment for segment in state.loads if segment.version > bookmark],
            ADDED_IN,
        )
        return recent_df.filter(col(ADDED_IN) > bookmark).drop(ADDED_IN)

    def replaced_since(self, bookmark: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows of the files removed since ``bookmark`` and the rows of the files added.

        Return None if most of the table was replaced, or if any removed file has since been deleted from storage.
        """
        old = self._state_of(bookmark)
        new = self._current()
        before, after = (
            {segment.folder: segment for segment in state.loads} for state in (old, new)
        )
        retained = before.keys() & after.keys()
        dropped = [segment for segment in old.loads if segment.folder not in after]
        retained_bytes = sum(after[folder].byte_count for folder in retained)
        if old.upserts or new.upserts or 2 * retained_bytes <= old.byte_count:
            return None
        retired_files = [
            file
            for folder in retained
            for file in before[folder].own(after[folder].retired)
        ]
        size_checks = (
            self._byte_count(segment.folder)
            == segment.byte_count + segment.retired_bytes
            for segment in dropped
        )
        if not all(size_checks) or not all(
            map(
                HadoopDirectory(self.spark, self.location).has,
                map(unquote, retired_files),
            )
        ):
            return None
        removed_df = self._scan(old, dropped).union(
            self._scan_files(old, retired_files)
        )
        return removed_df, self._scan(
            new, [segment for segment in new.loads if segment.folder not in before]
        )

    def unused_folders(self) -> list[str]:
        """List directories left by earlier snapshots and failed writes. They can be deleted while no write is running."""
        all_folders = {
            f"data/{name}"
            for name in HadoopDirectory(self.spark, f"{self.location}/data").names()
        }
        return [
            f"{self.location}/{folder}"
            for folder in sorted(all_folders - self._latest().folders)
        ]

    def unused_files(self) -> list[str]:
        """List retired files in directories that are still in use. Only earlier snapshots need them."""
        return [
            f"{self.location}/{unquote(file)}"
            for segment in self._latest().loads
            for file in segment.retired
        ]

    def reclaim(self, kept_states: int) -> None:
        """Delete directories written by this instance that none of the latest ``kept_states`` snapshots reference.

        Directories from other runs are not deleted; ``unused_folders`` lists them.
        """
        if kept_states < 1:
            raise ValueError("The current state must be kept")
        state = self._latest()
        self._note_use(state)
        for folder, version in list(self._written.items()):
            if version <= state.version - kept_states:
                HadoopDirectory(self.spark, self.location).remove(folder)
                del self._written[folder]

    def create(
        self,
        schema: StructType | str,
        constraints: Constraints | None = None,
        *,
        rows: DataFrame | None = None,
        check_rows: bool = True,
        arrangement: TableLayout = TableLayout(),
        upsert_key: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Create the table, empty or populated with ``rows``, atomically replacing any existing table.

        ``upsert_key`` defaults to the primary key. Unlike a primary key, it may contain nulls and is not enforced.
        If ``check_rows`` is false, ``rows`` are not validated and the constraints apply only to later writes.
        """
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if arrangement.derived:
            table_schema = arrangement.completed(
                _create_empty_df(self.spark, table_schema)
            ).schema
        rules = constraints or Constraints()
        state = TableState(
            self._latest().version,
            table_schema.jsonValue(),
            rules,
            arrangement,
            upsert_key or rules.key,
        )
        state = state.changed_to()
        return self._publish(
            state if rows is None else self._with_rows(state, rows, check=check_rows),
            properties,
        )

    def create_if_missing(
        self, schema: StructType | str, constraints: Constraints | None = None
    ) -> StoredTable:
        """Create an empty table if it does not already exist."""
        return self if self.exists() else self.create(schema, constraints)

    def drop(self) -> None:
        """Drop the table."""
        self._publish(TableState(self._current().version))

    def truncate(self) -> StoredTable:
        """Remove all rows and keep the table definition."""
        return self._publish(self._current().changed_to())

    def overwrite(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        columns: Sequence[str] | None = None,
    ) -> StoredTable:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        return self._publish(
            self._with_rows(self._current().changed_to(), rows, columns), properties
        )

    def insert(
        self,
        rows: DataFrame,
        columns: Sequence[str] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Append ``rows``, matched by position to ``columns`` or to all columns. Omitted columns are set to null.

        Similarly sized segments are compacted once enough accumulate, so a long-lived table has few directories, each
        row is rewritten only a few times, and small inserts never rewrite a large segment.
        """
        return self._publish(
            self._merged(self._with_rows(self._current(), rows, columns)), properties
        )

    def insert_values(
        self, values: Iterable[Sequence[Any]], columns: Sequence[str] | None = None
    ) -> StoredTable:
        """Append a few literal rows. They are validated first, so a rejected insert writes nothing."""
        state, schema = self._current(), self.schema
        input_schema = StructType(
            [
                schema[name]
                for name in columns or schema.names
                if name not in state.arrangement.derived
            ]
        )
        df = _conform_to_schema(
            self.spark.createDataFrame(list(values), input_schema).coalesce(1),
            state,
            columns,
        )
        self._check(state, df)
        return self._publish(self._merged(self._with_rows(state, df, check=False)))

    def upsert(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Upsert ``rows``, replacing existing rows with matching keys and inserting the rest.

        Only the changed rows are written; ``read`` merges them with the base data (merge-on-read). Every few
        upserts, they are compacted with the files that contain their keys, which keeps reads cheap.
        """
        state = self._current()
        if not state.upsert_key:
            raise ValueError(f"The table at {self.location} has no key to upsert by")
        segment = self._write(state, _conform_to_schema(rows, state))
        state.constraints.enforce(self._scan(state, [segment]))
        state = (
            state.changed_to(state.loads, [*state.upserts, segment])
            if state.loads
            else state.changed_to([segment])
        )
        return self._publish(
            self._folded(state) if len(state.upserts) > MAX_PENDING_UPSERTS else state,
            properties,
        )

    def replace_files(
        self,
        file_sizes: Mapping[str, int],
        rows: DataFrame,
        assigned: Collection[str],
        properties: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Retire the files in ``file_sizes`` and add ``rows`` in a single commit.

        ``rows`` are all or some of the rows in those files, with new values in the ``assigned`` columns. The rest of the
        table is checked for duplicates only if these include a key column. Partitioned tables are not compacted, as
        that would rewrite other partitions; use ``changes.compact_small_files`` for partitions that need it.
        """
        state = self._current()
        if state.upserts or sum(
            len(segment.own(file_sizes)) for segment in state.loads
        ) != len(file_sizes):
            raise RuntimeError(
                f"The table at {self.location} was changed after its files were read"
            )
        state = state.without(file_sizes)
        segment = self._write(state, _conform_to_schema(rows, state))
        constraints = state.constraints
        updated_columns = {*assigned, *state.arrangement.derived}
        if assigned:
            constraints = (
                constraints
                if updated_columns.intersection(constraints.key)
                else replace(constraints, key=())
            )
            self._check(
                replace(state, constraints=constraints), self._scan(state, [segment])
            )
        state = replace(state, loads=[*state.loads, segment])
        return self._publish(
            state if state.arrangement.partition_by else self._merged(state), properties
        )

    def compact(self) -> StoredTable:
        """Rewrite all rows into one segment using the table's layout. Bookmarks stay valid."""
        state = self._current()
        segment = self._write(
            state, state.arrangement.across_files(self._rows_of(state, ADDED_IN))
        )
        return self._publish(replace(state, loads=[segment], upserts=()))

    def _folded(self, state: TableState) -> TableState:
        """Compact pending upserts into the base data, rewriting the files that contain matching keys."""
        matched_df = self._by_upserted_keys(
            state, self._scan(state, state.loads, FILE, FILE_BYTES), "left_semi"
        )
        file_sizes = dict(matched_df.select(FILE, FILE_BYTES).distinct().collect())
        df = self._with_upserts(state, self._scan_files(state, file_sizes))
        base = state.without(file_sizes)
        return self._merged(
            replace(
                base,
                loads=[
                    *base.loads,
                    self._write(base, base.arrangement.across_files(df)),
                ],
            )
        )

    def _merged(self, state: TableState) -> TableState:
        """Compact the smallest segments if there are enough of them and none dominates their total size."""
        segments = sorted(state.loads, key=lambda segment: segment.byte_count)
        cumulative_bytes = list(accumulate(segment.byte_count for segment in segments))
        for count in range(len(segments), FOLDERS_PER_MERGE - 1, -1):
            if (
                segments[count - 1].byte_count * math.sqrt(FOLDERS_PER_MERGE)
                <= cumulative_bytes[count - 1]
            ):
                df = state.arrangement.across_files(
                    self._scan(state, segments[:count], ADDED_IN)
                )
                return replace(state, loads=[*segments[count:], self._write(state, df)])
        return state

    def _check(self, state: TableState, rows: DataFrame) -> None:
        constraints = state.constraints
        existing_df = self._rows_of(state) if constraints.key and state.loads else None
        if (
            existing_df is not None
            and state.byte_count > WHOLLY_CHECKED_BYTES
            and not constraints.loose_key
        ):
            existing_df = existing_df.filter(
                build_pushdown_filter(existing_df, rows, constraints.key)
            )
        constraints.enforce(rows, existing_df)

    def _with_rows(
        self,
        state: TableState,
        rows: DataFrame,
        columns: Sequence[str] | None = None,
        check: bool = True,
    ) -> TableState:
        """Write ``rows`` and validate the written files, which is cheaper than computing the rows twice."""
        rows = _conform_to_schema(rows, state, columns)
        is_append = state.changed_in <= state.version
        if is_append:
            rows = rows.withColumn(ADDED_IN, lit(state.version + 1).cast("long"))
        segment = self._write(state, rows)
        if check:
            self._check(state, self._scan(state, [segment]))
        return replace(state, loads=[*state.loads, segment])

    def _write(self, state: TableState, rows: DataFrame) -> DataSegment:
        # Partition discovery across several directories in one scan requires them to be named like partitions.
        folder = (
            f"data/{WRITE}={uuid.uuid4().hex}"
            if state.arrangement.partition_by
            else f"data/{uuid.uuid4().hex}"
        )
        state.arrangement.write(rows, f"{self.location}/{folder}")
        self._written[folder] = state.version
        return DataSegment(folder, state.version + 1, self._byte_count(folder))

    def _byte_count(self, folder: str) -> int:
        return HadoopDirectory(self.spark, f"{self.location}/{folder}").byte_count()

    def _note_use(self, state: TableState) -> None:
        self._written |= dict.fromkeys(
            self._written.keys() & state.folders, state.version
        )

    def _scan(
        self, state: TableState, segments: Sequence[DataSegment], *metadata_columns: str
    ) -> DataFrame:
        """Read ``segments`` in one scan, returning the table's columns followed by ``metadata_columns``."""
        schema = state.row_type
        partition_by = state.arrangement.partition_by
        paths = [
            f"{self.location}/{segment.folder}"
            for segment in segments
            if segment.byte_count
        ]
        retired_files = [file for segment in segments for file in segment.retired]
        if not paths:
            return _create_empty_df(
                self.spark,
                StructType(
                    [*schema, *(METADATA_SCHEMA[name] for name in metadata_columns)]
                ),
            )
        if not (metadata_columns or retired_files or partition_by):
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(
            StructType([*schema, METADATA_SCHEMA[ADDED_IN], METADATA_SCHEMA[WRITE]])
        )
        if partition_by:
            reader = reader.option("basePath", f"{self.location}/data")
        relative_path = substring_index(
            "_metadata.file_path", "/", -len(partition_by) - 3
        )
        df = reader.parquet(*paths).withColumns(
            {FILE: relative_path, FILE_BYTES: col("_metadata.file_size")}
        )
        return (
            df.filter(~col(FILE).isin(retired_files)) if retired_files else df
        ).select(*schema.names, *metadata_columns)

    def _scan_files(self, state: TableState, files: Collection[str]) -> DataFrame:
        """Read ``files``, listing only their leaf directories regardless of how many others the table has."""
        leaf_dirs = {
            unquote(dirname(file)): segment
            for segment in state.loads
            for file in segment.own(files)
        }
        df = self._scan(
            state,
            [
                replace(segment, folder=path, retired=())
                for path, segment in leaf_dirs.items()
            ],
            FILE,
        )
        return df.filter(col(FILE).isin(list(files))).drop(FILE)

    def _rows_of(self, state: TableState, *metadata_columns: str) -> DataFrame:
        df = self._scan(state, state.loads, *metadata_columns)
        return self._with_upserts(state, df) if state.upserts else df

    def _with_upserts(self, state: TableState, rows: DataFrame) -> DataFrame:
        upsert_dfs = [self._scan(state, [segment]) for segment in state.upserts]
        latest_df = upsert_dfs[0]
        if len(upsert_dfs) > 1:
            union_df = reduce(
                DataFrame.union,
                [df.withColumn("__layer", lit(i)) for i, df in enumerate(upsert_dfs)],
            )
            grouped = union_df.groupBy(
                *comparison_keys(rows, state.upsert_key, state.constraints.loose_key)
            )
            latest_df = grouped.agg(
                max_by(struct(*latest_df.columns), "__layer").alias("__newest")
            ).select("__newest.*")
        return latest_df.unionByName(
            self._by_upserted_keys(state, rows, "left_anti"), allowMissingColumns=True
        )

    def _by_upserted_keys(
        self, state: TableState, rows: DataFrame, how: str
    ) -> DataFrame:
        keys_df = self._scan(state, state.upserts).select(*state.upsert_key)
        return join_on(
            rows, keys_df, state.upsert_key, how, state.constraints.loose_key
        )

    def _publish(
        self, state: TableState, properties: Mapping[str, Any] | None = None
    ) -> StoredTable:
        state = replace(
            state,
            version=state.version + 1,
            properties={**state.properties, **(properties or {})},
        )
        self._versions.publish_text(_version_file_name(state.version), state.to_json())
        self._note_use(self._last_seen)
        self._last_seen = state
        return self

    def _current(self) -> TableState:
        state = self._latest()
        if state.schema is None:
            raise FileNotFoundError(f"There is no table at {self.location}")
        return state

    def _state_of(self, version: int) -> TableState:
        return TableState.from_json(
            self._versions.read_text(_version_file_name(version))
        )

    def _latest(self) -> TableState:
        """Return the latest snapshot. Versions are contiguous, so exponential search avoids a directory listing."""
        version, stride = self._last_seen.version, 1
        while stride:
            if self._versions.has(_version_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._last_seen.version:
            self._last_seen = self._state_of(version)
            # Another instance has committed, and the intermediate snapshots may reference any directory.
            self._written = dict.fromkeys(self._written, version - 1)
        return self._last_seen


def store(
    rows: DataFrame, location: str, constraints: Constraints | None = None
) -> DataFrame:
    """Create or replace the table at ``location`` with ``rows``, and return the stored data."""
    return (
        StoredTable(rows.sparkSession, location)
        .create(rows.schema, constraints, rows=rows)
        .read()
    )


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(inline(array().cast(ArrayType(schema)))).limit(0)


def _conform_to_schema(
    rows: DataFrame, state: TableState, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rename, reorder and cast columns to match the table schema, as an INSERT does. Derived columns are recomputed."""
    derived_columns = state.arrangement.derived
    schema = StructType(
        [field for field in state.row_type if field.name not in derived_columns]
    )
    rows, columns = rows.drop(*derived_columns), list(columns or schema.names)
    if len(columns) != len(rows.columns) or len(
        set(columns) & set(schema.names)
    ) != len(columns):
        raise ValueError(
            f"Cannot put {rows.columns} into the columns {columns} of a table of {schema.names}"
        )
    if columns != schema.names or rows.schema.simpleString() != schema.simpleString():
        exprs = [col(name) if name in columns else lit(None) for name in schema.names]
        cast_exprs = [
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, schema)
        ]
        rows = rows.toDF(*columns).select(*cast_exprs)
    return state.arrangement.completed(rows)
