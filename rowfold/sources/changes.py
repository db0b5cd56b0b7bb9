"""Copy-on-write UPDATE, DELETE and MERGE for stored tables, with a cost that scales with the size of the change.

The first pass finds the files containing rows that actually change. It reads only the columns needed for that, and its
condition prunes partitions and row groups like any filter. The second pass rewrites only those files and replaces
them atomically, even across partitions. A no-op change writes nothing.

Results match applying the functions in ``rowfold.operators.mutations`` to the whole table. Conditions and values
are evaluated in both passes, so they must be deterministic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from rowfold.functions.predicates import any_of
from rowfold.operators.joins import attach, look_up, where_not_exists
from rowfold.operators.mutations import delete_where, update_where
from rowfold.operators.pruning import build_pushdown_filter
from rowfold.plans.sizing import fits_broadcast
from rowfold.plans.workspace import materialize, release
from rowfold.sources.tables import FILE, FILE_BYTES, StoredTable

SOURCE = "__source"
MERGED_FILE_BYTES = 128 * 1024 * 1024
# A file counts as small if it is below the target file size divided by this factor.
SMALL_FILES_PER_FILE = 4


class ChangeStats(NamedTuple):
    """The number of rows an operation affected, and the count and total size of the files it replaced."""

    row_count: int
    file_count: int
    byte_count: int


def update_rows(
    table: StoredTable, condition: Column, assignments: Mapping[str, Any]
) -> ChangeStats:
    """Set columns to constants or expressions where ``condition`` is true. Expressions use the pre-update values."""
    affected_df = table.read_with_files().filter(
        _would_change_row(table.schema, condition, assignments)
    )
    return rewrite_affected_files(
        table,
        affected_df,
        lambda df: update_where(df, condition, assignments),
        assignments,
    )


def delete_rows(table: StoredTable, condition: Column) -> ChangeStats:
    """Delete the rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return rewrite_affected_files(
        table,
        table.read_with_files().filter(condition),
        lambda df: delete_where(df, condition),
    )


def offered(name: str) -> Column:
    """Reference a column of the matched source row in a ``merge_rows`` assignment or condition."""
    return col(SOURCE)[name]


def merge_rows(
    table: StoredTable,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Any] | None = None,
    *,
    within: Column | None = None,
    condition: Column | None = None,
    delete_if: Column | None = None,
    insert_unmatched: bool = False,
    properties: Mapping[str, Any] | None = None,
) -> ChangeStats:
    """Atomically merge ``source`` into ``table``: update or delete matched rows and optionally insert unmatched ones.

    Multiple source matches for one target row are an error, and null keys never match. Row groups whose statistics
    exclude all source keys are skipped.

    Args:
        assignments: by default, each non-key source column overwrites its target column by name, including with nulls.
        within: predicate limiting which target rows may change. Unless inserting, it also limits the target scan, and
            the source is pruned by the keys of those rows.
        condition: additional predicate a matched row must satisfy to be updated. Use ``offered`` for source columns.
        delete_if: like ``condition``, but selects matched rows to delete. Deletes take precedence over updates.
        insert_unmatched: insert source rows whose key is absent from the entire table. Missing columns are set to null.
        properties: table properties to commit with the merge, only if any rows change.
    """
    if assignments is None:
        assignments = {name: offered(name) for name in source.columns if name not in on}
    target_df = candidates_df = table.read_with_files()
    is_matched = isnotnull(SOURCE)
    if within is not None:
        candidates_df = target_df.filter(within)
        is_matched = is_matched & within
        source = (
            source
            if insert_unmatched
            else source.filter(build_pushdown_filter(source, candidates_df, on))
        )
    should_delete = lit(False) if delete_if is None else when(is_matched, delete_if)
    should_update = is_matched if condition is None else when(is_matched, condition)

    staged_df = materialize(source.select(*on, struct("*").alias(SOURCE)), "offers")
    key_filter = build_pushdown_filter(target_df, staged_df, on)
    matched_df = look_up(
        candidates_df.filter(key_filter),
        staged_df,
        {name: name for name in on},
        {SOURCE: SOURCE},
    )
    changed_df = matched_df.filter(
        when(should_delete, True).otherwise(
            _would_change_row(table.schema, should_update, assignments)
        )
    )
    affected_df = materialize(
        changed_df.select(*on, SOURCE, FILE, FILE_BYTES), "merged-rows"
    )
    file_sizes, row_count = _get_file_sizes_and_row_count(affected_df)

    lookup_df = affected_df.select(*on, SOURCE)
    can_broadcast = fits_broadcast(lookup_df)
    lookup_df = lookup_df.dropDuplicates(list(on))
    merged_df = attach(
        table.read_files(file_sizes),
        broadcast(lookup_df) if can_broadcast else lookup_df,
        on,
    )
    merged_df = update_where(
        delete_where(merged_df, should_delete), should_update, assignments
    ).drop(SOURCE)
    merged_df = (
        merged_df if can_broadcast else table.arrangement.across_files(merged_df)
    )
    assigned_columns = assignments
    temp_dfs = []
    if insert_unmatched:
        inserts_df = materialize(
            _cast_to_table_schema(
                table, where_not_exists(staged_df, target_df.filter(key_filter), on)
            ),
            "new-rows",
        )
        if insert_count := inserts_df.count():
            merged_df = merged_df.union(table.arrangement.across_files(inserts_df))
            assigned_columns = inserts_df.columns
        row_count = row_count + insert_count
        temp_dfs = [inserts_df]
    if row_count:
        table.replace_files(file_sizes, merged_df, assigned_columns, properties)
    release(staged_df, affected_df, *temp_dfs)
    return ChangeStats(row_count, len(file_sizes), sum(file_sizes.values()))


def compact_small_files(
    table: StoredTable,
    within: Column | None = None,
    file_bytes: int = MERGED_FILE_BYTES,
) -> ChangeStats:
    """Compact small files left by earlier writes into sorted files of about ``file_bytes``, without changing the data.

    Large files are not opened, and partitions with only one small file are left unchanged.

    Args:
        within: predicate on the partition columns that limits compaction to the matching partitions.
    """
    candidates_df = table.read_with_files().filter(
        col(FILE_BYTES) < file_bytes // SMALL_FILES_PER_FILE
    )
    files_df = (
        (candidates_df if within is None else candidates_df.filter(within))
        .groupBy(FILE, FILE_BYTES)
        .count()
    )
    if max_rows_per_file := int(table.arrangement.options.get("maxRecordsPerFile", 0)):
        files_df = files_df.filter(
            col("count") * SMALL_FILES_PER_FILE < max_rows_per_file
        )
    small_files = files_df.collect()
    files_per_partition = Counter(_get_partition_dirs(path) for path, *_ in small_files)
    files_to_compact = [
        (path, size, row_count)
        for path, size, row_count in small_files
        if files_per_partition[_get_partition_dirs(path)] > 1
    ]
    if file_sizes := {path: size for path, size, _ in files_to_compact}:
        num_partitions = math.ceil(sum(file_sizes.values()) / file_bytes)
        table.replace_files(
            file_sizes,
            table.arrangement.across_files(
                table.read_files(file_sizes), num_partitions
            ),
            assigned=(),
        )
    return ChangeStats(
        sum(row_count for *_, row_count in files_to_compact),
        len(file_sizes),
        sum(file_sizes.values()),
    )


def apply_row_changes(
    table: StoredTable,
    old_df: DataFrame,
    new_df: DataFrame,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Atomically delete the rows in ``old_df``, once per occurrence, and insert the rows in ``new_df``.

    Rows present in both cancel out, so only files containing the remaining deletes are rewritten.
    """
    deletes_df = materialize(old_df.exceptAll(new_df), "removed-rows")
    columns = old_df.columns
    target_df = table.read_with_files()
    candidates_df = target_df.filter(
        build_pushdown_filter(target_df, deletes_df, columns, with_nulls=True)
    )
    file_sizes, _ = _get_file_sizes_and_row_count(
        attach(candidates_df, deletes_df, columns, "left_semi")
    )
    updated_df = (
        table.read_files(file_sizes)
        .exceptAll(deletes_df)
        .union(new_df.exceptAll(old_df))
    )
    table.replace_files(
        file_sizes, table.arrangement.across_files(updated_df), columns, properties
    )
    release(deletes_df)


def rewrite_affected_files(
    table: StoredTable,
    affected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    assigned_columns: Collection[str] = (),
) -> ChangeStats:
    """Rewrite the files that contain affected rows, applying ``transform`` to all rows in those files.

    Args:
        affected_df: the affected rows, selected from ``table.read_with_files()``.
        assigned_columns: the columns that ``transform`` updates.
    """
    file_sizes, row_count = _get_file_sizes_and_row_count(affected_df)
    if file_sizes:
        table.replace_files(
            file_sizes, transform(table.read_files(file_sizes)), assigned_columns
        )
    return ChangeStats(row_count, len(file_sizes), sum(file_sizes.values()))


def supports_exact_equality(schema: StructType) -> bool:
    """Return whether rows can be compared exactly. Spark cannot compare maps, and collations can hide differences."""
    return not any(marker in schema.simpleString() for marker in ("map<", " collate "))


def _get_file_sizes_and_row_count(df: DataFrame) -> tuple[dict[str, int], int]:
    """Return the file sizes and row count of ``df``. Collecting them takes less memory than planning the scan."""
    file_stats = df.groupBy(FILE, FILE_BYTES).count().collect()
    return {path: size for path, size, _ in file_stats}, sum(
        row_count for *_, row_count in file_stats
    )


def _get_partition_dirs(path: str) -> tuple[str, ...]:
    """Return the partition directories in ``path``, between the write's root directory and the file name."""
    return tuple(path.split("/")[2:-1])


def _cast_to_table_schema(table: StoredTable, staged_df: DataFrame) -> DataFrame:
    source_columns = staged_df.schema[SOURCE].dataType.names
    exprs = [
        offered(name) if name in source_columns else lit(None)
        for name in table.schema.names
    ]
    return staged_df.select(
        *[
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, table.schema)
        ]
    )


def _would_change_row(
    schema: StructType, condition: Column, assignments: Mapping[str, Any]
) -> Column:
    """Return whether an update would change a row. Assignments may fail, so they run only where ``condition`` holds."""
    if not supports_exact_equality(StructType([schema[name] for name in assignments])):
        return condition
    comparisons = (
        lit(value).cast(schema[name].dataType).eqNullSafe(col(name))
        for name, value in assignments.items()
    )
    return condition & when(condition, any_of(~is_equal for is_equal in comparisons))
