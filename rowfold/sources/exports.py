"""Exports that are globally sorted when their files are read in filename order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from rowfold.sources.tables import StoredTable

# Spark pads part-file numbers to five digits; beyond this limit, filenames no longer sort correctly.
MAX_FILES = 100_000


def export_sorted(
    df: DataFrame,
    sort_columns: Sequence[Column | str],
    location: str,
    num_files: int | None = None,
) -> StoredTable:
    """Write ``df`` globally sorted across ``num_files`` files. By default, Spark adapts the count to the data.

    Rows with equal sort keys go to the same file. End ``sort_columns`` with a high-cardinality column so
    that a skewed leading key spans several files instead of producing one oversized file.
    """
    spark = df.sparkSession
    if (num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))) > MAX_FILES:
        raise ValueError(
            f"Ask for at most {MAX_FILES} files; more would not sort by name"
        )
    partitioned_df = (
        df.repartitionByRange(num_files, *sort_columns)
        if num_files
        else df.repartitionByRange(*sort_columns)
    )
    return StoredTable(spark, location).create(
        df.schema, rows=partitioned_df.sortWithinPartitions(*sort_columns)
    )


def read_with_row_numbers(export: StoredTable, name: str = "line_no") -> DataFrame:
    """Read an export with global row numbers assigned in filename order, without shuffling the data rows."""
    df = export.read()
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS __file", "_metadata.row_index AS __index"
    )
    file_window = Window.orderBy("__file")
    # One row per file, so at most MAX_FILES rows.
    offsets_df = (
        indexed_df.groupBy("__file")
        .count()
        .select(
            "__file",
            (F.sum("count").over(file_window) - col("count")).alias("__offset"),
        )
    )
    row_number = expr("__offset + __index + 1").alias(name)
    return indexed_df.join(broadcast(offsets_df), "__file").select(
        row_number, *df.columns
    )
