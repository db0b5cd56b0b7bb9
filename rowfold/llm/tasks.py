"""Helpers for running NumPy code over DataFrame partitions in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowfold.llm.offsets import get_shuffle_partitions
from rowfold.llm.terms import lengths_to_offsets
from rowfold.plans.shipping import ship_package

Columns = Mapping[str, Any]
# Intermediate arrays are tens of times larger than the input text. Longer texts are not split, so they exceed this.
CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches. It must yield mappings of column name to array or list.

    Several copies of each batch are held off-heap, so a small batch size is set unless the session configures one.
    """
    ship_package(rows.sparkSession)
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield from pa.table(dict(columns), arrow_schema).to_batches()
        # Python workers are reused across tasks and would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_batches``, but on chunks of about CHUNK_BYTES of ``text``, with nulls replaced by empty strings."""
    filled_df = rows.withColumn("text", coalesce(col("text").cast("string"), lit("")))
    return map_batches(filled_df, lambda batches: work(_iter_chunks(batches)), schema)


def compute_text_metrics(
    rows: DataFrame, metrics_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, which ``metrics_fn`` computes from an array of texts."""
    passthrough_schema = rows.drop("text").schema.toNullable()

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield {
                **{name: chunk[name] for name in passthrough_schema.names},
                **metrics_fn(chunk["text"]),
            }

    return map_texts(
        rows,
        process_chunks,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``work`` to tables of many complete groups. Keys must be integers, and the caller must bound group size."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            if last_group_start := group_offsets(batch, keys)[-2]:
                yield work(pa.Table.from_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield work(pa.Table.from_batches(buffer))

    sorted_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order)
    return map_batches(sorted_df, process_groups, schema)


def group_offsets(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    key_changed = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.flatnonzero(np.r_[True, key_changed, True])


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // CHUNK_BYTES
        )
        for start, end in pairwise(
            np.flatnonzero(np.r_[True, np.diff(chunk_ids) > 0, True])
        ):
            yield batch[start:end]
