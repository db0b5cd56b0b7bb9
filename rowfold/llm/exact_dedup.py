"""Exact deduplication by a tree-merge of sorted digest runs.

Each of 2**k partitions starts with sorted runs of digests. In each shuffle round, partitions whose IDs differ in a few
bits exchange slices of their runs, so that each receives and merges the digests that match its own ID in those bits.
For a single digest range this forms a binomial tree. All ranges are merged in parallel, so the data stays evenly
distributed and is never collected into a single root partition.

Every merge keeps one entry per text: the best candidate so far and the occurrence count. SHA-256 matches are first
checked against the text's length and a second, independent hash. The merge never shuffles the texts themselves; only
the texts of duplicates are compared byte for byte at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from rowfold.llm.corpus import (
    WHITESPACE_PATTERN,
    doc_id,
    deduplicate_by_decisions,
    materialize_with_row_ids,
    text_hash,
)
from rowfold.llm.tasks import Columns, map_batches, compute_text_metrics
from rowfold.operators.constraints import find_key_violations, require_no_violations
from rowfold.operators.joins import attach
from rowfold.plans.sizing import broadcast_if_small
from rowfold.plans.workspace import materialize

WHITE_SPACE = b" \t\n\v\f\r"
DIGEST_BYTES, WITNESS_BYTES = 32, 16
# Fields are big-endian and unsigned so that entries sort bytewise: by key, then with the preferred row first.
ENTRY = np.dtype(
    [
        ("key", f"V{DIGEST_BYTES + WITNESS_BYTES}"),
        ("shortness", ">u4"),
        ("no_id", "u1"),
        ("shifted_id", ">u8"),
        ("row", ">u8"),
        ("copies", ">u8"),
    ]
)
SIGN_BIT = np.uint64(1 << 63)
RUN_SCHEMA = "holder INT, run BINARY"
WINNER_SCHEMA = "key BINARY, keep_id BIGINT, keep_row BIGINT, group_size BIGINT"


def find_exact_duplicates(
    docs: DataFrame,
    ignore_white_space: bool = True,
    fan_in: int = 8,
    run_rows: int = 500_000,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 (of the normalized text) and text_hash for each row.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest ID, nulls last. Exactly one
    of a set of identical rows is kept. Null texts are treated as empty, and long texts are hashed in full. Other columns
    are ignored, and empty input returns an empty result. If different texts collide on every digest, an error is raised.

    Args:
        ignore_white_space: whether to remove ASCII whitespace before comparing texts.
        fan_in: number of partitions that exchange runs in each round. Must be a power of two.
        run_rows: approximate maximum number of entries per task.
    """
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two, at least 2")
    digest_fn = partial(_digest, deleted=WHITE_SPACE if ignore_white_space else b"")
    hashed_df = compute_text_metrics(
        docs.select(doc_id(), text_hash(), "text"), digest_fn, "key BINARY, length INT"
    )
    digests = materialize_with_row_ids(hashed_df, "digests")
    canonical_df = materialize(_tree_merge(digests, fan_in, run_rows), "winners")
    _verify_duplicate_texts(
        docs, attach(digests, canonical_df, ["key"], "left_semi"), ignore_white_space
    )
    is_unique = col("keep_row").isNull()
    return attach(digests, canonical_df, ["key"]).select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("keep_row") == col("__row"))).alias("kept"),
        lower(F.hex(substring("key", 1, DIGEST_BYTES))).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return deduplicate_by_decisions(docs, find_exact_duplicates(docs, **options))


def merge_runs(runs: list[bytes]) -> np.ndarray:
    """Merge sorted runs, keeping the best entry per key. The stable sort detects and merges the presorted runs."""
    entries = np.sort(
        np.frombuffer(b"".join(runs), f"S{ENTRY.itemsize}"), kind="stable"
    ).view(ENTRY)
    group_starts = np.flatnonzero(
        np.r_[True, entries["key"][1:] != entries["key"][:-1]]
    )
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _digest(texts: pa.Array, deleted: bytes) -> Columns:
    normalized = (
        text.translate(None, deleted) for text in texts.cast(pa.binary()).to_pylist()
    )
    keys = [
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8, "big")
        + xxh3_64_digest(text)
        for text in normalized
    ]
    return {"key": keys, "length": pc.utf8_length(texts)}


def _verify_duplicate_texts(
    docs: DataFrame, duplicates_df: DataFrame, ignore_white_space: bool
) -> None:
    """Raise on hash collisions. Texts are deduplicated map-side, so even large groups shuffle few rows."""
    lookup_df = broadcast_if_small(
        materialize(
            duplicates_df.select("doc_id", "text_hash", "key").distinct(), "copies"
        )
    )
    text = coalesce(col("text").cast("string"), lit(""))
    matched_df = attach(
        docs.select(doc_id(), text_hash(), "text"),
        lookup_df,
        ["doc_id", "text_hash"],
        "inner",
    )
    distinct_df = matched_df.select(
        "key",
        regexp_replace(text, WHITESPACE_PATTERN, "") if ignore_white_space else text,
    ).distinct()
    require_no_violations(
        find_key_violations(distinct_df, ["key"]),
        "Different texts have the same digests",
    )


def _tree_merge(digests: DataFrame, fan_in: int, run_rows: int) -> DataFrame:
    """Return the canonical row for each text that occurs more than once."""
    min_partitions = max(
        -(-digests.count() // run_rows),
        digests.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    bits = (min_partitions - 1).bit_length()
    bits_per_round = fan_in.bit_length() - 1
    masks = [
        (1 << high) - (1 << max(high - bits_per_round, 0))
        for high in range(bits, 0, -bits_per_round)
    ]
    runs_df = map_batches(
        digests.drop("text_hash"),
        partial(_build_initial_runs, bits=bits, mask=masks[0]),
        RUN_SCHEMA,
    )
    for mask in masks[1:]:
        shuffled_df = runs_df.repartitionById(1 << bits, "holder")
        runs_df = map_batches(
            shuffled_df,
            partial(_merge_and_partition_runs, bits=bits, mask=mask),
            RUN_SCHEMA,
        )
    return map_batches(
        runs_df.repartitionById(1 << bits, "holder"), _emit_canonical_ids, WINNER_SCHEMA
    )


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], bits: int, mask: int
) -> Iterator[Columns]:
    for batch in batches:
        entries = np.empty(batch.num_rows, ENTRY)
        entries["key"] = np.frombuffer(b"".join(batch["key"].to_pylist()), ENTRY["key"])
        entries["shortness"] = ~batch["length"].to_numpy().astype(np.uint32)
        entries["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["shifted_id"] = (
            batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ SIGN_BIT
        )
        entries["row"] = batch["__row"].to_numpy()
        entries["copies"] = 1
        partition_id = xxh3_64_intdigest(entries[:1].tobytes()) % (1 << bits)
        yield _partition_run(merge_runs([entries.tobytes()]), partition_id, bits, mask)


def _merge_and_partition_runs(
    batches: Iterator[pa.RecordBatch], bits: int, mask: int
) -> Iterator[Columns]:
    for partition_id, run in _merge_received(batches):
        yield _partition_run(run, partition_id, bits, mask)


def _emit_canonical_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, run in _merge_received(batches):
        duplicates = run[run["copies"] > 1]
        yield {
            "key": duplicates["key"].tolist(),
            "keep_id": pa.array(
                (duplicates["shifted_id"] ^ SIGN_BIT).view(np.int64),
                mask=duplicates["no_id"] > 0,
            ),
            "keep_row": duplicates["row"].astype(np.int64),
            "group_size": duplicates["copies"].astype(np.int64),
        }


def _merge_received(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    runs_by_partition = {}
    for batch in batches:
        for partition_id, run in zip(
            batch["holder"].to_pylist(), batch["run"].to_pylist()
        ):
            runs_by_partition.setdefault(partition_id, []).append(run)
    return (
        (partition_id, merge_runs(runs))
        for partition_id, runs in runs_by_partition.items()
    )


def _partition_run(run: np.ndarray, holder: int, bits: int, mask: int) -> Columns:
    """Split a run by the digest prefix bits in ``mask`` and route each slice to the peer partition with those bits."""
    prefixes = np.ndarray(len(run), ">u4", run, strides=(ENTRY.itemsize,)).astype(
        np.int64
    ) >> (32 - bits)
    target_partitions = holder & ~mask | prefixes & mask
    bounds = np.flatnonzero(np.r_[True, np.diff(target_partitions) != 0, True])
    return {
        "holder": target_partitions[bounds[:-1]],
        "run": [run[start:end].tobytes() for start, end in pairwise(bounds)],
    }
