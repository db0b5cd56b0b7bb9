"""Pack documents into training sequences with the minimum bin slack heuristic (Gupta and Ho; Fleszar and Hindi).

Each sequence is seeded with the piece that is hardest to place. A subset-sum table, stored as an integer bitset, then
finds the combination of available lengths that best fills the remaining capacity, and those pieces are removed. Pieces
are hash-partitioned into pools that are packed in parallel. Every pool has the same length distribution, so
partitioning wastes little more than each pool's last sequence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowfold.llm.corpus import doc_id, materialize_with_row_ids
from rowfold.llm.offsets import unique_column_name
from rowfold.llm.tasks import Columns, map_batches, map_texts
from rowfold.llm.tokenizer import ID_BYTES, Encoder, load_tokenizer, broadcast_tokenizer
from rowfold.plans.sizing import joined_by_shuffle

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the token ids only where they exceed ``capacity``.

    Returns doc_id, piece, start, length, ids (little-endian uint32) and the passthrough columns in ``carry``. A null or
    empty text yields only the EOS token. Duplicate rows and rows without an id each produce their own pieces. Other
    columns are ignored, and empty input produces no pieces.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    max_piece_bytes = capacity * ID_BYTES

    def tokenize_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(load_tokenizer(tokenizer_broadcast.value))
        for chunk in chunks:
            pieces = []
            for row_index, text in enumerate(chunk["text"].to_pylist()):
                ids = encoder.encode(text) + eos_bytes
                for piece_index, byte_offset in enumerate(
                    range(0, len(ids), max_piece_bytes)
                ):
                    piece_bytes = ids[byte_offset : byte_offset + max_piece_bytes]
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            piece_index * capacity,
                            len(piece_bytes) // ID_BYTES,
                            piece_bytes,
                        )
                    )
            row_indices, *columns = zip(*pieces)
            passthrough_columns = {
                name: chunk[name].take(pa.array(row_indices))
                for name in ("doc_id", *carry)
            }
            yield passthrough_columns | dict(
                zip(("piece", "start", "length", "ids"), columns)
            )

    schema = StructType(
        [*StructType.fromDDL(PIECE_SCHEMA), *docs.select(*carry).schema.toNullable()]
    )
    return map_texts(docs.select(doc_id(), *carry, "text"), tokenize_chunks, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. A ``length`` outside 1 to ``capacity`` is an error.

    Existing columns with those two names are overwritten; all others pass through. Pieces of equal length, including
    duplicate rows, are interchangeable and each gets its own position. Empty input produces an empty result.

    Args:
        pool_pieces: approximate maximum number of pieces packed by one task.
    """
    row_id_col = unique_column_name(pieces_df, "__row")
    materialized_df = materialize_with_row_ids(
        pieces_df.drop("sequence_id", "offset"), "pieces", row_id_col
    )
    pools = max(-(-materialized_df.count() // pool_pieces), 1)
    pool_id = pmod(xxhash64(row_id_col), lit(pools)).cast("int").alias("pool")
    assignments_df = map_batches(
        materialized_df.select(
            col(row_id_col).alias("row"), "length", pool_id
        ).repartitionById(pools, "pool"),
        partial(_pack_pool, capacity=capacity, pools=pools),
        "row BIGINT, sequence_id BIGINT, offset BIGINT",
    )
    return materialized_df.join(
        joined_by_shuffle(assignments_df.withColumnRenamed("row", row_id_col)),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, concatenated ids, and the ordered doc_ids and offsets of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
        "ids"
    )
    boundaries = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, *boundaries)
    )


def minimum_slack_bins(length_counts: Counter, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, consuming ``length_counts`` (pieces per length) in place.

    Bins are seeded first with pieces longer than half the capacity. After that, and to break ties between equally full
    combinations, lengths with the most remaining tokens take priority. This keeps a very common length from being left
    over with nothing to pair with.
    """

    def remaining_tokens(length: int) -> int:
        return length * length_counts[length]

    available = sorted(length_counts)
    while available:
        seed_length = (
            available[-1]
            if 2 * available[-1] > capacity
            else max(available, key=remaining_tokens)
        )
        length_counts[seed_length] -= 1
        candidates = sorted(
            available[: bisect_right(available, capacity - seed_length)],
            key=remaining_tokens,
            reverse=True,
        )
        bin_lengths = [
            seed_length,
            *solve_subset_sum(candidates, length_counts, capacity - seed_length),
        ]
        length_counts[seed_length] += 1
        # A combination stays optimal while enough of its pieces remain, so reuse it.
        required_counts = Counter(bin_lengths)
        repeats = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                available.remove(length)
        yield from [bin_lengths] * repeats


def solve_subset_sum(
    lengths: list[int], length_counts: Counter, capacity: int
) -> list[int]:
    """Return the piece lengths with the largest sum up to ``capacity``, preferring earlier entries of ``lengths``."""
    candidates = (
        length
        for length in lengths
        for _ in range(min(length_counts[length], capacity // length))
    )
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in candidates:
        steps.append((length, reachable))
        reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _pack_pool(
    batches: Iterator[pa.RecordBatch], capacity: int, pools: int
) -> Iterator[Columns]:
    row_ids_by_length, pool_id = {}, 0
    for batch in batches:
        pool_id = batch["pool"][0].as_py()
        for row_id, length in zip(
            batch["row"].to_pylist(), batch["length"].to_pylist()
        ):
            row_ids_by_length.setdefault(length, []).append(row_id)
    for length, row_ids in row_ids_by_length.items():
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}"
            )
        # Input order is nondeterministic; sort so that a retried task produces the same assignments.
        row_ids.sort(reverse=True)
    assignments = []
    length_counts = Counter(
        {length: len(row_ids) for length, row_ids in row_ids_by_length.items()}
    )
    for bin_index, bin_lengths in enumerate(
        minimum_slack_bins(length_counts, capacity)
    ):
        offset = 0
        for length in bin_lengths:
            assignments.append(
                (row_ids_by_length[length].pop(), bin_index * pools + pool_id, offset)
            )
            offset += length
    yield dict(
        zip(
            ("row", "sequence_id", "offset"),
            np.array(assignments, np.int64).reshape(-1, 3).T,
        )
    )
