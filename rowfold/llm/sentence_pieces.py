"""SentencePiece encoding and decoding for BPE models, using backtracking instead of iterative merging.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its own text
(Berglund and van der Merwe). A word can therefore be tokenized left to right: take the longest piece at the current
position, try shorter ones until one is compatible with the previous piece, and backtrack if none is. Only one valid
sequence reaches each position, so failed positions are recorded in a bitset and never retried, giving linear runtime.

Encoding runs map-side with no shuffle, and each distinct word in a chunk is tokenized once.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from rowfold.llm.corpus import doc_id, make_passthrough_aliases
from rowfold.llm.tasks import Columns, map_batches, compute_text_metrics
from rowfold.llm.terms import Terms, concat_to_bytes, lengths_to_offsets

# SentencePiece escapes spaces as this character and cannot distinguish it from a literal space.
SPACE_MARK = "▁"
PieceType = ModelProto.SentencePiece
REMEMBERED_WORD_BYTES = 20 * 1024 * 1024
REMEMBERED_PAIRS = 170_000
WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.binary()})
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame,
    model_file: str,
    *,
    ends: bool = True,
    decode: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's doc_id and token ``ids`` (packed little-endian uint32), matching the sentencepiece library.

    Null text is treated as empty and produces no pieces. Long texts are never truncated, with or without spaces.
    Merges with equal scores are applied leftmost first. Duplicate rows and rows with a null id each produce their own
    output row. Other columns are ignored, and empty input gives an empty result. Invalid UTF-8 bytes are first
    replaced using Spark's ``make_valid_utf8``.

    Args:
        ends: add the model's BOS and EOS ids to each text.
        decode: also return ``decoded``, the round-tripped text, without a second pass through Python.
        carry: passthrough columns to append after the result columns.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_file)

    def encode_batch(texts: pa.Array) -> Columns:
        model = load_model(model_broadcast.value)
        ids = model.encode(texts, ends)
        pa.default_memory_pool().release_unused()
        return (
            {"ids": ids, "decoded": list(map(model.decode, ids.to_pylist()))}
            if decode
            else {"ids": ids}
        )

    schema = "ids BINARY, decoded STRING" if decode else "ids BINARY"
    output_cols = ["doc_id", "ids", "decoded"] if decode else ["doc_id", "ids"]
    aliases = make_passthrough_aliases(carry, output_cols)
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    input_df = docs.select(
        doc_id(), text, *[col(name).alias(alias) for alias, name in aliases.items()]
    )
    passthrough_cols = [col(alias).alias(name) for alias, name in aliases.items()]
    return compute_text_metrics(input_df, encode_batch, schema).select(
        *output_cols, *passthrough_cols
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` and return doc_id and ``text``. Null ids decode to empty text; an out-of-range id is an error."""
    model_broadcast = _broadcast_model(encoded_df.sparkSession, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = load_model(model_broadcast.value)
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": list(map(model.decode, batch["ids"].to_pylist())),
            }

    input_df = encoded_df.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return map_batches(input_df, decode_batches, "doc_id BIGINT, text STRING")


class BacktrackingEncoder:
    """Splits words into the pieces that BPE merging by ``scores`` would produce. Any single character is a piece."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._are_compatible = lru_cache(REMEMBERED_PAIRS)(self._survive_merging)
        self._next_shorter = {}
        # Aho-Corasick reports matches by end position, so match reversed strings to get them by start position.
        self._backwards = ahocorasick.Automaton()
        for piece in (piece for piece in scores if len(piece) > 1):
            self._backwards.add_word(piece[::-1], piece)
            prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                filter(scores.__contains__, prefixes), piece[0]
            )
        self._backwards.make_automaton()

    def pieces(self, word: str) -> list[str]:
        longest = self._longest_matches(word)
        failed_bits = bytearray(len(word) // 8 + 1)
        stack, start, piece = [""], 0, longest[0]
        while start < len(word):
            end = start + len(piece)
            if not piece:
                failed_bits[start >> 3] |= 1 << (start & 7)
                start = start - len(stack[-1])
                piece = self._next_shorter.get(stack.pop(), "")
            elif not failed_bits[end >> 3] >> (end & 7) & 1 and self._are_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                start, piece = end, longest[end]
            else:
                piece = self._next_shorter.get(piece, "")
        return stack[1:]

    def _longest_matches(self, word: str) -> list[str]:
        """Return the longest piece starting at each position. The automaton reports the longest match first."""
        longest, prev_idx = [*word, ""], None
        for reversed_idx, piece in (
            self._backwards.iter(word[::-1]) if self._next_shorter else ()
        ):
            if reversed_idx != prev_idx:
                longest[-2 - reversed_idx], prev_idx = piece, reversed_idx
        return longest

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` yields the same pieces. ``left`` is empty at the start of a word."""
        parts, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], idx)
            for idx, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            _, idx = min(merges)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([left, right] if left else [right])


class SentencePieceModel:
    """A tokenizer parsed from the contents of a ``.model`` file. Models with unsupported settings are rejected.

    Supports user-defined pieces, such as fill-in-the-middle markers, which are never merged. Also supports models that
    collapse spaces or lack byte fallback. Without byte fallback, a run of unknown characters maps to a single UNK id.
    """

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        _validate_bpe_model(model)
        trainer_spec = model.trainer_spec
        vocab = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        types = np.array([piece.type for piece in model.pieces])
        normal_ids = np.flatnonzero(types == PieceType.NORMAL)
        byte_ids = np.flatnonzero(types == PieceType.BYTE)

        self._surfaces = np.array([piece.encode() for piece in vocab], object)
        self._surfaces[byte_ids] = [bytes.fromhex(vocab[i][3:5]) for i in byte_ids]
        self._surfaces[types == PieceType.UNKNOWN] = trainer_spec.unk_surface.encode()
        self._is_control = types == PieceType.CONTROL
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._squeezes_spaces = model.normalizer_spec.remove_extra_whitespaces
        self._is_text = (types == PieceType.NORMAL) | (types == PieceType.USER_DEFINED)
        self._is_skipped_at_start = self._is_control.copy()
        if self._squeezes_spaces:
            self._is_skipped_at_start[vocab.index(" ")] = True

        user_pieces = sorted(
            (vocab[i] for i in np.flatnonzero(types == PieceType.USER_DEFINED)),
            reverse=True,
        )
        self._user_defined = (
            re.compile(f"({'|'.join(map(re.escape, user_pieces))})")
            if user_pieces
            else None
        )
        self._backtracker = BacktrackingEncoder(
            {vocab[i]: model.pieces[i].score for i in normal_ids}
        )
        self._piece_ids = {vocab[i]: _pack_id(i) for i in np.flatnonzero(self._is_text)}
        self._unknown = _pack_id((types == PieceType.UNKNOWN).argmax())
        self._byte_ids = {self._surfaces[i][0]: _pack_id(i) for i in byte_ids}
        self._begin = _pack_id(trainer_spec.bos_id)
        self._end = _pack_id(trainer_spec.eos_id)
        self._remembered = pa.record_batch([[], []], WORD_IDS_SCHEMA)

    def encode(self, texts: pa.Array, ends: bool = True) -> pa.Array:
        words = self._words(texts)
        ids_by_text = pa.LargeListArray.from_arrays(
            words.offsets, self._ids_of(words.vocabulary).take(words.codes)
        )
        ids = pc.binary_join(ids_by_text, b"")
        return (
            pc.binary_join_element_wise(self._begin, ids, self._end, b"")
            if ends
            else ids
        )

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed ids to text. Control ids are omitted, and each invalid UTF-8 byte becomes U+FFFD."""
        ids = np.frombuffer(packed_ids, "<u4")
        is_skipped = self._is_skipped_at_start[ids]
        if is_skipped.all():
            return ""
        ids = ids[is_skipped.argmin() :]
        bounds = [-1, *np.flatnonzero(self._is_control[ids]).tolist(), len(ids)]
        surfaces = self._surfaces[ids].tolist()
        text = "".join(
            _decode_utf8(b"".join(surfaces[left + 1 : right]))
            for left, right in pairwise(bounds)
        )
        return (
            text.removeprefix(" ")
            if self._is_text[ids[0]] and (self._prefix or self._squeezes_spaces)
            else text
        )

    def _words(self, texts: pa.Array) -> Terms:
        """Pre-tokenize by splitting before each run of spaces, a boundary that no piece can span."""
        if self._squeezes_spaces:
            # Literal space marks are stripped only at the end, because sentencepiece trims there after escaping spaces.
            trimmed = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARK}")
            texts = pc.replace_substring_regex(trimmed, "  +", " ")
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, self._prefix
        )
        normalized = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        content = concat_to_bytes(normalized)
        offsets = lengths_to_offsets(pc.binary_length(normalized).to_numpy())
        is_space = np.frombuffer(content, np.uint8) == ord(" ")
        is_boundary = np.r_[is_space, True] & ~np.r_[False, is_space]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return Terms.of(words, np.searchsorted(boundaries, offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, tokenizing only cache misses.

        Recently used words are cached in Arrow arrays, which take a tenth of the memory of Python objects.
        """
        is_hit = pc.is_in(self._remembered["word"], words)
        hits = self._remembered.filter(is_hit)
        new_words = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_ids = pa.array(
            map(self._word_ids, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        lookup = pa.concat_batches(
            [hits, pa.record_batch([new_words, new_ids], WORD_IDS_SCHEMA)]
        )
        num_retained = (
            len(is_hit)
            * REMEMBERED_WORD_BYTES
            // max(self._remembered.nbytes, REMEMBERED_WORD_BYTES)
        )
        self._remembered = self._remembered[:num_retained].filter(
            pc.invert(is_hit[:num_retained])
        )
        self._remembered = pa.concat_batches([lookup, self._remembered])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def _word_ids(self, word: str) -> bytes:
        """Match user-defined pieces first (leftmost-longest), then encode each segment between them separately."""
        if not self._user_defined:
            return self._merged_ids(word)
        parts = enumerate(self._user_defined.split(word))
        piece_ids = self._piece_ids
        return b"".join(
            [
                piece_ids[part] if idx % 2 else self._merged_ids(part)
                for idx, part in parts
                if part
            ]
        )

    def _merged_ids(self, segment: str) -> bytes:
        piece_ids = self._piece_ids
        pieces = self._backtracker.pieces(segment)
        if not self._byte_ids:
            runs = groupby(map(piece_ids.get, pieces), bool)
            return b"".join(
                [b"".join(ids) if in_vocab else self._unknown for in_vocab, ids in runs]
            )
        return b"".join(
            [
                piece_ids.get(p) or b"".join(map(self._byte_ids.get, p.encode()))
                for p in pieces
            ]
        )


@lru_cache(maxsize=1)
def load_model(content: bytes) -> SentencePieceModel:
    """Load the model, caching it per worker so that the model and its word cache are reused across tasks."""
    return SentencePieceModel(content)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    content = Path(path).read_bytes()
    _validate_bpe_model(ModelProto.FromString(content))
    return spark.sparkContext.broadcast(content)


def _validate_bpe_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is not of the merge type": trainer.model_type != trainer.BPE,
        "rewrites characters": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "does not spell the space with a piece": not normalizer.escape_whitespaces
        or any(" " in p.piece for p in model.pieces)
        or not any(
            p.piece == SPACE_MARK and p.type == PieceType.NORMAL for p in model.pieces
        ),
        "has unused pieces": any(p.type == PieceType.UNUSED for p in model.pieces),
        "has pieces that reach over the end of a word": trainer.treat_whitespace_as_suffix
        or any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in model.pieces),
    }
    if violations := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"Cannot reproduce a model that {' and '.join(violations)}")


def _pack_id(piece_id: int) -> bytes:
    """Pack an id as little-endian uint32. A negative id means the model lacks the piece and packs to empty bytes."""
    return struct.pack("<I", piece_id) if piece_id >= 0 else b""


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
