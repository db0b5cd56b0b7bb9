"""Dictionary-encoded terms for a chunk of texts, so that each distinct term is processed only once."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Leading and trailing punctuation to strip from words.
EDGE_PUNCTUATION = ".,;:!?\"'()[]{}«»“”„‘’¡¿…"
# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded texts. Text ``i`` consists of the terms ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, offsets: np.ndarray) -> Terms:
        encoded = values.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Terms:
        return cls.of(
            lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given position in ``codes``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def only(self, vocab_mask: np.ndarray) -> Terms:
        """Filter each text to the terms selected by a boolean mask over the vocabulary."""
        positions = np.flatnonzero(vocab_mask[self.codes])
        return Terms(
            self.vocabulary,
            self.codes[positions],
            np.searchsorted(positions, self.offsets),
        )

    def counts(self, text_mask: np.ndarray | None = None) -> np.ndarray:
        """Count occurrences of each vocabulary term, optionally only in the texts selected by ``text_mask``."""
        codes = (
            self.codes
            if text_mask is None
            else self.codes[np.repeat(text_mask, self.lengths)]
        )
        return np.bincount(codes, minlength=len(self.vocabulary))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's terms, given one value or row of values per vocabulary term."""
        return reduce_segments(np.add, values.take(self.codes, axis=0), self.offsets)

    def distinct(self) -> tuple[Terms, np.ndarray]:
        """Deduplicate the terms within each text and return them with their term frequencies."""
        stride = max(len(self.vocabulary), 1)
        starts = np.arange(len(self.offsets)) * stride
        pair_keys, frequencies = np.unique(
            np.repeat(starts[:-1], self.lengths) + self.codes, return_counts=True
        )
        return (
            Terms(
                self.vocabulary, pair_keys % stride, np.searchsorted(pair_keys, starts)
            ),
            frequencies,
        )


def split_words(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = Terms.of_lists(pc.ascii_split_whitespace(texts))
    return tokens.only(pc.binary_length(tokens.vocabulary).to_numpy() > 0)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), EDGE_PUNCTUATION)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, GOLDEN_RATIO_64) * np.uint64(window_size)
    for offset in range(window_size):
        hashes = mix64(hashes + values[offset : offset + num_windows])
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the rows between consecutive offsets. Empty segments produce 0."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty], axis=0)
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def concat_to_bytes(strings: pa.Array) -> bytes:
    list_array = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    return (
        pc.binary_join(list_array, pa.scalar("", strings.type))[0]
        .as_buffer()
        .to_pybytes()
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the offsets of the string boundaries."""
    code_points = np.frombuffer(
        concat_to_bytes(strings).decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )
