"""A Kim-style CNN text classifier in NumPy, with hashed word embeddings, multiple filter widths and max pooling.

A word's vector is the sum of the embeddings for the hashes of the word and its stems. Only hashes seen in training
have an embedding: with max pooling, one benign word colliding with a toxic word's bucket would flag the whole text.
Each filter keeps its top k activations (k-max pooling), which distinguishes an isolated word from a repeated one.

Some channels are static and hold the log-count ratios of the word and its stems (Wang and Manning), so the filters
can be trained on a few dozen examples. Training texts use leave-one-out ratios, matching how unseen texts are scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rowfold.llm.terms import (
    normalize_words,
    hash_strings,
    lengths_to_offsets,
    expand_ranges,
    split_words,
)

FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
WINDOW_SIZE = int(FILTER_WIDTHS.max())
POOL_TOP_K = 3
STEM_LENGTHS = (4, 6)
CHANNELS = 8
STATIC_CHANNELS = 1 + len(STEM_LENGTHS)
PRIOR_TEXTS = 2.0
STEPS, BATCH_TEXTS = 400, 32
LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.3
WEIGHT_DECAY = 1e-3
MOMENTUM, VARIANCE_MOMENTUM = 0.9, 0.99
# BLAS multithreads larger matrix products, and on a busy machine thread synchronization dominates the runtime.
WINDOWS_PER_PRODUCT = 384


@dataclass(frozen=True)
class TextCnn:
    """A binary CNN text classifier.

    Row 0 of ``embeddings`` is all zeros, for unknown words and padding; row ``i + 1`` corresponds to ``hashes[i]``.
    """

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        vectors = _embed(
            self.embeddings, _rows_of(_word_hashes(words.vocabulary), self.hashes)
        )
        _, windows, bounds = build_windows(
            vectors.take(words.codes, axis=0), words.lengths
        )
        return self.classify(self.pool(windows, bounds)[0])

    def respond(self, windows: np.ndarray) -> np.ndarray:
        """Apply every filter to every window and return the feature maps."""
        feature_maps = np.empty((len(self.filters), len(windows)), windows.dtype)
        for start in range(0, len(windows), WINDOWS_PER_PRODUCT):
            block = slice(start, start + WINDOWS_PER_PRODUCT)
            np.matmul(self.filters, windows[block].T, out=feature_maps[:, block])
        return feature_maps

    def pool(
        self, windows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-max pooled ReLU activations and their window indices, both shaped (text, rank, filter)."""
        filter_idx = np.arange(len(self.filters))
        pooled, top_idx = (
            np.empty((len(bounds), POOL_TOP_K, len(self.filters)), dtype)
            for dtype in (float, int)
        )
        for text_idx, (start, end) in enumerate(bounds):
            feature_maps = self.respond(windows[start:end])
            for rank in range(POOL_TOP_K):
                max_idx = feature_maps.argmax(axis=1)
                pooled[text_idx, rank], top_idx[text_idx, rank] = (
                    feature_maps[filter_idx, max_idx],
                    start + max_idx,
                )
                feature_maps[filter_idx, max_idx] = -np.inf
        return np.maximum(pooled + self.filter_bias, 0), top_idx

    def classify(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.output).sum(axis=(1, 2)) + self.bias)


def fit_text_cnn(
    texts: Sequence[str], labels: Sequence[int], positive_rate: float, seed: int = 0
) -> TextCnn:
    """Train on class-balanced batches, then correct the bias for the true ``positive_rate``. Needs labels 0 and 1."""
    rng, labels = np.random.default_rng(seed), np.array(labels)
    words = split_words(pa.array(texts, pa.string()))
    word_hashes = _word_hashes(words.vocabulary)
    doc_hashes = [
        np.unique_counts(word_hashes[words.codes[start:end]]).values
        for start, end in pairwise(words.offsets)
    ]
    hashes, counts = _count_document_frequencies(doc_hashes, labels)
    word_rows = _rows_of(word_hashes, hashes)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    totals = np.bincount(labels, [len(doc) for doc in doc_hashes]) + 1
    leave_one_out_ratios = np.array(
        [_log_ratios(np.maximum(counts - one_hot, 0), totals) for one_hot in np.eye(2)]
    )

    width_mask = np.repeat(
        np.arange(WINDOW_SIZE) < FILTER_WIDTHS[:, None], CHANNELS, axis=1
    )
    filters = (rng.normal(0, 0.3, width_mask.shape) * width_mask).astype(np.float32)
    embeddings = np.zeros((len(hashes) + 1, CHANNELS), np.float32)
    output_weights = np.zeros((POOL_TOP_K, len(filters)))
    model = TextCnn(
        hashes, embeddings, filters, np.zeros(len(filters)), output_weights, np.zeros(1)
    )
    optimizer = _Adam([model.filters, model.filter_bias, model.output, model.bias])
    for step in range(STEPS):
        batch = np.concatenate(
            [rng.choice(indices, BATCH_TEXTS // 2) for indices in class_indices]
        )
        lengths = words.lengths[batch]
        rows = word_rows[words.codes[expand_ranges(words.offsets[batch], lengths)]]
        vectors = _embed(embeddings, rows)
        vectors[:, :STATIC_CHANNELS] = leave_one_out_ratios[
            np.repeat(labels[batch], lengths)[:, None], rows
        ]
        grad_vectors, (grad_filters, *other_grads) = compute_gradients(
            model, vectors, lengths, labels[batch]
        )
        lr_scale = 1 - step / STEPS
        optimizer.step(
            [grad_filters * width_mask, *other_grads], LEARNING_RATE * lr_scale
        )
        nonzero_idx = np.flatnonzero(grad_vectors[:, 0])
        _scatter_add(
            embeddings,
            rows[nonzero_idx],
            -EMBEDDING_RATE * lr_scale * grad_vectors[nonzero_idx, None],
        )
        embeddings[0] = 0

    embeddings[:, :STATIC_CHANNELS] = 0
    ratios = _log_ratios(counts, totals)
    for channel, channel_rows in enumerate(word_rows.T):
        embeddings[channel_rows, channel] = ratios[channel_rows]
    model.bias[0] += np.log(positive_rate / (1 - positive_rate))
    return model


def compute_gradients(
    model: TextCnn, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return gradients of the mean log loss, with weight decay, for the word vectors and the four dense parameters."""
    word_positions, windows, bounds = build_windows(vectors, lengths)
    features, top_idx = model.pool(windows, bounds)
    grad_logits = (model.classify(features) - labels) / len(labels)
    grad_features = np.multiply.outer(grad_logits, model.output) * (features > 0)
    grad_padded = np.zeros((len(windows) + WINDOW_SIZE, CHANNELS))
    grad_windows = grad_features[..., None, None] * model.filters.reshape(
        -1, WINDOW_SIZE, CHANNELS
    )
    _scatter_add(grad_padded, top_idx[..., None] + np.arange(WINDOW_SIZE), grad_windows)
    return grad_padded[word_positions], [
        np.einsum("trf,trfc->fc", grad_features, windows[top_idx])
        + WEIGHT_DECAY * model.filters,
        grad_features.sum(axis=(0, 1)),
        np.tensordot(grad_logits, features, 1) + WEIGHT_DECAY * model.output,
        grad_logits.sum(keepdims=True),
    ]


class _Adam:
    def __init__(self, params: Sequence[np.ndarray]):
        self._states = [
            (param, np.zeros(param.shape), np.zeros(param.shape)) for param in params
        ]
        self._steps = 0

    def step(self, grads: Sequence[np.ndarray], lr: float) -> None:
        self._steps += 1
        lr *= np.sqrt(1 - VARIANCE_MOMENTUM**self._steps) / (1 - MOMENTUM**self._steps)
        for (param, mean, variance), grad in zip(self._states, grads):
            mean += (1 - MOMENTUM) * (grad - mean)
            variance += (1 - VARIANCE_MOMENTUM) * (grad**2 - variance)
            param -= lr * mean / (np.sqrt(variance) + 1e-8)


def build_windows(
    vectors: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad each text and return the padded word positions, one row per window, and each text's window range."""
    starts = lengths_to_offsets(lengths + WINDOW_SIZE)
    word_positions = expand_ranges(starts[:-1], lengths)
    padded = np.zeros((starts[-1] + WINDOW_SIZE, CHANNELS), vectors.dtype)
    padded[word_positions] = vectors
    windows = np.ascontiguousarray(
        sliding_window_view(padded.ravel(), WINDOW_SIZE * CHANNELS)[::CHANNELS]
    )
    return (
        word_positions,
        windows,
        np.c_[starts[:-1], starts[:-1] + np.maximum(lengths, 1)],
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Return one row per word with its hash and its stem hashes, salted to differ even when the strings are equal."""
    words = pc.utf8_trim(normalize_words(words), punctuation)
    hashes = [hash_strings(words)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        hashes.append(
            hash_strings(stems.dictionary)[stems.indices.to_numpy()] + np.uint64(length)
        )
    return np.column_stack(hashes)


def _embed(embeddings: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(embeddings.take(column, axis=0) for column in rows.T)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` in place to ``rows``, which may repeat. ``np.add.at`` is only fast on flat arrays of one dtype."""
    flat_idx = rows[..., None] * CHANNELS + np.arange(CHANNELS)
    np.add.at(
        table.reshape(-1),
        flat_idx.ravel(),
        np.broadcast_to(values.astype(table.dtype), flat_idx.shape).ravel(),
    )


def _rows_of(hashes: np.ndarray, hash_index: pd.Index) -> np.ndarray:
    return hash_index.get_indexer(hashes.ravel()).reshape(hashes.shape) + 1


def _count_document_frequencies(
    doc_hashes: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the distinct hashes and their document frequencies per label."""
    encoded = pa.array(np.concatenate(doc_hashes)).dictionary_encode()
    flat_idx = 2 * encoded.indices.to_numpy() + np.repeat(
        labels, [len(doc) for doc in doc_hashes]
    )
    counts = np.bincount(flat_idx, minlength=2 * len(encoded.dictionary)).reshape(-1, 2)
    return pd.Index(encoded.dictionary.to_numpy()), counts


def _log_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each embedding row's log-count ratio of label 1 to label 0, smoothed towards 0 for rare hashes."""
    log_rates = np.log(counts / totals + PRIOR_TEXTS / totals.sum())
    return np.r_[0, log_rates[:, 1] - log_rates[:, 0]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
