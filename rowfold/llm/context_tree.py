"""Document scoring with context-tree weighting (Willems, Shtarkov and Tjalkens).

Each byte is encoded as eight binary decisions. Each decision has a context tree over the preceding bytes, with a
Krichevsky-Trofimov (KT) estimate at every node. A node's weighted probability is the mean of its KT estimate and the
product of its children's weighted probabilities, so predictions mix all depths by how well each fits the training text.

The corpus is aggregated into byte n-gram counts (a context plus the next byte). Subtrees, keyed by decision and last two
context bytes, are weighted in parallel. Only the top two levels (at most 65,535 nodes) are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from rowfold.llm.corpus import doc_id
from rowfold.llm.tasks import Columns, map_groups
from rowfold.llm.term_tables import count_in_corpus, sum_by_document
from rowfold.llm.terms import Terms, concat_to_bytes, lengths_to_offsets, split_words
from rowfold.plans.workspace import materialize

END_OF_TEXT = "\n"
SPLIT_DEPTH, MAX_DEPTH = 2, 4
UNIGRAM_SMOOTHING = 0.1
NODE_SUMS = ("zeros", "ones", "log_split")


def score_documents(
    docs: DataFrame, learn_from: Column | None = None, depth: int = MAX_DEPTH
) -> DataFrame:
    """Score every document with a model trained on the rows where ``learn_from`` is true (all rows by default).

    Text is normalized to ASCII-lowercased words, each followed by a space, plus an end-of-text marker. Null or empty
    text becomes just the marker. Long texts are not truncated, and duplicate rows are counted each time. Other
    columns are ignored. With no training data, every byte costs 8 bits. Empty input produces empty output.

    Returns:
        doc_id, score (log10 probability of the text), bits_per_byte, n_tokens (words plus the end marker), n_known
        (tokens seen in training), train_tokens and base_score (log10 probability under a smoothed unigram model).
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {SPLIT_DEPTH} to {MAX_DEPTH} bytes, which bounds every subtree"
        )
    is_train = lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    flagged_docs = docs.select("text", is_train.alias("learned"))
    counts = materialize(
        count_in_corpus(
            flagged_docs,
            partial(_count_ngrams, depth=depth),
            "token STRING, gram BIGINT",
        ),
        "counts",
    )
    tokens, ngrams = (
        counts.filter(col(term_col).isNotNull()).select(term_col, "count")
        for term_col in ("token", "gram")
    )
    train_tokens, vocab_size = tokens.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    oov_log_prob = math.log10(
        UNIGRAM_SMOOTHING / (train_tokens + UNIGRAM_SMOOTHING * (vocab_size + 1))
    )
    log_ratio_to_oov = log10(1 + col("count") / UNIGRAM_SMOOTHING)
    term_tables = {
        "token": tokens.withColumns(
            {"n_known": lit(1).cast("long"), "above_unseen": log_ratio_to_oov}
        ),
        "gram": materialize(score_ngrams(ngrams, depth), "context-tree"),
    }
    return sum_by_document(
        docs.select(doc_id(), "text"), partial(_split, depth=depth), term_tables
    ).select(
        "doc_id",
        col("token_count").alias("n_tokens"),
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("above_unseen") + col("token_count") * oov_log_prob).alias("base_score"),
        "score",
        (-col("score") / math.log10(2) / col("gram_count")).alias("bits_per_byte"),
    )


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``score``, the log10 probability of the last byte, to each ``gram`` and its training ``count`` (may be 0).

    Each n-gram packs ``depth`` + 1 bytes into a little-endian integer, so the latest bytes are the most significant.
    """
    context = f"gram % {1 << 8 * depth}"
    symbol = f"shiftright(gram, {8 * depth})"
    bit_prefix = f"shiftright({symbol} + 256, later_bits + 1)"
    subtrees = ngrams.selectExpr(
        "*", "explode(sequence(0, 7)) AS later_bits"
    ).selectExpr(
        "gram",
        "count",
        f"getbit({symbol}, later_bits) AS bit",
        f"256 * ({context}) + {bit_prefix} AS leaf",
        f"256 * shiftright({context}, {8 * (depth - SPLIT_DEPTH)}) + {bit_prefix} AS subtree",
    )

    def compute_partial_sums(decisions: pa.Table) -> Columns:
        parents, _ = _aggregate_subtrees(decisions, depth)[0].parents()
        return {name: getattr(parents, name) for name in ("keys", *NODE_SUMS)}

    partial_sums = map_groups(
        subtrees,
        ["subtree"],
        compute_partial_sums,
        "keys BIGINT, zeros DOUBLE, ones DOUBLE, log_split DOUBLE",
    )
    sums = partial_sums.groupBy("keys").sum(*NODE_SUMS).toArrow().sort_by("keys")
    first_level = _TreeLevel(*(column.to_numpy() for column in sums.columns))
    top_levels = ngrams.sparkSession.sparkContext.broadcast(
        [first_level, first_level.parents()[0]]
    )

    def predict(decisions: pa.Table) -> Columns:
        nodes, indices, probs = _aggregate_subtrees(decisions, depth)
        keys = nodes.keys[indices]
        for level in top_levels.value:
            keys = _parent_keys(keys)
            probs = level.mix(
                np.searchsorted(level.keys, keys), decisions["bit"].to_numpy(), probs
            )
        return {"gram": decisions["gram"], "count": decisions["count"], "chance": probs}

    predictions = map_groups(
        subtrees, ["subtree"], predict, "gram BIGINT, count BIGINT, chance DOUBLE"
    )
    return predictions.groupBy("gram", "count").agg(
        F.sum(log10("chance")).alias("score")
    )


class _TreeLevel:
    """One level of the context trees. Each key packs the context and a prefix byte: a leading 1, then the bits so far.

    ``log_split`` is the log of the product of the children's weighted probabilities, or None for leaves.
    """

    def __init__(
        self,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_split: np.ndarray | None = None,
    ):
        self.keys = keys
        self.zeros = zeros
        self.ones = ones
        self.log_split = log_split
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        log_total = np.logaddexp(log_kt, log_kt if log_split is None else log_split)
        self._log_weighted = log_total - math.log(2)
        self._own_share = np.exp(log_kt - log_total)

    def parents(self) -> tuple[_TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        keys, indices = np.unique(_parent_keys(self.keys), return_inverse=True)
        sums = (
            np.bincount(indices, values)
            for values in (self.zeros, self.ones, self._log_weighted)
        )
        return _TreeLevel(keys, *sums), indices

    def estimate(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        return (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        weight = self._own_share[indices]
        return weight * self.estimate(indices, bits) + (1 - weight) * child_probs


def _aggregate_subtrees(
    decisions: pa.Table, depth: int
) -> tuple[_TreeLevel, np.ndarray, np.ndarray]:
    """Return the nodes at SPLIT_DEPTH, plus each decision's node index and bit probability at that level."""
    bits = decisions["bit"].to_numpy()
    counts = decisions["count"].to_numpy()
    keys, indices = np.unique(decisions["leaf"].to_numpy(), return_inverse=True)
    nodes = _TreeLevel(
        keys,
        np.bincount(indices, counts * (1 - bits)),
        np.bincount(indices, counts * bits),
    )
    probs = nodes.estimate(indices, bits)
    for _ in range(depth - SPLIT_DEPTH):
        nodes, parent_indices = nodes.parents()
        indices = parent_indices[indices]
        probs = nodes.mix(indices, bits, probs)
    return nodes, indices, probs


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    """Return the parent keys by dropping the oldest context byte and keeping the bit prefix."""
    return keys >> 16 << 8 | keys & 255


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, indices = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float, len(unique_values))[
        indices
    ]


def _count_ngrams(chunk: pa.RecordBatch, depth: int) -> Iterator[Columns]:
    """Yield token and n-gram training counts. N-grams found only in held-out rows get count 0 so they can be scored."""
    terms = _split(chunk["text"], depth)
    is_train = chunk["learned"].to_numpy(zero_copy_only=False)
    counts = terms["token"].counts(is_train)
    yield {
        "token": terms["token"].vocabulary.filter(counts > 0),
        "count": counts[counts > 0],
    }
    yield {"gram": terms["gram"].vocabulary, "count": terms["gram"].counts(is_train)}


def _split(texts: pa.Array, depth: int) -> dict[str, Terms]:
    words = split_words(pc.ascii_lower(texts).cast(pa.string()))
    end_marker = pa.array([END_OF_TEXT])
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    tokens = Terms(
        pa.concat_arrays([words.vocabulary, end_marker]),
        codes,
        lengths_to_offsets(words.lengths + 1),
    )
    token_strings = pa.concat_arrays(
        [pc.binary_join_element_wise(words.vocabulary, "", " "), end_marker]
    )
    offsets = lengths_to_offsets(
        tokens.sums(pc.binary_length(token_strings).to_numpy())
    )
    stream = bytes(depth) + concat_to_bytes(token_strings.take(codes)) + bytes(8)
    ngrams = (
        np.ndarray(offsets[-1], "<i8", stream, strides=(1,))
        & (1 << 8 * (depth + 1)) - 1
    )
    for position in range(depth):
        # Left-pad each document's context with end-of-text markers so the previous document does not leak in.
        indices = offsets[:-1][np.diff(offsets) > position] + position
        pad_len = depth - position
        ngrams[indices] = ngrams[
            indices
        ] >> 8 * pad_len << 8 * pad_len | int.from_bytes(
            END_OF_TEXT.encode() * pad_len, "little"
        )
    return {"token": tokens, "gram": Terms.of(pa.array(ngrams), offsets)}
