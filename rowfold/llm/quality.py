"""Quality filtering based on repetition counts and divergence from per-language reference profiles.

Each language profile has two histograms computed over the whole corpus: one of character classes, and one of the
most frequent words with a final bin for all other words. A text is compared with the nearest profile using the
Jensen-Shannon distance. Short texts diverge from any profile by chance alone, so each threshold is widened by the
expected sampling noise, and a histogram with too few observations does not count against the text.

Any text that resembles a profile passes, so profiles must not be built from junk. Only prose is counted, and a label
is treated as a language only if it has many distinct texts with some high-frequency words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc,
    lower,
    row_number,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from rowfold.llm.corpus import doc_id, drop_documents, text_hash
from rowfold.llm.tasks import Columns, compute_text_metrics
from rowfold.llm.term_tables import count_in_corpus
from rowfold.llm.terms import (
    Terms,
    normalize_words,
    to_code_points,
    hash_windows,
    reduce_segments,
    split_words,
    unicode_categories,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:。、"
LOWER, UPPER, DIGIT, SENTENCE_MARK, SYMBOL, OTHER, WORD_GAP = CLASSES = range(7)
REPEAT_WINDOW = 8
MAX_LANGUAGES = 10_000
# The empty string, plus the ISO 639 codes for undetermined, multiple languages and no linguistic content.
NO_LANGUAGE = ("", "und", "mul", "zxx")
# A language with a lower fraction of word separators among its characters is treated as written without spaces.
UNSPACED_GAP_SHARE = 0.05
MEASURE_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "reference_lang STRING, char_distance DOUBLE, word_distance DOUBLE, diverges BOOLEAN"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words, max_repeat_percent: the base rules; repeated words are those covered by a duplicate 8-gram.
        max_char_distance, max_word_distance: distance thresholds from 0 to 1, before allowing for sampling noise.
            They apply jointly: a text diverges if its squared distance-to-threshold ratios sum to more than 1.
        noise_allowance: tolerated multiple of the divergence expected from sampling noise.
        min_entries_per_bin: minimum mean count per bin for a histogram to be checked.
        common_words: number of most frequent words per language that get their own bin.
        min_reference_words, min_reference_texts: minimum words and distinct texts required to build a profile.
        min_common_share: minimum fraction of a language's word count that its common words must cover to build a
            profile. Does not apply to languages written without spaces.
        max_reference_symbols, min_reference_letters: a text with more symbols per word, or a lower fraction of
            non-uppercase letters, is not representative of its language and is excluded from the histograms.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.35
    max_word_distance: float = 0.3
    noise_allowance: float = 1.5
    min_entries_per_bin: float = 1.0
    common_words: int = 30
    min_reference_words: int = 1000
    min_reference_texts: int = 10
    min_common_share: float = 0.1
    max_reference_symbols: float = 0.1
    min_reference_letters: float = 0.5


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and over its common ``words``, with other words in a final bin."""

    lang: str | None
    class_shares: np.ndarray
    words: pa.Array
    word_shares: np.ndarray


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageProfile] | None = None,
) -> DataFrame:
    """Evaluate the quality rules and return each row's doc_id, text_hash, MEASURE_SCHEMA columns, base_failed and kept.

    If ``references`` is omitted, ``build_language_profiles`` computes them from ``docs``; ``lang`` may be null. With no
    profiles, distances are null and only the base rules apply. Null and empty texts have no words and fail; long texts
    are not truncated. Identical texts get identical results, and ties between languages are broken by name. Other
    columns are ignored, and empty input produces an empty result.
    """
    references = (
        build_language_profiles(docs, rules) if references is None else references
    )
    profiles_broadcast = docs.sparkSession.sparkContext.broadcast(references)
    texts_df = docs.select(doc_id(), text_hash(), "text")
    metrics_df = compute_text_metrics(
        texts_df,
        lambda texts: _compute_quality_metrics(texts, profiles_broadcast.value, rules),
        MEASURE_SCHEMA,
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~col("diverges")}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return drop_documents(docs, assess_quality(docs, rules).filter("NOT kept"))


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Build a profile for each ``lang`` from the whole table. Only the most frequent words are collected to the driver.

    Texts whose ``lang`` is null or in NO_LANGUAGE form an unnamed profile, used only if no language has a profile.
    """
    label = col("lang").cast("string")
    texts_df = docs.select(
        when(~lower(trim(label)).isin(*NO_LANGUAGE), label).alias("lang"), "text"
    )
    counts_df = count_in_corpus(
        texts_df,
        partial(_count_histogram_bins, rules=rules),
        "lang STRING, word STRING, class INT",
    )
    # Character classes rank ahead of words. Each task shuffles only its own top rows per language.
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(
            asc_nulls_last("class"), desc("count"), "word"
        )
    )
    bins_df = counts_df.withColumn("place", rank).filter(
        col("place") <= len(CLASSES) + rules.common_words
    )
    sorted_bins = sort_array(collect_list(struct("place", "word", "count")))
    bins_by_lang = dict(
        bins_df.groupBy("lang").agg(sorted_bins).take(MAX_LANGUAGES + 1)
    )
    if len(bins_by_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it does not hold languages"
        )
    distinct_text_counts = dict(
        texts_df.groupBy("lang").agg(count_distinct(xxhash64("text"))).collect()
    )
    eligible_langs = [
        lang
        for lang in bins_by_lang
        if distinct_text_counts[lang] >= rules.min_reference_texts
    ]
    candidates = (
        _build_profile(lang, bins_by_lang[lang], rules) for lang in eligible_langs
    )
    profiles = {profile.lang: profile for profile in candidates if profile}
    return [profiles[lang] for lang in sorted(profiles.keys() - {None}) or profiles]


def _build_profile(
    lang: str | None, bins: Sequence[Row], rules: QualityRules
) -> LanguageProfile | None:
    word_bins = bins[len(CLASSES) :]
    class_counts = np.array([row["count"] for row in bins[: len(CLASSES)]])
    common_counts = [row["count"] for row in word_bins]
    word_count = class_counts[WORD_GAP]
    if word_count < max(rules.min_reference_words, 1):
        return None
    if (
        sum(common_counts) < rules.min_common_share * word_count
        and word_count >= UNSPACED_GAP_SHARE * class_counts.sum()
    ):
        return None
    word_shares = np.r_[common_counts, word_count - sum(common_counts)] / word_count
    return LanguageProfile(
        lang,
        class_counts / class_counts.sum(),
        pa.array([row["word"] for row in word_bins]),
        word_shares,
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of ``counts`` and ``reference_probs``."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((probs + reference_probs) / 2)
            - (entropy(probs) + entropy(reference_probs)) / 2,
            0,
            1,
        )
    )


def _count_histogram_bins(
    chunk: pa.RecordBatch, rules: QualityRules
) -> Iterator[Columns]:
    words = split_words(chunk["text"])
    languages = chunk["lang"].dictionary_encode(null_encoding="encode")
    normalized_words = normalize_words(words.vocabulary)
    class_counts = _count_char_classes(words.vocabulary)
    letter_margin = words.sums(
        class_counts[:, LOWER]
        - rules.min_reference_letters * class_counts[:, :WORD_GAP].sum(axis=1)
    )
    is_prose = (
        words.sums(class_counts[:, SYMBOL])
        <= rules.max_reference_symbols * words.lengths
    ) & (letter_margin >= 0)
    for lang_index, lang in enumerate(languages.dictionary):
        counts = words.counts(is_prose & (languages.indices.to_numpy() == lang_index))
        word_ids = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(lang, len(word_ids)),
            "word": normalized_words.take(word_ids),
            "count": counts[word_ids],
        }
        yield {
            "lang": pa.repeat(lang, len(CLASSES)),
            "class": CLASSES,
            "count": counts[word_ids] @ class_counts[word_ids],
        }


def _compute_quality_metrics(
    texts: pa.Array, references: Sequence[LanguageProfile], rules: QualityRules
) -> Columns:
    words = split_words(texts)
    class_counts = words.sums(_count_char_classes(words.vocabulary))
    lines = Terms.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.only(
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    return {
        "n_words": words.lengths,
        "word_chars": class_counts[:, :WORD_GAP].sum(axis=1),
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": lines.lengths - lines.distinct()[0].lengths,
        "n_repeat_words": _count_repeated_words(words),
        **_find_nearest_profile(words, class_counts, references, rules),
    }


def _find_nearest_profile(
    words: Terms,
    class_counts: np.ndarray,
    references: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Columns:
    num_texts = len(class_counts)
    normalized_words = normalize_words(words.vocabulary)
    best_langs = np.full(num_texts, None, object)
    best_distances = np.full((num_texts, 2), np.inf)
    diverges = np.zeros(num_texts, bool)
    for profile in references:
        word_counts = _word_histograms(
            words, pc.index_in(normalized_words, profile.words), len(profile.words)
        )
        histogram_pairs = (class_counts, profile.class_shares), (
            word_counts,
            profile.word_shares,
        )
        distances = np.column_stack(
            [jensen_shannon_distance(*pair) for pair in histogram_pairs]
        )
        thresholds = np.c_[
            _distance_threshold(class_counts, rules.max_char_distance, rules),
            _distance_threshold(word_counts, rules.max_word_distance, rules),
        ]
        is_closer = (distances.sum(axis=1) < best_distances.sum(axis=1)) & (
            words.lengths > 0
        )
        best_langs[is_closer], best_distances[is_closer] = (
            profile.lang,
            distances[is_closer],
        )
        diverges[is_closer] = np.hypot(*(distances / thresholds).T)[is_closer] > 1
    char_distance, word_distance = (
        pa.array(column, mask=np.isinf(column)) for column in best_distances.T
    )
    return dict(
        reference_lang=best_langs,
        char_distance=char_distance,
        word_distance=word_distance,
        diverges=diverges,
    )


def _distance_threshold(
    histograms: np.ndarray, max_distance: float, rules: QualityRules
) -> np.ndarray:
    """Return each histogram's noise-adjusted distance threshold, or infinity if it has too few observations.

    A sample of n observations in k bins diverges from its source distribution by about (k - 1) / (8 n ln 2) bits.
    """
    sample_sizes = histograms.sum(axis=1)
    num_bins = histograms.shape[1]
    noise = (num_bins - 1) / (8 * math.log(2) * np.maximum(sample_sizes, 1))
    thresholds = np.sqrt(max_distance**2 + rules.noise_allowance * noise)
    return np.where(
        sample_sizes >= rules.min_entries_per_bin * num_bins, thresholds, np.inf
    )


def _word_histograms(words: Terms, word_to_bin: pa.Array, num_bins: int) -> np.ndarray:
    word_to_bin = word_to_bin.fill_null(-1).to_numpy()
    common_words = words.only(word_to_bin >= 0)
    num_texts = len(words.lengths)
    flat_indices = (
        np.repeat(np.arange(num_texts) * num_bins, common_words.lengths)
        + word_to_bin[common_words.codes]
    )
    return np.c_[
        np.bincount(flat_indices, minlength=num_texts * num_bins).reshape(
            num_texts, num_bins
        ),
        words.lengths - common_words.lengths,
    ]


def _count_char_classes(words: pa.Array) -> np.ndarray:
    """Return one row of character class counts per word, including one word separator."""
    code_points, offsets = to_code_points(words)
    flat_indices = np.repeat(
        np.arange(len(words)) * len(CLASSES), np.diff(offsets)
    ) + _char_class_table().take(code_points)
    counts = np.bincount(flat_indices, minlength=len(words) * len(CLASSES)).reshape(
        -1, len(CLASSES)
    )
    counts[:, WORD_GAP] = 1
    return counts


@cache
def _char_class_table() -> np.ndarray:
    categories = unicode_categories()
    major_categories = categories.astype("S1")
    conditions = [
        categories == b"Lu",
        np.isin(major_categories, [b"L", b"M"]),
        major_categories == b"N",
    ]
    table = np.select(conditions, [UPPER, LOWER, DIGIT], OTHER).astype(np.uint8)
    table[list(map(ord, SENTENCE_MARKS))] = SENTENCE_MARK
    table[list(map(ord, SYMBOLS))] = SYMBOL
    return table


def _count_repeated_words(words: Terms) -> np.ndarray:
    """Count the words covered by duplicate n-grams in each text. Candidates are found by hash, then compared exactly."""
    text_indices = np.repeat(
        np.arange(len(words.lengths), dtype=np.int32), words.lengths
    )
    hashes = hash_windows(
        text_indices.astype(np.uint64) << np.uint64(32) | words.codes.astype(np.uint64),
        REPEAT_WINDOW,
    )
    sorted_hashes = np.sort(hashes)
    candidate_starts = pc.indices_nonzero(
        pc.is_in(
            hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        )
    ).to_numpy()
    spans = candidate_starts.astype(np.int64)[:, None] + np.arange(REPEAT_WINDOW)
    spans = spans[text_indices[spans[:, 0]] == text_indices[spans[:, -1]]]
    ngrams = np.c_[text_indices[spans[:, 0]], words.codes[spans]]
    ngram_bytes = ngrams.view(f"V{ngrams.itemsize * ngrams.shape[1]}").ravel()
    _, inverse_indices, counts = np.unique(
        ngram_bytes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), np.int64)
    is_repeated[spans[counts[inverse_indices] > 1]] = 1
    return reduce_segments(np.add, is_repeated, words.offsets)
