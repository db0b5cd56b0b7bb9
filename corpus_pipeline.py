"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in the shared directory and
read back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages except
the last preserve their input columns, regardless of name, and every stage returns empty output for empty input.

``run`` returns the packing manifest, which is enough to rebuild the sequences from the documents, and
``store_sequences`` writes their token ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowfold.llm.corpus import read_documents
from rowfold.llm.exact_dedup import drop_exact_duplicates
from rowfold.llm.language_id import drop_unidentified
from rowfold.llm.mixing import PROVENANCE_COLUMNS, mix_sources, get_mixed_documents
from rowfold.llm.near_dedup import drop_near_duplicates
from rowfold.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from rowfold.llm.queries import DEFAULT_MIX_CONFIG, build_packing_manifest
from rowfold.llm.tokenizer import tokenizer_path
from rowfold.plans.workspace import materialize, release
from rowfold.sources.files import HadoopDirectory
from rowfold.sources.tables import store

LANGUAGE_EXAMPLES = "language_examples.parquet"


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts. A null ``lang`` may be kept.

    The classifier is trained on the ``text`` and ``lang`` columns of LANGUAGE_EXAMPLES if that table exists in the data
    directory, otherwise on ``docs``. Without usable labels, the stage warns and drops only texts with no letters. Long
    texts are classified without truncation, and duplicate rows are either all kept or all dropped.
    """
    has_examples = sf_dir and HadoopDirectory(spark, sf_dir).has(LANGUAGE_EXAMPLES)
    examples = (
        spark.read.parquet(f"{sf_dir}/{LANGUAGE_EXAMPLES}") if has_examples else None
    )
    return drop_unidentified(docs, examples=examples)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the longest and breaking ties by smallest id.

    Null is treated as empty, and long texts are compared in full. The other columns break any remaining ties.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster linked by 80% five-word shingle similarity.

    Texts with no words are kept, and long texts use all their shingles. The other columns break ties between rows
    with the same id and text.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per contiguous span sampled from a document in each epoch. Null and blank texts are dropped.

    A long text may yield several spans per epoch. The provenance columns epoch, first_word and n_words overwrite any
    existing columns with those names. A null source is treated as its own source, and duplicate rows count separately.
    """
    return get_mixed_documents(docs, mix_sources(docs, DEFAULT_MIX_CONFIG))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into 2048-token sequences. A null text yields only the end token.

    Long texts are split into pieces. Each piece keeps its row's provenance columns, so it is identified by doc_id,
    epoch, first_word and piece.
    """
    return build_packing_manifest(
        docs,
        tokenizer_path(),
        carry=[name for name in PROVENANCE_COLUMNS if name in docs.columns],
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    return _apply_stages(spark, sf_dir, STAGES)


def store_sequences(spark: SparkSession, sf_dir: str, location: str) -> DataFrame:
    """Like ``run``, but write the sequences with their token ids to ``location`` and return the stored table."""
    mixed_docs = _apply_stages(spark, sf_dir, STAGES[:-1])
    return store(
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(mixed_docs, tokenizer_path()))
        ),
        location,
    )


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
