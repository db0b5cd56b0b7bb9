"""Corpus table readers and helpers for applying an operator's keep/drop decisions to documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    crc32,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from rowfold.plans.sizing import broadcast_if_small
from rowfold.plans.workspace import materialize

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
# Words are delimited by ASCII whitespace only: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash the text so decisions can be joined back to documents whose IDs are null or duplicated."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def in_fold(fold_index: int, folds: int) -> Column:
    """Return whether the CRC-32 of the ID string modulo ``folds`` equals ``fold_index``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def make_passthrough_aliases(
    passthrough_cols: Sequence[str], output_cols: Sequence[str]
) -> dict[str, str]:
    """Map temporary aliases to passthrough column names to avoid collisions with an operator's own columns."""
    if conflicts := [name for name in passthrough_cols if name.lower() in output_cols]:
        raise ValueError(
            f"The result has its own {', '.join(conflicts)}; rename what is to be carried"
        )
    return {f"carried{index}": name for index, name in enumerate(passthrough_cols)}


def materialize_with_row_ids(
    df: DataFrame, label: str, name: str = "__row"
) -> DataFrame:
    """Add a unique row ID and materialize ``df`` so the IDs stay stable across later task retries."""
    return materialize(df.withColumn(name, monotonically_increasing_id()), label)


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` that match ``keys_to_drop`` on ``doc_id`` and ``text_hash``."""
    return _join_document_keys(
        docs,
        materialize(keys_to_drop.select("doc_id", "text_hash").distinct(), "dropped"),
        "left_anti",
    )


def deduplicate_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, deduplicated by ID and text.

    The row whose other columns serialize to the smallest JSON string is kept, which is deterministic for any types.
    """
    decisions_by_key = decisions.groupBy("doc_id", "text_hash").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = materialize(
        decisions_by_key.filter("NOT kept OR copies > 1"), "changed"
    )
    unaffected_docs = _join_document_keys(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = _join_document_keys(docs, duplicate_keys, "left_semi").select(
        struct("*").alias("doc")
    )
    canonical_doc = min_by(
        "doc", to_json(col("doc").dropFields("text"), {"ignoreNullFields": "false"})
    ).alias("doc")
    return unaffected_docs.union(
        duplicate_docs.groupBy("doc.doc_id", "doc.text")
        .agg(canonical_doc)
        .select("doc.*")
    )


def _join_document_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on ID (null-safe) and text hash. Texts are shuffled only if ``doc_keys`` is too large to broadcast."""
    keys = broadcast_if_small(
        doc_keys.select("doc_id", "text_hash").toDF("listed_id", "listed_hash")
    )
    same_text = xxhash64(docs["text"].cast("string")) == keys["listed_hash"]
    return docs.join(
        keys, docs["doc_id"].eqNullSafe(keys["listed_id"]) & same_text, how
    )
