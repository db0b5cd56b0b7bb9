"""Predefined queries that each apply one operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
)

from rowfold.llm.context_tree import score_documents
from rowfold.llm.corpus import in_fold, read_documents, read_labels
from rowfold.llm.exact_dedup import find_exact_duplicates
from rowfold.llm.infilling import InfillingConfig, fill_in_middle
from rowfold.llm.language_id import identify_languages
from rowfold.llm.manifest import build_manifest
from rowfold.llm.mixing import MixConfig, mix_sources
from rowfold.llm.near_dedup import SimilarityConfig, find_near_duplicates
from rowfold.llm.packing import SEQUENCE_TOKENS, tokenize_into_pieces, pack_pieces
from rowfold.llm.quality import assess_quality
from rowfold.llm.sentence_pieces import encode_documents
from rowfold.llm.sharding import ShardTree, assign_shards
from rowfold.llm.token_counts import count_tokens
from rowfold.llm.tokenizer import ID_BYTES, tokenizer_path
from rowfold.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from rowfold.plans.workspace import materialize

DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, with at most two epochs per source."""
    return mix_sources(read_documents(spark, data_dir), DEFAULT_MIX_CONFIG).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under context tree and unigram models, both trained on 90% of the corpus."""
    held_out = in_fold(0, 10)
    scores_df = score_documents(read_documents(spark, data_dir), learn_from=~held_out)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a model trained on 75% of the labels, and apply a fixed and a calibrated threshold."""
    held_out = in_fold(2, 4)
    scores_df = score_toxicity(
        read_documents(spark, data_dir), read_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


EXACT_DUPLICATES_SQL = r"""
    WITH texts AS (SELECT doc_id, ifnull(text, '') AS text FROM documents),
    compared AS (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS bare FROM texts)
    SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
           row_number() OVER best = 1 AS kept, sha256(bare) AS text_sha256
    FROM compared WINDOW best AS (PARTITION BY bare ORDER BY length(text) DESC, doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% Jaccard similarity on three-word shingles."""
    components_df = find_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, similarity=0.85),
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return components_df.select("doc_id", "n_shingles", "component_id", is_canonical)


NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT one.doc_id AS other_id, other.doc_id AS onward_id
        FROM sized AS one JOIN sized AS other USING (shingle) GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
    reached (doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, onward_id FROM reached JOIN links USING (other_id))
    SELECT doc_id, size AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on 75% of the documents."""
    held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        read_documents(spark, data_dir), learn_from=~held_out
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances to the nearest language profile and quality filter result."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    distance_cols = "reference_lang", "char_distance", "word_distance"
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", *distance_cols
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(
        read_documents(spark, data_dir), tokenizer_path(folder=tokenizer_dir)
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the packed pieces of ``docs`` with token ids replaced by a checksum, followed by the ``carry`` columns."""
    pieces_df = tokenize_into_pieces(docs, tokenizer_file, carry=carry)
    packed_df = pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed_df.select(*packed_df.drop(*carry).columns, *carry)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(folder=tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would map to if one more were added."""
    tree = ShardTree.regular(num_shards)
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("long") + 1).alias("size")
    checksum = crc32(text).alias("text_crc32")
    sizes_df = materialize(
        read_documents(spark, data_dir).select("doc_id", size, checksum),
        "document-sizes",
    )
    sharded_df = assign_shards(sizes_df, tree, ["text_crc32"])
    shard_after_resize = tree.grown().shard_of(col("doc_id")).alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_file = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_documents(
        read_documents(spark, data_dir), model_file, decode=True
    ).select(
        "doc_id",
        expr(f"octet_length(ids) div {ID_BYTES}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the transformed and restored text."""
    config = InfillingConfig(
        unit="character", percent=90, suffix_first_percent=20, seed=1
    )
    restored_text = config.restored(col("text"), col("form"))
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(restored_text, 256),
    }
    return (
        fill_in_middle(read_documents(spark, data_dir), config)
        .withColumns(digests)
        .drop("text")
    )


INFILLING_DIGESTS_SQL = """
    WITH drawn AS (
        SELECT doc_id, ifnull(text, '') AS whole, length(whole) AS n,
               [('0x' || sha256(concat('1:', doc_id))[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS h
        FROM documents),
    cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
               left(whole, a) AS head, substring(whole, a + 1, b - a) AS middle, substring(whole, b + 1) AS tail,
               CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                    WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
           if(form = 'plain', NULL, b - a) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                            WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM cut
"""


def manifest_audit(docs: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Verify each row of ``replica_df`` against the manifest of ``docs``. Each proof is reported as a digest."""
    audit_df = build_manifest(docs).verify(replica_df)
    proof_digest = sha2(array_join("proof.sibling", ""), 256).alias("proof_sha256")
    return audit_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
