"""Count tokens per document without materializing token ids.

A tokenizer never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Each distinct
pre-token in the corpus is tokenized exactly once, and its token count is joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from rowfold.llm.corpus import doc_id
from rowfold.llm.tasks import Columns, map_batches
from rowfold.llm.term_tables import count_in_corpus, sum_by_document
from rowfold.llm.terms import Terms
from rowfold.llm.tokenizer import load_tokenizer, broadcast_tokenizer
from rowfold.plans.workspace import materialize


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8), n_tokens and n_pre_tokens for each row, using a ``.json`` tokenizer file.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token. All counts are 0 for
    null and empty texts, and long texts are not truncated. Duplicate rows and rows with a null id each get their own
    output row. Other columns are ignored, and empty input returns an empty result.
    """
    definition_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pre_tokenize(texts: pa.Array) -> Terms:
        split = load_tokenizer(definition_bc.value).pre_tokens
        return Terms.of_lists(
            pa.array([split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        )

    def count_pre_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        terms = pre_tokenize(batch["text"])
        yield {"pre_token": terms.vocabulary, "count": terms.counts()}

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = load_tokenizer(definition_bc.value)
        for batch in batches:
            n_tokens = [
                len(tokenizer.ids(pre_token))
                for pre_token in batch["pre_token"].to_pylist()
            ]
            yield {
                "pre_token": batch["pre_token"],
                "count": batch["count"],
                "n_tokens": n_tokens,
            }

    pre_token_counts = count_in_corpus(
        docs.select("text"), count_pre_tokens, "pre_token STRING"
    )
    subword_counts = map_batches(
        pre_token_counts,
        count_subwords,
        "pre_token STRING, count BIGINT, n_tokens BIGINT",
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    doc_totals = sum_by_document(
        docs.select(doc_id(), n_bytes, "text"),
        lambda texts: {"pre_token": pre_tokenize(texts)},
        {"pre_token": materialize(subword_counts, "piece-counts")},
    )
    return doc_totals.select(
        "doc_id", "n_bytes", "n_tokens", col("pre_token_count").alias("n_pre_tokens")
    )
