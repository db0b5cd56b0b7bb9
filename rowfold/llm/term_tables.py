"""Term tables, with one row per distinct term in a corpus: counting terms and summing their values by document.

A term table grows with the corpus, and its most frequent terms occur in nearly every document, so the join is split
to avoid skew. The most frequent terms, up to a size limit, are broadcast and joined map-side. Only the remaining
terms are shuffled, once per document with their term frequency, and none of them is a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    struct,
)
from pyspark.sql.types import StringType, StructType

from rowfold.llm.corpus import materialize_with_row_ids
from rowfold.llm.tasks import Columns, map_texts, compute_text_metrics
from rowfold.llm.terms import Terms
from rowfold.plans.sizing import joined_by_shuffle

COMMON_BYTES_SETTING = "spark.rowfold.commonTermBytes"
DEFAULT_COMMON_BYTES = 64 * 1024 * 1024
# Per-term memory overhead in a Python worker, beyond the term's own bytes: its object, index entry and values.
TERM_OVERHEAD_BYTES = 120
BANDS_PER_DOUBLING = 8
MAX_PENDING_ROWS = 1_500_000


def count_in_corpus(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    key_schema: str,
) -> DataFrame:
    """Sum by key the ``count`` values that ``count_fn`` yields for each text chunk. Omitted key columns are null."""
    keys = StructType.fromDDL(key_schema).names

    def merge_counts(tables: list[pa.Table]) -> Columns:
        pa.default_memory_pool().release_unused()
        combined = pa.concat_tables(tables, promote_options="default")
        sums = combined.group_by(keys, use_threads=False).aggregate([("count", "sum")])
        return {**{key: sums[key] for key in keys}, "count": sums["count_sum"]}

    def pre_aggregate(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for chunk in chunks:
            pending += [pa.table(dict(columns)) for columns in count_fn(chunk)]
            if sum(map(len, pending)) >= MAX_PENDING_ROWS:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    return (
        map_texts(df, pre_aggregate, f"{key_schema}, count BIGINT")
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def sum_by_document(
    df: DataFrame,
    tokenize: Callable[[pa.Array], Mapping[str, Terms]],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Replace ``text`` with per-document sums of term values, for one or more kinds of term.

    Args:
        tokenize: returns the terms of each kind for an array of texts.
        tables: a lookup table for each kind, with one row per term: the term in a column named after the kind, its
            corpus ``count``, and numeric value columns. The result has each value's sum under the same name, with
            unmatched terms contributing 0, and the number of terms as ``<kind>_count``.
    """
    values = {kind: table.drop(kind, "count").columns for kind, table in tables.items()}
    broadcast = df.sparkSession.sparkContext.broadcast(
        {
            kind: _CommonTerms(_collect_common_terms(table, kind), kind, values[kind])
            for kind, table in tables.items()
        }
    )

    def sum_common(texts: pa.Array) -> Columns:
        return {
            name: col
            for kind, terms in tokenize(texts).items()
            for name, col in broadcast.value[kind].sum(terms)
        }

    fields = []
    for kind, table in tables.items():
        dtypes = dict(table.dtypes)
        fields += [
            f"{kind}_count BIGINT",
            f"__rare_{kind} ARRAY<STRUCT<{kind}: {dtypes[kind]}, frequency: INT>>",
        ]
        fields += [f"{name} {dtypes[name]}" for name in values[kind]]
    result = partial_df = materialize_with_row_ids(
        compute_text_metrics(df, sum_common, ", ".join(fields)), "term-frequencies"
    )
    for kind, table in tables.items():
        rare_df = partial_df.select("__row", inline(f"__rare_{kind}")).join(
            joined_by_shuffle(table), kind
        )
        sums = struct(
            *[
                F.sum(F.col(name) * F.col("frequency")).alias(name)
                for name in values[kind]
            ]
        )
        totals = {
            name: F.col(name) + coalesce(F.col("__rest")[name], lit(0))
            for name in values[kind]
        }
        result = result.join(
            joined_by_shuffle(rare_df.groupBy("__row").agg(sums.alias("__rest"))),
            "__row",
            "left",
        )
        result = result.withColumns(totals).drop("__rest", f"__rare_{kind}")
    return result.drop("__row")


def _collect_common_terms(table: DataFrame, kind: str) -> pa.Table:
    """Collect the terms in the top frequency bands that fit the broadcast limit. At most a few hundred bands exist."""
    remaining_bytes = int(
        table.sparkSession.conf.get(COMMON_BYTES_SETTING, str(DEFAULT_COMMON_BYTES))
    )
    term_bytes = (
        octet_length(kind)
        if isinstance(table.schema[kind].dataType, StringType)
        else lit(0)
    )
    band = floor(log2(F.col("count") + 1) * BANDS_PER_DOUBLING)
    cutoff_band = -1
    for band_id, size in sorted(
        table.groupBy(band).agg(F.sum(term_bytes + TERM_OVERHEAD_BYTES)).collect(),
        reverse=True,
    ):
        remaining_bytes -= size
        if remaining_bytes < 0:
            cutoff_band = band_id
            break
    return table.where(band > cutoff_band).drop("count").toArrow().combine_chunks()


class _CommonTerms:
    def __init__(self, table: pa.Table, kind: str, values: Sequence[str]):
        self._table = table
        self._kind = kind
        self._values = values

    @cached_property
    def _index(self) -> pd.Index:
        return _as_index(self._table[self._kind])

    def sum(self, terms: Terms) -> Iterator[tuple[str, np.ndarray | pa.Array]]:
        """Yield named columns of each text's common-term sums, its rare terms with frequencies, and its term count."""
        indices = self._index.get_indexer(_as_index(terms.vocabulary))
        for name in self._values:
            # Unmatched terms have index -1, which selects the appended zero.
            yield name, terms.sums(np.append(self._table[name].to_numpy(), 0)[indices])
        rare_terms, frequencies = terms.only(indices < 0).distinct()
        columns = [
            rare_terms.vocabulary.take(rare_terms.codes),
            pa.array(frequencies, pa.int32()),
        ]
        entries = pa.StructArray.from_arrays(columns, [self._kind, "frequency"])
        yield f"__rare_{self._kind}", pa.ListArray.from_arrays(
            rare_terms.offsets, entries
        )
        yield f"{self._kind}_count", terms.lengths


def _as_index(terms: pa.Array | pa.ChunkedArray) -> pd.Index:
    if not pa.types.is_integer(terms.type):
        terms = terms.cast(pa.binary())
    return pd.Index(terms.to_numpy(zero_copy_only=False))
