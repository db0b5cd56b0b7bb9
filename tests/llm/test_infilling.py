"""Tests for fill-in-the-middle against string slicing, and for the wavelet matrix against a linear scan."""

import hashlib
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from rowfold.llm.infilling import InfillingConfig, fill_in_middle
from rowfold.llm.queries import INFILLING_DIGESTS_SQL, infilling_digests
from rowfold.llm.wavelet import WaveletMatrix
from rowfold.plans.explain import plan_text
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows

UNIT_PATTERNS = {
    "character": r"(?s).",
    "word": r"(?a)\s*\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}
# Synthetic texts with split points next to whitespace, multibyte characters and marker-like substrings.
EDGE_CASE_TEXTS = [
    "<<P<S>>M",
    "a<M>b",
    "<P",
    "S><M",
    "é\U0001f600漢\n\n x\r\ny \n",
    "\n",
    "  two words  ",
    "x",
    "a b c",
]


def reference_infilling(doc_id, text, config):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    p = config.prefix_marker
    m = config.middle_marker
    s = config.suffix_marker
    if (
        not text
        or p in text
        or m in text
        or s in text
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:middle_start])
    middle = "".join(units[middle_start:middle_end])
    suffix = text[len(prefix) + len(middle) :]
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    output = (
        s + suffix + p + prefix + m + middle
        if form == "spm"
        else p + prefix + s + suffix + m + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, seed=2),
        InfillingConfig("line", 70, 100, 3, "⟦a⟧", "[.*]", "{suffix}"),
    ],
    ids=UNIT_PATTERNS,
)
def test_infilling_matches_reference_and_round_trips(spark, infilling):
    rows = [
        *edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS * 40, 100),
        (99, "αβ γ\n" * 400_000),
    ]
    result_df = fill_in_middle(documents(spark, rows, clashing=True), infilling)
    result_df = result_df.withColumn(
        "restored", infilling.restored(col("text"), col("form"))
    )
    assert_same_rows(
        result_df,
        [reference_infilling(doc_id, text, infilling) for doc_id, text, *_ in rows],
    )
    assert "Exchange" not in plan_text(result_df)


def test_preserves_passthrough_columns_with_conflicting_names(odd_docs):
    docs_df = odd_docs.withColumns(
        {"digest": col("source"), "prefix": array("n_chars"), "carried0": col("lang")}
    )
    result_df = fill_in_middle(docs_df, carry=["digest", "prefix", "carried0"])
    restored_df = result_df.withColumn(
        "text", InfillingConfig().restored(col("text"), col("form"))
    )
    columns = ["doc_id", "text", "digest", "prefix", "carried0"]
    assert sorted(map(repr, restored_df.select(columns).collect())) == sorted(
        map(repr, docs_df.fillna({"text": ""}).select(columns).collect())
    )
    with pytest.raises(ValueError, match="its own form"):
        fill_in_middle(docs_df.withColumn("form", lit(1)), carry=["form"])


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert fill_in_middle(no_docs).isEmpty()
    assert_same_rows(
        fill_in_middle(documents(spark, [(1, None)])), [(1, 0, "plain", None, None, "")]
    )


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "byte"},
        *({"prefix_marker": marker} for marker in ("", "<M>", "x<", "##")),
    ],
)
def test_rejects_irreversible_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)


@settings(max_examples=200, deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 65, 128, 300]),
    st.sets(st.integers(0, 7)),
    st.integers(0, 1000),
)
def test_wavelet_rank_and_select_match_linear_scan(length, target_symbols, seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(8, size=length).astype(np.uint8)
    ranks = rng.integers(20, size=9)
    starts, ends = np.sort(
        np.c_[rng.integers(length + 1, size=(2, 8)), [0, length]], axis=0
    )
    matrix = WaveletMatrix(symbols, 3)
    matches = [
        [i for i in range(start, end) if symbols[i] in target_symbols]
        for start, end in zip(starts, ends)
    ]
    assert matrix.count(target_symbols, starts, ends).tolist() == list(
        map(len, matches)
    )
    expected = [
        [*positions[rank:], end][0]
        for positions, rank, end in zip(matches, ranks, ends)
    ]
    assert matrix.select(target_symbols, starts, ends, ranks).tolist() == expected


def test_infilling_digests_match_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    assert_same_rows(
        infilling_digests(spark, medium_data),
        connection.sql(INFILLING_DIGESTS_SQL).fetchall(),
    )
