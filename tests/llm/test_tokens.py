"""Test two-step tokenization and token counting (without materializing IDs) against the tokenizers library."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowfold.llm.term_tables import COMMON_BYTES_SETTING
from rowfold.llm.token_counts import count_tokens
from rowfold.llm.tokenizer import (
    STABLE_RANGES,
    Encoder,
    TwoStepTokenizer,
    tokenizer_path,
)
from rowfold.session import temporary_settings
from tests.llm.support import edge_case_rows
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    " ",
    "\n",
    "\u0301",
    "Σ",
    "İ",
    "½",
    "\x1f",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def agrees(request):
    definition = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    encode = Encoder(TwoStepTokenizer(definition)).encode
    library_encode = Tokenizer.from_str(definition).encode
    return (
        lambda text: list(memoryview(encode(text)).cast("I"))
        == library_encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text(max_size=3)
        | st.text(st.characters(max_codepoint=0x17F))
    )
)
def test_encoding_of_arbitrary_text_matches_library(agrees, parts):
    assert agrees("".join(parts))


def test_tokenization_of_every_stable_character_matches_library(agrees):
    for character in (
        chr(codepoint)
        for low, high in STABLE_RANGES
        for codepoint in range(low, high + 1)
    ):
        assert agrees("{0} a{0}b 1{0}2 -{0}- '{0}s {0}{0}".format(character)), ascii(
            character
        )


@pytest.mark.parametrize("common_bytes", ["0", "3000", "10000000"])
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, odd_docs, encode, common_bytes
):
    with temporary_settings(spark, {COMMON_BYTES_SETTING: common_bytes}):
        counts = count_tokens(odd_docs, tokenizer_path())
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_same_rows(counts.drop("n_pre_tokens"), expected)


def test_handles_empty_input_and_rejects_non_json_tokenizer_file(no_docs):
    assert count_tokens(no_docs, tokenizer_path()).isEmpty()
    with pytest.raises(ValueError, match="not a .json file"):
        count_tokens(no_docs, "pieces.model")
