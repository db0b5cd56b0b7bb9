"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import hashlib
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from rowfold.llm.corpus import read_documents
from rowfold.llm.infilling import fill_in_middle
from rowfold.llm.queries import sentence_piece_digests
from rowfold.llm.sentence_pieces import (
    BacktrackingEncoder,
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from rowfold.llm.tokenizer import tokenizer_path
from rowfold.plans.explain import plan_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceModel(Path(model_file).read_bytes())


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def make_model_variant(
    model_file,
    user_defined=(),
    byte_fallback=True,
    collapse_spaces=False,
    dummy_prefix=True,
):
    """Return a serialized model that reuses the base pieces and scores with different settings."""
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    (
        proto.normalizer_spec.remove_extra_whitespaces,
        proto.normalizer_spec.add_dummy_prefix,
    ) = (collapse_spaces, dummy_prefix)
    proto.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del proto.pieces[3 : 3 + 256]
    for piece in user_defined:
        proto.pieces.add(piece=piece, type=proto.SentencePiece.USER_DEFINED)
    return proto.SerializeToString()


def assert_same_encoding(model, library, texts):
    for text, ids in zip(
        texts,
        model.encode(pa.array(texts, pa.string()), ends=False).to_pylist(),
        strict=True,
    ):
        assert ids == pack_ids(library.encode(text)), repr(text[:80])


def test_tie_breaking_on_repeated_characters_matches_library(model, library):
    runs = [character * length for character in " ▁=-a0.\n" for length in range(70)]
    assert_same_encoding(model, library, [*runs, *(f"x{run}y" for run in runs)])


def test_encoding_of_random_piece_sequences_matches_library(model, library):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    texts = [
        "".join(rng.choices(pieces[: rng.choice([600, 32_000])], k=rng.randrange(12)))
        for _ in range(5000)
    ]
    assert_same_encoding(model, library, [*texts, *pieces])


def test_word_cache_is_bounded_and_eviction_does_not_change_output(
    model_file, library, monkeypatch
):
    monkeypatch.setattr("rowfold.llm.sentence_pieces.REMEMBERED_WORD_BYTES", 5000)
    model = SentencePieceModel(Path(model_file).read_bytes())
    for batch in [*range(30), 0]:
        assert_same_encoding(
            model, library, [f"the word{batch}x{i} again" for i in range(50)]
        )
    assert 5000 < model._remembered.get_total_buffer_size() < 10_000


def test_encoding_of_very_long_words_matches_library(model, library):
    assert_same_encoding(
        model,
        library,
        ["".join(random.Random(2).choices("etaoin漢", k=200_000)), " " * 100_000],
    )


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\t\x00<s>/ab�́"), min_size=1, max_size=4))
def test_encoding_of_arbitrary_text_matches_library(model, library, texts):
    assert_same_encoding(model, library, texts)


@settings(max_examples=500, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 2)
        | st.integers(0, 262)
        | st.sampled_from([35, 198, 172, 28705]),
        max_size=8,
    )
)
def test_decoding_of_arbitrary_ids_matches_library(model, library, ids):
    assert model.decode(pack_ids(ids)) == library.decode(ids)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
    st.text("ab", max_size=14),
)
def test_backtracking_matches_bpe_merging_for_arbitrary_scores(scores, word):
    parts = list(word)
    while merge_positions := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        best = max(merge_positions, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts = [*parts[:best], parts[best] + parts[best + 1], *parts[best + 2 :]]
    assert BacktrackingEncoder(scores).pieces(word) == parts


def test_edge_case_rows_round_trip_without_a_shuffle(
    odd_docs, no_docs, model_file, library
):
    expected = [
        (row.doc_id, library.encode(row.text or "", add_bos=True, add_eos=True))
        for row in odd_docs.collect()
    ]
    encoded = encode_documents(odd_docs, model_file)
    assert_same_rows(encoded, [(doc_id, pack_ids(ids)) for doc_id, ids in expected])
    assert_same_rows(
        decode_documents(encoded, model_file),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )
    assert "Exchange" not in plan_text(encoded)
    assert decode_documents(encode_documents(no_docs, model_file), model_file).isEmpty()


def test_null_ids_decode_to_empty_text_and_unknown_id_raises(spark, model_file):
    df = spark.createDataFrame(
        [(1, None), (2, pack_ids([40_000]))], "doc_id INT, ids BINARY"
    )
    assert_same_rows(decode_documents(df.filter("doc_id = 1"), model_file), [(1, "")])
    with pytest.raises(Exception, match="40000"):
        decode_documents(df, model_file).collect()


def test_supports_model_without_dummy_prefix_and_rejects_unigram_model(model_file):
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    proto.normalizer_spec.add_dummy_prefix = False
    content = proto.SerializeToString()
    model = SentencePieceModel(content)
    library = SentencePieceProcessor(model_proto=content)
    assert_same_encoding(model, library, ["one two", " one", ""])
    assert model.decode(pack_ids(library.encode(" one"))) == " one"
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        SentencePieceModel(proto.SerializeToString())


@pytest.mark.parametrize(
    "byte_fallback, squeeze, prefix", list(product([True, False], repeat=3))
)
def test_respects_model_settings_and_user_defined_pieces(
    model_file, byte_fallback, squeeze, prefix
):
    content = make_model_variant(
        model_file,
        ["<P>", "<P>>", "▁<M>", "P>a", ".*?"],
        byte_fallback,
        squeeze,
        prefix,
    )
    model = SentencePieceModel(content)
    library = SentencePieceProcessor(model_proto=content)
    rng = random.Random(3)
    parts = [*" ▁\n\x00ab<>P𠮷𪚲", "  ", "the", "<P>", "<M>", ".*?", "<s>"]
    assert_same_encoding(
        model,
        library,
        ["".join(rng.choices(parts, k=rng.randrange(10))) for _ in range(3000)],
    )
    sample_ids = [
        0,
        1,
        2,
        35,
        198,
        172,
        *library.piece_to_id(["▁", "▁", "▁▁", "▁the", "a", "<P>", "▁<M>"]),
    ]
    for ids in (rng.choices(sample_ids, k=rng.randrange(6)) for _ in range(3000)):
        assert model.decode(pack_ids(ids)) == library.decode(ids), ids


def test_fim_sentinels_encode_to_single_ids_and_columns_pass_through(
    odd_docs, model_file, tmp_path
):
    content = make_model_variant(model_file, ["<P>", "<S>", "<M>"])
    fim_model_file = tmp_path / "marked.model"
    fim_model_file.write_bytes(content)
    library = SentencePieceProcessor(model_proto=content)
    fim_df = fill_in_middle(odd_docs, carry=["source"])
    encoded = encode_documents(
        fim_df, str(fim_model_file), ends=False, carry=["form", "source"]
    ).collect()
    expected = [
        (row.doc_id, pack_ids(library.encode(row.text)), row.form, row.source)
        for row in fim_df.collect()
    ]
    assert_same_rows(encoded, expected)
    sentinel_ids = {
        "plain": [],
        "psm": [32_000, 32_001, 32_002],
        "spm": [32_001, 32_000, 32_002],
    }
    for row in encoded:
        assert [
            token for (token,) in struct.iter_unpack("<I", row.ids) if token >= 32_000
        ] == sentinel_ids[row.form]
    with pytest.raises(ValueError, match="its own ids"):
        encode_documents(odd_docs, model_file, carry=["ids"])


def test_invalid_utf8_bytes_become_replacement_character(spark, model_file, library):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_same_rows(
        encode_documents(docs, model_file, ends=False),
        [(1, pack_ids(library.encode("a\ufffdb")))],
    )


def test_report_digests_match_library_output(spark, medium_data, library):
    expected = []
    for row in read_documents(spark, medium_data).collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(ids), library.decode(ids).encode())
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(sentence_piece_digests(spark, medium_data), expected)
