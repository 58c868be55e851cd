"""Tests for BPE encoding, decoding and token counts against the reference tokenizer libraries."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerkit.llm.bpe import MAX_ARRAY_BYTES, BpeCodec, BpeModel
from ledgerkit.llm.corpus import BYTE_BPE_FILE, PIECE_BPE_FILE, tokenizer_path
from ledgerkit.llm.token_counts import (
    MAX_ARRAY_SYMBOLS,
    SentencePieceModel,
    count_tokens,
)
from ledgerkit.session import local_frame
from tests.llm.corpora import (
    assert_other_columns_preserved,
    collect_sorted_by_id,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t'stremvld0a.!é=\x00\x1c\x85 ▁　日😀\U000323b0",
    *("  ", "\r\n", "'ll", "aaaa", "the", "<|endoftext|>", "<|endof", "<s>", "<0x41>"),
]
texts = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)
batches = st.lists(texts, min_size=1, max_size=12)


@pytest.fixture(scope="module")
def byte_bpe():
    path = tokenizer_path(BYTE_BPE_FILE)
    return BpeModel.load(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def piece_bpe():
    path = tokenizer_path(PIECE_BPE_FILE)
    return SentencePieceModel.load(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(spark):
    return BpeCodec(spark, tokenizer_path(BYTE_BPE_FILE))


def get_reference_token_ids(tokenizer, batch):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
    ]


def generate_long_pretokens(length_threshold):
    """Generate pre-tokens with many tied merges, at lengths below, near and far above the threshold."""
    letters = "".join(random.Random(0).choices("etaoin", k=5_000))
    lengths = (*range(1, 40), *range(length_threshold - 2, length_threshold + 3), 5_000)
    return [
        (pattern * n)[:n] for pattern in ("a", " ", "=", "an", letters) for n in lengths
    ]


@settings(deadline=None, max_examples=200)
@given(batches)
def test_encoding_matches_reference_and_round_trips(byte_bpe, batch):
    model, reference = byte_bpe
    ids = model.encode(pa.array(batch))
    assert ids.to_pylist() == get_reference_token_ids(reference, batch)
    assert model.decode(ids).to_pylist() == batch


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(50_250, 50_260))))
def test_decoding_matches_reference(byte_bpe, ids):
    model, reference = byte_bpe
    decoded = model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [reference.decode(ids, skip_special_tokens=False)]


@settings(deadline=None, max_examples=200)
@given(batches)
def test_token_counts_match_reference(piece_bpe, batch):
    model, reference = piece_bpe
    assert model.count(pa.array(batch)).tolist() == [
        len(ids) for ids in reference.encode(batch)
    ]


def test_encoding_matches_reference_for_long_pretokens_and_tied_merges(byte_bpe):
    (model, reference), batch = byte_bpe, generate_long_pretokens(MAX_ARRAY_BYTES)
    assert model.encode(pa.array(batch)).to_pylist() == get_reference_token_ids(
        reference, batch
    )


def test_token_counts_match_reference_for_long_pretokens_and_tied_merges(piece_bpe):
    (model, reference), batch = piece_bpe, generate_long_pretokens(MAX_ARRAY_SYMBOLS)
    assert model.count(pa.array(batch)).tolist() == [
        len(ids) for ids in reference.encode(batch)
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BpeModel.load(tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(codec, byte_bpe, odd_documents):
    docs = with_clashing_columns(odd_documents)
    rows = collect_sorted_by_id(codec.round_trip(docs))
    originals = [row["text"] or "" for row in rows]
    assert [row["token_ids"] for row in rows] == get_reference_token_ids(
        byte_bpe[1], originals
    )
    assert [row["decoded_text"] for row in rows] == originals and len(rows) == 11
    assert collect_sorted_by_id(codec.decode(codec.encode(docs))) == rows
    assert_other_columns_preserved(rows, "token_ids")
    assert codec.round_trip(docs.limit(0)).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, codec):
    rows = [(0, None), (1, [64, None, -3, 99_999, 65])]
    ids_df = local_frame(spark, rows, "doc_id int, ids array<int>")
    assert [
        row["decoded_text"] for row in collect_sorted_by_id(codec.decode(ids_df, "ids"))
    ] == ["", "ab"]


def test_counts_tokens_in_edge_case_rows(piece_bpe, odd_documents):
    path = tokenizer_path(PIECE_BPE_FILE)
    rows = collect_sorted_by_id(
        count_tokens(with_clashing_columns(odd_documents), path)
    )
    expected = [len(piece_bpe[1].encode(row["text"] or "")) for row in rows]
    assert [row["n_tokens"] for row in rows] == expected and len(rows) == 11
    assert_other_columns_preserved(rows, "n_tokens")
    assert count_tokens(odd_documents.limit(0), path).collect() == []
