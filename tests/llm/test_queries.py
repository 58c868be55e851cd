"""Tests for full-corpus reports against SQL, reference tokenizers or plain Python."""

import hashlib

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerkit.equivalents import equivalent_sql
from ledgerkit.llm import queries
from ledgerkit.llm.corpus import BYTE_BPE_FILE, PIECE_BPE_FILE, tokenizer_path
from tests.llm.corpora import collect_sorted_by_id
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(corpus):
    return {row["doc_id"]: row["text"] or "" for row in collect_sorted_by_id(corpus[0])}


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.quality_rule_verdicts,
        queries.embedding_components,
    ],
)
def test_report_matches_equivalent_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), run_duckdb_query(data_dir, equivalent_sql(query))
    )


def test_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert to_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids))),
            sha256(text),
        )
        for (doc_id, text), encoding in zip(texts.items(), encodings)
    ]


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE_FILE))
    assert to_sorted_rows(queries.document_token_counts(spark, data_dir)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4_096)
        for (doc_id, text), ids in zip(
            texts.items(), tokenizer.encode(list(texts.values()))
        )
    ]
