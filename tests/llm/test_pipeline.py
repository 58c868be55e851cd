"""Tests for the full pipeline with injected synthetic documents, and each stage on edge cases."""

from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerkit.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from tests.llm.corpora import (
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_clashing_columns,
)

FIRST_INJECTED_ID = 1_000_000
ALL_EDGE_CASE_IDS = [*range(9), 8, None]
EXPECTED_RETAINED_IDS = {
    "toxicity": ALL_EDGE_CASE_IDS,
    "quality_rules": [7, 8, 8],
    "near_duplicates": [0, *range(3, 9), None],
    "pii": ALL_EDGE_CASE_IDS,
}


def test_packed_tokens_reflect_every_stage(spark, corpus, tmp_path):
    original = generate_prose(300, "original")
    pii_body = generate_prose(80, "personal")
    injected_cases = [
        (original, original),
        (original, None),
        (original.replace(original.split()[150], "changed", 1), None),
        (generate_prose(200, "rude") + " You stupid, worthless idiot.", None),
        ("Too short", None),
        ("the same thing again " * 40, None),
        (f"{pii_body} jo@example.org", f"{pii_body} [EMAIL]"),
        (generate_prose(9_000, "long"), generate_prose(9_000, "long")),
        *(
            (f"Subscribe now\n{generate_prose(60, n)}", generate_prose(60, n))
            for n in range(6)
        ),
    ]
    injected_df = documents(spark, [text for text, _ in injected_cases])
    injected_df = injected_df.withColumn(
        "doc_id", injected_df["doc_id"] + FIRST_INJECTED_ID
    )
    corpus[0].union(injected_df).write.parquet(str(tmp_path / "documents.parquet"))
    corpus[1].write.parquet(str(tmp_path / "labels.parquet"))

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    for row in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc[row.doc_id - FIRST_INJECTED_ID] += row.token_ids
    assert {n: tokenizer.decode(ids) for n, ids in tokens_by_doc.items() if n >= 0} == {
        n: expected for n, (_, expected) in enumerate(injected_cases) if expected
    }
    assert len(tokens_by_doc) > 0.65 * corpus[0].count()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_cleaning_stages_preserve_columns_of_edge_case_rows(
    spark, data_dir, odd_documents, name, stage
):
    docs = with_clashing_columns(odd_documents)
    result_df = stage(spark, docs, data_dir)
    rows = collect_sorted_by_id(result_df)
    assert result_df.dtypes == docs.dtypes
    assert [row["doc_id"] for row in rows] == EXPECTED_RETAINED_IDS[name]
    assert all(row in collect_sorted_by_id(docs) for row in rows[-2:])
    assert_other_columns_preserved(rows)


def test_packing_emits_a_row_for_every_edge_case_document(
    spark, data_dir, odd_documents
):
    docs = with_clashing_columns(odd_documents)
    packed_df = corpus_pipeline.pack_for_training(spark, docs, data_dir)
    assert [
        row["doc_id"] for row in collect_sorted_by_id(packed_df.filter("piece = 0"))
    ] == ALL_EDGE_CASE_IDS


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, data_dir, odd_documents, stage):
    assert stage(spark, odd_documents.limit(0), data_dir).collect() == []
