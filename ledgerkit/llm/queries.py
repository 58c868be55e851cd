"""Queries that run each operator with default settings on a full table in a corpus directory.

The results are summary reports: large outputs, such as token ids or archives, are reduced to a
size and a digest so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.llm.bpe import BpeCodec
from ledgerkit.llm.corpus import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    read_table,
    tokenizer_path,
)
from ledgerkit.llm.grid_join import link_embeddings
from ledgerkit.llm.line_crf import train_line_crf
from ledgerkit.llm.line_frequency import STATISTICS, apply_quality_rules
from ledgerkit.llm.order_minhash import cluster_near_duplicates
from ledgerkit.llm.packing import pack_batches
from ledgerkit.llm.pii import train_detector
from ledgerkit.llm.pii_candidates import BASE_PII_KINDS
from ledgerkit.llm.pii_examples import generate_synthetic_examples
from ledgerkit.llm.token_counts import count_tokens
from ledgerkit.llm.toxicity import train_chain
from ledgerkit.llm.warc import PAGE_ID_FIELD, read_archives, write_archives
from ledgerkit.operators.joins import join_dimension
from ledgerkit.session import fresh_path, materialize

IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4_096


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's quality, holding 20% out of training to measure accuracy."""
    docs, labels = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    model = train_line_crf(docs, labels.filter(f"NOT {IS_HOLDOUT}"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
        "size(line_labels) AS n_lines",
        "size(array_remove(line_labels.good, true)) AS n_bad_lines",
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category, and whether it is flagged."""
    docs, labels = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    return train_chain(docs, labels).score(docs.select("doc_id", "text")).drop("text")


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_path(BYTE_BPE_FILE))
    return codec.round_trip(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics, boilerplate removal counts, and whether it is kept."""
    results = apply_quality_rules(read_table(spark, corpus_dir, "documents"))
    removal_columns = ("n_removed_lines", "n_removed_words", "depleted")
    return results.select(
        "doc_id", *STATISTICS, "base_failed", "kept", *removal_columns
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, corpus_dir, "documents")
    return count_tokens(docs, tokenizer_path(PIECE_BPE_FILE)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus per-kind counts and a digest of base spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detector = train_detector(generate_synthetic_examples(spark))
    base_spans = "filter(pii_spans, span -> span.base)"
    count_exprs = (
        f"bigint(size(filter({base_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_PII_KINDS
    )
    return detector.redact(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans(base_spans)}, 256) AS base_sha256",
        f"{serialize_spans('pii_spans')} AS spans",
        "sha2(coalesce(redacted_text, ''), 256) AS redacted_sha256",
    )


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, and report the records read back."""
    archive_dir = fresh_path(spark, "archives")
    write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    records = materialize(
        read_archives(spark, archive_dir).selectExpr(
            f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
            "coalesce(fields['warc-refers-to'], record_id) AS response_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "n_segments",
            "problem",
        )
    )
    payload_columns = ("payload_bytes", "payload_digest")
    responses = records.filter("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", *payload_columns
    )
    return join_dimension(
        records.drop(*payload_columns), responses, ["response_id"]
    ).selectExpr(
        "page_id",
        *payload_columns,
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
        "n_segments",
        "problem",
    )


def training_batches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokenize all documents into sequences, each assigned a length bucket, batch and slot."""
    codec = BpeCodec(spark, tokenizer_path(BYTE_BPE_FILE))
    encoded = codec.encode_compact(read_table(spark, corpus_dir, "documents"))
    return pack_batches(encoded, id_bytes=codec.id_bytes)


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's links and connected component among those with the same label."""
    return link_embeddings(read_table(spark, corpus_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether deduplication keeps it."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))
