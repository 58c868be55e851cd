"""Helpers for reading corpus tables and locating tokenizer files.

A corpus directory contains one ``<table>.parquet`` per table:

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding, label
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{table}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
