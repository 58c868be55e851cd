"""From raw documents to training batches: filter, deduplicate, redact, tokenise and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last preserve the input columns. :func:`run` checkpoints intermediate results as Parquet under
``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.

Every stage processes long texts without truncation, uses its operator's tie-breaking rules, and
returns an empty result for empty input. Extra columns, regardless of name, pass through unchanged
until the packing stage.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.bpe import BpeCodec
from ledgerkit.llm.corpus import BYTE_BPE_FILE, read_table, tokenizer_path
from ledgerkit.llm.line_frequency import apply_quality_rules
from ledgerkit.llm.order_minhash import drop_near_duplicates
from ledgerkit.llm.packing import pack_batches
from ledgerkit.llm.pii import train_detector
from ledgerkit.llm.pii_examples import generate_synthetic_examples
from ledgerkit.llm.toxicity import train_chain
from ledgerkit.operators.stages import StagingArea
from ledgerkit.session import build_session, materialize, unique_name

_USED_COLUMNS = ("text", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus labels.

    Null texts, empty texts and duplicate rows are retained.
    """
    chain = train_chain(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return _apply_text_operator(docs, lambda df: chain.score(df).filter("NOT flagged"))


def enforce_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts count as too short. Duplicate rows are retained, and null sources form
    their own group.
    """
    return _apply_text_operator(
        docs, lambda df: apply_quality_rules(df).filter("kept"), "clean_text"
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Identical rows are deduplicated; rows with a null ID
    are retained.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags. No rows are dropped, and null and empty texts are unchanged."""
    detector = train_detector(generate_synthetic_examples(spark))
    return _apply_text_operator(docs, detector.redact, "redacted_text")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack the sequences into batches, returning one row per sequence.

    A null or empty text yields one row with no batch. Duplicate rows are packed separately.
    """
    codec = BpeCodec(spark, tokenizer_path(BYTE_BPE_FILE))
    encoded = codec.encode_compact(docs.select("doc_id", "text"))
    return pack_batches(encoded, id_bytes=codec.id_bytes)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", enforce_quality_rules),
    ("near_duplicates", keep_one_per_class),
    ("pii", redact_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table, checkpointing between stages.

    The cleaned documents remain in the checkpoint directory; earlier checkpoints are deleted as
    soon as the next stage has consumed them.
    """
    *initial_stages, final_cleaning_stage, packing_stage = (
        stage for _, stage in STAGES
    )
    source = docs = read_table(spark, sf_dir, "documents")
    with StagingArea(spark) as staging:
        for stage in initial_stages:
            previous, docs = docs, staging.write(stage(spark, docs, sf_dir))
            if previous is not source:
                staging.release(previous)
        cleaned = materialize(final_cleaning_stage(spark, docs, sf_dir))
    return packing_stage(spark, cleaned, sf_dir)


def _apply_text_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    output_col: str = "text",
) -> DataFrame:
    """Apply ``operator``, replace ``text`` with ``output_col`` and select the original columns.

    Passthrough columns are temporarily renamed so the operator's output cannot overwrite them.
    """
    aliases = [
        name if name in _USED_COLUMNS else unique_name("other") for name in docs.columns
    ]
    updates = {"text": F.col(output_col)}
    if "n_chars" in aliases:
        updates["n_chars"] = F.expr(
            f"if({output_col} <=> text, n_chars, length({output_col}))"
        )
    return (
        operator(docs.toDF(*aliases))
        .withColumns(updates)
        .select(aliases)
        .toDF(*docs.columns)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the batches")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus_dir).write.parquet(
        arguments.output_dir
    )
