"""Quality rules: per-text statistics and per-host boilerplate line removal.

Texts are scanned once to build a narrow profile of counts and line hashes. All counting runs on
that profile with partial aggregation, so large hosts and common lines do not cause task skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.text import let, quoted
from ledgerkit.llm import ragged
from ledgerkit.llm.columns import (
    quoted_col,
    make_struct_array,
    as_valid_text,
    apply_arrow_udf,
    with_struct_fields,
)
from ledgerkit.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    UTF8_START_BYTE,
    Spans,
    byte_class,
    in_repeated_window,
)
from ledgerkit.operators.dedupe import deduplicate
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.stages import StagingArea
from ledgerkit.session import materialize, unique_name

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = (
    "".join(f"{name} long, " for name in STATISTICS)
    + "lines array<struct<number int, hash long, words long>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and low-quality texts.

    A line is boilerplate if it occurs in more than ``max_line_share`` of its host's documents.
    That limit is clamped between ``min_line_documents`` and ``max_line_documents``.
    """

    max_line_share: float = 0.005
    min_line_documents: int = 5
    max_line_documents: int = 1_000
    min_words: int = 10
    max_repeat_percent: int = 20
    min_remaining_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add text statistics, the text without boilerplate lines, and quality flags to every row.

    Words are delimited by ASCII whitespace. The new columns are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
      ``n_dup_lines`` (non-blank lines that equal an earlier line) and ``n_repeat_words`` (words
      in five-word windows that occur more than once), all computed on the original text;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``n_removed_lines``, ``n_removed_words`` and ``clean_text``;
    - ``depleted``: boilerplate removal left too few words, or too small a fraction of them;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Line comparison ignores case, ASCII punctuation and spacing. Lines with only punctuation and
    whitespace are never removed, nor are lines exactly at the frequency limit. Identical texts
    within a host count as one document, so duplicates do not inflate line frequencies; they are all
    retained and get the same result. Rows with a null host are grouped as one host. A null text has
    no words and stays null. Long texts are not truncated, existing columns with the same names are
    overwritten, and empty input returns no rows.
    """
    host_hash = F.xxhash64(quoted_col(host_column).cast("string"))
    doc_hash = F.unhex(F.md5(F.concat_ws(" ", host_hash, as_valid_text(text_column))))
    profile = apply_arrow_udf(
        _profile_texts, _PROFILE_SCHEMA, as_valid_text(text_column)
    )
    profiles = with_struct_fields(
        docs.select(
            host_hash.alias("host"),
            doc_hash.alias("document"),
            profile.alias("profile"),
        ),
        F.col("profile"),
    ).drop("profile")

    with StagingArea(docs.sparkSession) as staging:
        profiles = staging.write(deduplicate(profiles, ["document"]))
        results = materialize(
            _evaluate_rules(
                profiles,
                staging.write(_find_frequent_lines(profiles, thresholds)),
                thresholds,
            )
        )

    join_key = unique_name("document")
    result_column = unique_name("verdict")
    result_struct = F.struct(*results.drop("document").columns)
    joined = join_dimension(
        docs.withColumn(join_key, doc_hash),
        results.select(
            F.col("document").alias(join_key), result_struct.alias(result_column)
        ),
        [join_key],
    )
    clean_text = _remove_lines(
        f"string({quoted(text_column)})", f"{result_column}.removed"
    )
    output_struct = (
        F.col(result_column).withField("clean_text", clean_text).dropFields("removed")
    )
    return with_struct_fields(joined, output_struct).drop(join_key, result_column)


def _find_frequent_lines(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``host`` and ``hash`` of lines above their host's document frequency limit."""
    doc_lines = profiles.selectExpr(
        "host", "explode(array_distinct(lines.hash)) AS hash"
    )
    line_counts = summarize(doc_lines, ["host", "hash"], "count(*) AS documents")
    host_counts = summarize(profiles, ["host"], "count(*) AS host_documents")
    limit = f"least({thresholds.max_line_share} * host_documents, {thresholds.max_line_documents})"
    return (
        join_dimension(
            line_counts.filter(f"documents > {thresholds.min_line_documents}"),
            host_counts,
            ["host"],
            "inner",
        )
        .filter(f"documents > {limit}")
        .select("host", "hash")
    )


def _evaluate_rules(
    profiles: DataFrame, frequent_lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    lines = profiles.selectExpr("host", "document", "inline(lines)")
    removals = summarize(
        lines.join(frequent_lines, ["host", "hash"], "semi"),
        ["document"],
        "collect_list(number) AS removed",
        "count(*) AS n_removed_lines",
        "sum(words) AS n_removed_words",
    )
    remaining = "(n_words - n_removed_words)"
    return (
        profiles.select("document", *STATISTICS)
        .join(removals, "document", "left")
        .fillna(0, ["n_removed_lines", "n_removed_words"])
        .selectExpr(
            "*",
            f"n_words < {thresholds.min_words}"
            f" OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words AS base_failed",
            f"n_removed_lines > 0 AND ({remaining} < {thresholds.min_words}"
            f" OR 100 * {remaining} < {thresholds.min_remaining_percent} * n_words) AS depleted",
        )
        .selectExpr("*", "NOT (base_failed OR depleted) AS kept")
    )


def _remove_lines(text: str, line_numbers: str) -> Column:
    retained_numbers = f"array_except(sequence(0, size(lines) - 1), {line_numbers})"
    joined = (
        f"array_join(transform({retained_numbers}, number -> lines[number]), '\\n')"
    )
    cleaned = let("lines", f"split({text}, '\\n')", joined)
    return F.expr(f"if({line_numbers} IS NULL, {text}, {cleaned})")


def _profile_texts(strings: pa.Array) -> pa.Array:
    texts = Spans.of_texts(strings)
    words, lines = texts.words(), texts.lines()
    word_counts = words.counts_in(texts)
    line_counts = lines.counts_in(texts)
    words_per_line = words.counts_in(lines)
    is_duplicate_line = (
        ragged.count_prior_occurrences(lines.hashes(), line_counts) > 0
    ) & (words_per_line > 0)
    is_repeated_word = in_repeated_window(words.hashes(), word_counts, REPEAT_WINDOW)

    lowercased = Spans.of_texts(strings, lower_case=True)
    terms = lowercased.words(ALPHANUMERIC)
    terms_per_line = terms.counts_in(lowercased.lines())
    line_hashes = ragged.segment_sums(
        ragged.mix_hash(terms.hashes(), ragged.concat_ranges(0, terms_per_line)),
        terms_per_line,
    )
    has_terms = terms_per_line > 0
    line_structs = make_struct_array(
        number=ragged.concat_ranges(0, line_counts)[has_terms].astype(np.int32),
        hash=line_hashes[has_terms].view(np.int64),
        words=words_per_line[has_terms],
    )
    return make_struct_array(
        n_words=word_counts,
        word_chars=texts.count_bytes(NOT_SPACE & UTF8_START_BYTE),
        n_symbols=texts.count_bytes(byte_class(SYMBOLS)),
        n_dup_lines=ragged.segment_sums(is_duplicate_line, line_counts),
        n_repeat_words=ragged.segment_sums(is_repeated_word, word_counts),
        lines=ragged.to_list_array(
            line_structs, ragged.segment_sums(has_terms, line_counts)
        ),
    )
