"""Tests for text statistics against a Python reference, and per-host boilerplate removal."""

import random
import re
from collections import Counter

from ledgerkit.llm.line_frequency import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpora import (
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_clashing_columns,
)

WORD = re.compile(r"[^ \t-\r]+")


def compute_reference_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_case_and_repetitive_rows(
    spark, odd_documents
):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "é#", "\n", "\r\n", "\t", "<| ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    docs = odd_documents.union(
        documents(spark, texts, [f"host {n}" for n in range(150)])
    )
    rows = collect_sorted_by_id(apply_quality_rules(with_clashing_columns(docs)))
    assert len(rows) == 161
    for row in rows:
        expected = compute_reference_statistics(row["text"] or "")
        assert tuple(row[name] for name in STATISTICS) == expected
        assert row["base_failed"] == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert row["kept"] != row["base_failed"] and row["clean_text"] == row["text"]
    assert_other_columns_preserved(rows, "kept", "n_words")


def test_removes_frequent_lines_and_rejects_depleted_documents(spark):
    banner = generate_prose(60, "banner", line_words=60)
    notice = "Accept all cookies"
    notice_variants = [
        notice,
        "ACCEPT  all cookies!",
        " accept, all: cookies\r",
        notice,
    ]
    bodies = [generate_prose(30, seed) for seed in range(5)]
    cases = [
        # Four documents from the same host share a line, exceeding the limit by one.
        *(
            (f"{line}\n{body}\n--\n{line}", "a", f"{body}\n--", True)
            for line, body in zip(notice_variants, bodies)
        ),
        # Three documents are within the limit; repeated lines and duplicate documents count once.
        *((f"{notice}\n{body}\n{notice}", "b", None, True) for body in bodies[:3] * 4),
        # Null hosts form one group. Rows are rejected if the remaining word count or ratio is too low.
        *((f"{banner}\n{body}", None, body, True) for body in bodies[:2]),
        (f"{banner}\nJust four more words", None, "Just four more words", False),
        (
            f"{banner}\n{generate_prose(14, 'few')}",
            None,
            generate_prose(14, "few"),
            False,
        ),
        (
            f"{banner}\n{generate_prose(15, 'few')}",
            None,
            generate_prose(15, "few"),
            True,
        ),
        (banner, None, "", False),
    ]
    texts, hosts, _, _ = zip(*cases)
    rows = collect_sorted_by_id(
        apply_quality_rules(
            documents(spark, texts, hosts), QualityThresholds(min_line_documents=3)
        )
    )
    for row, (text, _, expected_text, expected_kept) in zip(rows, cases, strict=True):
        expected_text = text if expected_text is None else expected_text
        assert (row["clean_text"], row["kept"], row["depleted"]) == (
            expected_text,
            expected_kept,
            not expected_kept,
        )
        assert row["n_removed_words"] == len(text.split()) - len(expected_text.split())


def test_line_frequency_threshold_scales_with_host_size_up_to_maximum(spark):
    hosts = {"small": (10, 4), "medium": (40, 4), "large": (100, 7)}
    cases = [
        (
            "Shared line\n" * (i < n_docs_with_line)
            + generate_prose(12, f"{host} {i}"),
            host,
        )
        for host, (n_docs, n_docs_with_line) in hosts.items()
        for i in range(n_docs)
    ]
    thresholds = QualityThresholds(
        max_line_share=0.1, min_line_documents=1, max_line_documents=6
    )
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, *zip(*cases)), thresholds)
    )
    affected_hosts = [row["source"] for row in rows if row["n_removed_lines"]]
    assert Counter(affected_hosts) == {"small": 4, "large": 7}


def test_empty_input_returns_no_rows(odd_documents):
    assert (
        apply_quality_rules(odd_documents.limit(0))
        .select("kept", "clean_text")
        .collect()
        == []
    )
