"""Tests for the line CRF: inference against brute-force enumeration, and holdout accuracy."""

import zlib
from itertools import product

import numpy as np
import pytest

from ledgerkit.llm.line_crf import forward_backward, train_line_crf
from ledgerkit.llm.queries import IS_HOLDOUT, document_quality
from tests.llm.corpora import (
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(corpus):
    docs, labels = corpus
    return train_line_crf(docs, labels.filter(f"NOT {IS_HOLDOUT}"))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    counts = np.array([1, 6, 0, 2, 5])
    potentials = rng.normal(0, 3, counts.sum())
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain in np.split(potentials, np.cumsum(counts[counts > 0]))[:-1]:
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )

    actual = forward_backward(potentials, transitions, counts)
    assert all(map(np.allclose, actual, (marginals, transition_counts, log_partition)))


def test_long_chains_with_extreme_potentials_are_numerically_stable():
    potentials = np.tile([900.0, -900.0], 50_000)
    marginals, _, log_partition = forward_backward(
        potentials, np.eye(2) * 6, np.array([100_000])
    )
    assert np.allclose(marginals, potentials > 0) and np.isfinite(log_partition)


def test_predicts_holdout_documents_without_label_leakage(
    spark, data_dir, corpus, model
):
    rows = collect_sorted_by_id(document_quality(spark, data_dir))
    true_labels = dict(corpus[1].drop("toxic").collect())
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    for label in (0, 1):
        holdout_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in holdout_rows]) >= 0.9
    text_only_rows = collect_sorted_by_id(
        model.score(corpus[0].select("doc_id", "text"))
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [row["score"] for row in text_only_rows]
    )


def test_mixed_document_score_is_weighted_by_line_length(spark, corpus, model):
    labelled_df = (
        corpus[0].join(corpus[1], "doc_id").filter("n_chars BETWEEN 1500 AND 4000")
    )
    texts = dict(labelled_df.groupBy("quality").agg({"text": "max"}).collect())
    text = f"{texts[1]}\n\n{texts[0]}"
    (row,) = collect_sorted_by_id(model.score(documents(spark, [text])))
    labels = row["line_labels"]
    lines = text.split("\n")
    lengths = [len(lines[label["line"]]) for label in labels]
    assert len(labels) == len(lines) - 1
    assert row["score"] == pytest.approx(
        np.average([x["p_good"] for x in labels], weights=lengths)
    )
    assert row["score"] == pytest.approx(len(texts[1]) / len(text), abs=0.15)


def test_scores_edge_case_rows(model, odd_documents):
    rows = collect_sorted_by_id(model.score(with_clashing_columns(odd_documents)))
    assert [(row["score"], row["line_labels"]) for row in rows[:3] + rows[-1:]] == [
        (0, [])
    ] * 4
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len(rows[7]["line_labels"]) == 3_000
    assert rows[-3]["score"] == pytest.approx(rows[-2]["score"])
    assert_other_columns_preserved(rows, "score")
    assert model.score(odd_documents.limit(0)).collect() == []


def test_line_probabilities_are_uniform_without_valid_labels(odd_documents):
    labels = odd_documents.selectExpr("doc_id", "if(doc_id > 4, 7, NULL) AS quality")
    rows = collect_sorted_by_id(
        train_line_crf(odd_documents, labels).score(odd_documents)
    )
    assert {round(row["score"], 9) for row in rows} == {0, 0.5}
