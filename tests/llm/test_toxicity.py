"""Tests for the classifier chain on holdout documents and synthetic categories with nonsense words."""

import numpy as np
import pytest

from ledgerkit.llm import toxicity
from ledgerkit.llm.corpus import read_table
from ledgerkit.session import local_frame
from tests.llm.corpora import (
    assert_other_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def chain(corpus):
    docs, labels = corpus
    return toxicity.train_chain(docs, labels.filter("doc_id % 4 != 0"))


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", t) for t in ("documents", "labels")
    )
    chain = toxicity.train_chain(docs, labels.filter("doc_id % 5 != 0"))
    rows = collect_sorted_by_id(
        chain.score(docs.join(labels.filter("doc_id % 5 = 0"), "doc_id"))
    )
    assert list(chain.links) == ["insult", "degradation", "toxic"]
    assert np.mean([row["flagged"] for row in rows if row["toxic"]]) > 0.85
    assert np.mean([row["flagged"] for row in rows if not row["toxic"]]) < 0.02


def test_downstream_classifiers_use_upstream_probabilities(spark):
    is_rude, is_menacing = ([n % step == 0 for n in range(300)] for step in (5, 7))
    texts = [
        generate_prose(30, n) + " Blorft!" * is_rude[n] + " xixxle" * is_menacing[n]
        for n in range(300)
    ]
    label_rows = [
        (n, int(is_rude[n]), int(is_menacing[n]), int(is_rude[n] or is_menacing[n]))
        for n in range(300)
    ]
    labels = local_frame(
        spark, label_rows, "doc_id long, rude int, menacing int, toxic int"
    )
    chain = toxicity.train_chain(
        documents(spark, texts), labels, labels.columns[1:], seeds={}
    )
    assert [len(classifier.earlier_weights) for classifier in chain.links.values()] == [
        0,
        1,
        2,
    ]
    assert (chain.links["toxic"].earlier_weights > 0.5).all()

    unseen_texts = [
        "so blorftish",
        generate_prose(5_000, "padding") + " XIXXLE",
        generate_prose(5_000, "clean"),
    ]
    rows = collect_sorted_by_id(chain.score(documents(spark, unseen_texts)))
    actual = [
        (row["p_rude"] > 0.3, row["p_menacing"] > 0.3, row["flagged"]) for row in rows
    ]
    assert actual == [(True, False, True), (False, True, True), (False, False, False)]


def test_out_of_fold_predictions_have_no_label_leakage():
    fold_ids = np.arange(200) % 4
    labels = ((fold_ids == 0) & (np.arange(200) < 80)).astype(float)
    positives = np.flatnonzero(labels)
    terms = toxicity.TermMatrix(positives, 0 * positives, np.ones_like(positives))
    upstream_probs = np.empty((200, 0))
    classifier = toxicity.fit_classifier(
        terms, upstream_probs, labels, fold_ids >= 0, 0.03
    )
    assert (classifier.log_odds(terms, upstream_probs)[positives] > 0).all()
    assert (
        toxicity.predict_out_of_fold(terms, upstream_probs, labels, fold_ids, 0.03)[
            positives
        ]
        < 0.01
    ).all()


def test_insult_score_increases_with_term_frequency_and_saturates(spark, chain):
    rows = collect_sorted_by_id(
        chain.score(documents(spark, ["idiot " * n for n in (0, 1, 2, 5_000)]))
    )
    baseline, once, twice, saturated = (
        np.log(row["p_insult"] / (1 - row["p_insult"])) for row in rows
    )
    assert (
        baseline
        < once
        < twice
        < saturated
        < baseline + toxicity.SATURATION * (once - baseline)
    )


def test_unicode_punctuation_and_emoji_do_not_affect_scores(spark, chain):
    texts = [
        "you stupid idiot",
        "you “stupid” «idiot»",
        "you\u00a0stupid—idiot…",
        "😀stupid😀idiot",
    ]
    rows = collect_sorted_by_id(chain.score(documents(spark, texts)))
    assert {(row["p_toxic"], row["flagged"]) for row in rows} == {
        (rows[0]["p_toxic"], True)
    }


def test_edge_case_rows_are_not_flagged(chain, odd_documents):
    rows = collect_sorted_by_id(chain.score(with_clashing_columns(odd_documents)))
    assert [row["flagged"] for row in rows] == [False] * 11
    assert rows[0]["p_toxic"] == rows[1]["p_toxic"] == rows[3]["p_toxic"]
    assert_other_columns_preserved(rows, "flagged")
    assert chain.score(odd_documents.limit(0)).collect() == []


def test_chain_without_valid_labels_flags_no_rows(odd_documents):
    chain = toxicity.train_chain(
        odd_documents, odd_documents.selectExpr("doc_id", "NULL AS toxic")
    )
    assert not any(
        row["flagged"] for row in collect_sorted_by_id(chain.score(odd_documents))
    )
