"""Toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each classifier is a logistic regression on the words and word stems in a text, and on the
probabilities predicted by the preceding classifiers. Training uses out-of-fold probabilities, so
each classifier learns how reliable its predecessors are on unseen texts.

Weights are non-negative, so padding abuse with harmless text does not lower its score. Term
frequency saturates, which limits the effect of repetition. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm import ragged
from ledgerkit.llm.columns import (
    make_struct_array,
    as_valid_text,
    apply_arrow_udf,
    with_struct_fields,
)
from ledgerkit.llm.training import sample_labelled_texts, log_loss, minimize, sigmoid
from ledgerkit.llm.words import ALPHANUMERIC, Spans
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.stages import StagingArea

# Seed words that assign a category to a text already labelled as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
STEM_BYTES = range(4, 9)
# Feature selection: a term must be MIN_LIFT times as common in the category as elsewhere and have
# a G statistic of at least MIN_EVIDENCE, which about one term in ten thousand reaches by chance.
MIN_LIFT, MIN_EVIDENCE = 8.0, 15.0
# Upper bound on a repeated term's feature value, where a single occurrence is 1.
SATURATION = 3.0
_UNTRAINED_LOG_ODDS = -6.0
_FILTER_BITS = 20
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_TERM_COUNTS = "array<struct<term long, count long>>"


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term count matrix in coordinate (COO) format."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @cached_property
    def strength(self) -> np.ndarray:
        """Saturated term frequencies, as in BM25: 1 for one occurrence, then diminishing gains."""
        return SATURATION * self.count / (self.count + SATURATION - 1)


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression model for one category."""

    bias: float
    term_weights: np.ndarray
    earlier_weights: np.ndarray

    def log_odds(self, terms: TermMatrix, prev_probs: np.ndarray) -> np.ndarray:
        weighted = self.term_weights[terms.term] * terms.strength
        term_scores = np.bincount(terms.text, weighted, len(prev_probs))
        return self.bias + term_scores + prev_probs @ self.earlier_weights


@dataclass(frozen=True)
class ClassifierChain:
    """A vocabulary of sorted term hashes and one classifier per category, in chain order."""

    vocabulary: np.ndarray
    links: Mapping[str, CategoryClassifier]

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text_column: str = "text"
    ) -> DataFrame:
        """Add a ``p_<category>`` probability column per classifier and a ``flagged`` column.

        A row is flagged if its last probability is strictly greater than ``threshold``. A null or
        empty text scores the same as any text without a vocabulary term. Rows are scored
        independently, so duplicates are kept and get equal results. Long texts are not truncated,
        existing columns with the same names are replaced, and empty input gives empty output.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            terms = _build_term_matrix(texts, self.vocabulary)
            probs = np.empty((len(texts), 0))
            for model in self.links.values():
                probs = np.column_stack((probs, sigmoid(model.log_odds(terms, probs))))
            return make_struct_array(
                **dict(zip(names, probs.T)), flagged=probs[:, -1] > threshold
            )

        names = [f"p_{category}" for category in self.links]
        schema = "".join(f"`{name}` double, " for name in names) + "flagged boolean"
        return with_struct_fields(
            docs, apply_arrow_udf(score_texts, schema, as_valid_text(text_column))
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    *,
    max_rows: int = 20_000,
    max_terms: int = 16_384,
    folds: int = 4,
    penalty: float = 0.03,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_rows`` labelled documents and ``max_terms`` terms.

    The categories are the keys of ``seeds`` followed by ``label_columns``, the last of which is
    the overall label. Seeds provide weak labels for corpora that have only that label: a toxic
    text with a seed word is a positive example of the word's category. Pass empty ``seeds`` if the
    categories are already labelled.

    Rows with a label other than 0 or 1 are ignored. A category without positive examples gets a
    small constant probability, so a chain trained without toxic texts flags nothing.
    """
    sample = sample_labelled_texts(
        docs, labels, label_columns, max_rows, id_column, text_column
    )
    for words in reversed(list(seeds.values())):
        has_seed_word = F.col("text").rlike(
            "(?iu)\\b(?:\\Q" + "\\E|\\Q".join(words) + "\\E)\\b"
        )
        weak_label = (F.element_at("labels", -1) == 1) & has_seed_word
        sample = sample.withColumn(
            "labels", F.array_prepend("labels", weak_label.cast("double"))
        )

    def count_terms(texts: pa.Array) -> pa.Array:
        matrix = _build_term_matrix(texts, vocabulary)
        term_counts = make_struct_array(term=matrix.term, count=matrix.count)
        return ragged.to_list_array(
            term_counts, np.bincount(matrix.text, minlength=len(texts))
        )

    with StagingArea(docs.sparkSession) as staging:
        sample = staging.write(sample)
        vocabulary = _build_vocabulary(sample, max_terms)
        # Assign folds by text hash so that duplicate texts cannot leak across folds.
        table = (
            sample.select(
                F.xxhash64("text").alias("turn"),
                "labels",
                apply_arrow_udf(count_terms, _TERM_COUNTS, F.col("text")).alias(
                    "terms"
                ),
            )
            .toArrow()
            .sort_by("turn")
        )

    categories = [*seeds, *label_columns]
    term_lists = table["terms"].combine_chunks()
    term_ids, counts = (field.to_numpy() for field in term_lists.flatten().flatten())
    terms = TermMatrix(
        ragged.parent_indices(term_lists.value_lengths().to_numpy()), term_ids, counts
    )
    targets = (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
    )
    fold_ids = table["turn"].to_numpy() % folds
    prev_probs = np.empty((len(table), 0))
    models = {}
    for category, y_true in zip(categories, targets.T, strict=True):
        models[category] = fit_classifier(
            terms, prev_probs, y_true, fold_ids >= 0, penalty
        )
        if category != categories[-1]:
            oof_probs = predict_out_of_fold(
                terms, prev_probs, y_true, fold_ids, penalty
            )
            prev_probs = np.column_stack((prev_probs, oof_probs))
    return ClassifierChain(vocabulary, models)


def predict_out_of_fold(
    terms: TermMatrix,
    prev_probs: np.ndarray,
    y_true: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each text's probability with a model fitted on the other folds."""
    probs = np.zeros(len(y_true))
    for holdout_mask in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        model = fit_classifier(terms, prev_probs, y_true, ~holdout_mask, penalty)
        probs[holdout_mask] = sigmoid(model.log_odds(terms, prev_probs))[holdout_mask]
    return probs


def fit_classifier(
    terms: TermMatrix,
    prev_probs: np.ndarray,
    y_true: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> CategoryClassifier:
    """Fit a logistic regression with an L2 penalty on the texts selected by ``train_mask``.

    The optimiser works on the square roots of the weights, which keeps the weights non-negative.
    """
    term_mask = _select_informative_terms(terms, y_true, train_mask)
    entry_mask = term_mask[terms.term]
    features = TermMatrix(
        terms.text[entry_mask],
        (np.cumsum(term_mask) - 1)[terms.term[entry_mask]],
        terms.count[entry_mask],
    )
    n_terms = int(term_mask.sum())
    weights = np.zeros(len(term_mask))
    if not y_true[train_mask].any():
        return CategoryClassifier(
            _UNTRAINED_LOG_ODDS, weights, np.zeros(prev_probs.shape[1])
        )

    def build_model(params: np.ndarray) -> CategoryClassifier:
        return CategoryClassifier(
            params[-1], params[:n_terms] ** 2, params[n_terms:-1] ** 2
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = log_loss(
            build_model(params).log_odds(features, prev_probs), y_true
        )
        logit_grad = logit_grad * train_mask
        roots = params[:-1]
        term_grad = np.bincount(
            features.term, logit_grad[features.text] * features.strength, n_terms
        )
        weight_grad = np.concatenate((term_grad, logit_grad @ prev_probs))
        root_grad = 2 * roots * (weight_grad + 2 * penalty * roots**2)
        return loss @ train_mask + penalty * (roots**4).sum(), np.append(
            root_grad, logit_grad.sum()
        )

    model = build_model(
        minimize(objective, np.append(np.full(n_terms + prev_probs.shape[1], 0.5), 0.0))
    )
    weights[term_mask] = model.term_weights
    return CategoryClassifier(model.bias, weights, model.earlier_weights)


def _select_informative_terms(
    terms: TermMatrix, y_true: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms significantly overrepresented in positive training texts."""
    class_masks = (train_mask & (y_true == 1), train_mask & (y_true == 0))
    counts = np.array(
        [np.bincount(terms.term, mask[terms.text]) for mask in class_masks]
    )
    priors = np.array([[mask.sum() + 0.5] for mask in class_masks]) / (
        train_mask.sum() + 1
    )
    ratios = (counts + priors) / ((counts.sum(axis=0) + 1) * priors)
    g_statistic = 2 * (counts * np.log(ratios)).sum(axis=0)
    return (ratios[0] >= MIN_LIFT * ratios[1]) & (g_statistic >= MIN_EVIDENCE)


def _build_vocabulary(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Build a broad candidate vocabulary in Spark; each model selects its own features from it."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        text_ids, hashes = _extract_terms(texts)
        _, unique_indices = np.unique(
            ragged.mix_hash(hashes, text_ids), return_index=True
        )
        unique_indices = unique_indices[np.argsort(text_ids[unique_indices])]
        counts = np.bincount(text_ids[unique_indices], minlength=len(texts))
        return ragged.to_list_array(hashes[unique_indices].view(np.int64), counts)

    doc_terms = sample.select(
        F.expr("array_max(labels) = 1").alias("abusive"),
        apply_arrow_udf(extract_distinct_terms, "array<long>", F.col("text")).alias(
            "terms"
        ),
    )
    exploded = doc_terms.selectExpr("abusive", "explode(terms) AS term")
    doc_freqs = summarize(
        exploded, ["term"], "count_if(abusive) AS inside", "count(*) AS texts"
    )
    ranked = doc_freqs.filter("inside >= 2").orderBy(
        F.expr("inside / (texts + 5)").desc(), "term"
    )
    top_terms = ranked.select("term").limit(max_terms).toArrow()["term"].to_numpy()
    return np.sort(top_terms.view(np.uint64))


def _extract_terms(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lower-cased word and of longer words' stems."""
    normalized = pc.replace_substring_regex(strings, _NON_ASCII_SEPARATOR, " ")
    texts = Spans.of_texts(normalized, lower_case=True)
    words = texts.words(ALPHANUMERIC)
    text_ids = [ragged.parent_indices(words.counts_in(texts))]
    hashes = [words.hashes()]
    for length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= length)
        text_ids.append(text_ids[0][word_indices])
        hashes.append(~words[word_indices].prefixes(length).hashes())
    return np.concatenate(text_ids), np.concatenate(hashes)


def _build_term_matrix(texts: pa.Array, vocabulary: np.ndarray) -> TermMatrix:
    text_ids, hashes = _extract_terms(texts)
    # Prefilter on the leading hash bits to discard nearly all words before the slower exact search.
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    shift = np.uint64(64 - _FILTER_BITS)
    prefilter[vocabulary >> shift] = True
    candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
    term_ids = np.searchsorted(vocabulary[:-1], hashes[candidates])
    is_match = vocabulary[term_ids] == hashes[candidates]
    pairs, counts = np.unique(
        text_ids[candidates[is_match]] << 32 | term_ids[is_match], return_counts=True
    )
    return TermMatrix(pairs >> 32, pairs & 0xFFFFFFFF, counts)
