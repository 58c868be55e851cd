"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its potential is linear in its own features and those of the
previous and next lines, and transition weights couple adjacent labels (Lafferty, McCallum and
Pereira, 2001). A document's quality score is the expected fraction of its characters in good lines.

Scoring takes one pass with no shuffle. Training collects line features from a bounded sample.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerkit.llm import ragged
from ledgerkit.llm.columns import (
    make_struct_array,
    as_valid_text,
    apply_arrow_udf,
    with_struct_fields,
)
from ledgerkit.llm.training import sample_labelled_texts, minimize
from ledgerkit.llm.words import (
    ALPHANUMERIC,
    UTF8_START_BYTE,
    Spans,
    byte_class,
    in_repeated_window,
)

FEATURE_COUNT = 12
_CAPITAL = byte_class(string.ascii_uppercase)
_DIGIT = byte_class(string.digits)
_PUNCTUATION = byte_class("\"'(),-.:;?")
_SYMBOL = byte_class(string.punctuation) & ~_PUNCTUATION
_SENTENCE_END = byte_class(".?!")
_SCORE_SCHEMA = (
    "score double, line_labels array<struct<line int, p_good double, good boolean>>"
)


@dataclass(frozen=True)
class LineCrf:
    """CRF with feature ``weights`` for the good label and log ``transitions[previous, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``line_labels`` (marginal probabilities of non-blank lines).

        Line numbers are zero-based. Null, empty or blank text has no labels and scores 0. Rows are
        scored independently, so duplicates are preserved and get the same score. A line is labelled
        good if its marginal is at least 0.5. Long texts are not truncated, output columns overwrite
        existing columns of the same name, and empty input gives empty output.
        """
        return with_struct_fields(
            docs,
            apply_arrow_udf(
                self._score_texts, _SCORE_SCHEMA, as_valid_text(text_column)
            ),
        )

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        lines = _LineFeatures.of(texts)
        potentials = (
            _with_neighbour_features(lines.features, lines.counts) @ self.weights
        )
        p_good, _, _ = forward_backward(potentials, self.transitions, lines.counts)
        good_chars = ragged.segment_sums(p_good * lines.chars, lines.counts)
        score = good_chars / np.maximum(
            ragged.segment_sums(lines.chars, lines.counts), 1
        )
        labels = make_struct_array(
            line=lines.numbers.astype(np.int32), p_good=p_good, good=p_good >= 0.5
        )
        return make_struct_array(
            score=score.clip(0, 1),
            line_labels=ragged.to_list_array(labels, lines.counts),
        )


def train_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_rows: int = 5_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LineCrf:
    """Fit the CRF by L2-regularized maximum likelihood on at most ``max_rows`` labelled documents.

    Lines inherit their document's label (1 = good). Documents are concatenated in pairs so that the
    training data includes transitions between good and bad lines. Labels other than 0 and 1 are
    ignored. With no valid labels, the model predicts a probability of 0.5 for every line.
    """
    sample_df = sample_labelled_texts(
        docs, labels, [label_column], max_rows, id_column, text_column
    )
    features_expr = apply_arrow_udf(
        _extract_feature_lists, "array<float>", as_valid_text("text")
    ).alias("features")
    table = sample_df.selectExpr("xxhash64(id) AS turn", "labels[0] AS label", "text")
    table = table.select("turn", "label", features_expr).toArrow().sort_by("turn")

    feature_lists = table["features"].combine_chunks()
    line_counts = feature_lists.value_lengths().to_numpy() // FEATURE_COUNT
    line_labels = np.repeat(table["label"].to_numpy(), line_counts).astype(np.int64)
    chain_lengths = (
        np.pad(line_counts, (0, len(line_counts) % 2)).reshape(-1, 2).sum(axis=1)
    )
    features = feature_lists.flatten().to_numpy().reshape(-1, FEATURE_COUNT)
    return _fit(
        _with_neighbour_features(features, chain_lengths),
        line_labels,
        chain_lengths,
        penalty,
    )


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward inference on a batch of chains, given the log potentials of label 1.

    Returns each line's marginal probability of label 1, the expected transition counts, and the sum
    of the log partition functions.
    """
    if not len(potentials):
        return potentials, np.zeros((2, 2)), 0.0
    log_scale = np.maximum(potentials, 0)
    emissions = np.exp(np.stack((-log_scale, potentials - log_scale)))
    has_previous = ragged.concat_ranges(0, chain_lengths) > 0
    # The step matrix for a chain's first line has identical rows, which keeps chains independent.
    steps = np.where(has_previous, np.exp(transitions)[:, :, None], 1.0) * emissions
    uniform = np.full((2, 1), 0.5)
    forward = _prefix_products(steps).sum(axis=0)
    backward = _prefix_products(steps.transpose(1, 0, 2)[:, :, ::-1]).sum(axis=0)[
        :, ::-1
    ]

    forward_scores = np.hstack((uniform, forward[:, :-1]))[:, None] * steps
    joint = forward_scores * np.hstack((backward[:, 1:], uniform))
    joint /= joint.sum(axis=(0, 1))
    log_partition = np.log(forward_scores.sum(axis=(0, 1))).sum() + log_scale.sum()
    return joint[:, 1].sum(axis=0), joint @ has_previous, log_partition


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return prefix products of 2 x 2 matrices along the last axis, each normalized to sum to 1.

    Multiplying adjacent pairs halves the input, so a million lines need only 20 vectorized steps.
    """

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        return product / product.sum(axis=(0, 1))

    count = matrices.shape[-1]
    products = np.empty(matrices.shape)
    products[..., 0] = matrices[..., 0] / matrices[..., 0].sum()
    if count > 1:
        products[..., 1::2] = _prefix_products(
            multiply(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = multiply(products[..., 1:-1:2], matrices[..., 2::2])
    return products


def _fit(
    features: np.ndarray, labels: np.ndarray, chain_lengths: np.ndarray, penalty: float
) -> LineCrf:
    if not len(labels):
        return LineCrf(np.zeros(features.shape[1]), np.zeros((2, 2)))
    # Standardize so that one penalty suits all features. The last column is the intercept.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    mean[-1], std[-1] = 0, 1
    features = (features - mean) / std
    transition_ends = np.flatnonzero(ragged.concat_ranges(0, chain_lengths))
    observed = np.bincount(
        2 * labels[transition_ends - 1] + labels[transition_ends], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = features @ params[4:]
        transitions = params[:4]
        p_good, expected, log_z = forward_backward(
            potentials, transitions.reshape(2, 2), chain_lengths
        )
        loss = (
            log_z
            - potentials @ labels
            - transitions @ observed
            + penalty / 2 * params @ params
        )
        gradient = np.concatenate(
            (expected.ravel() - observed, (p_good - labels) @ features)
        )
        return loss, gradient + penalty * params

    params = minimize(objective, np.zeros(4 + features.shape[1]))
    weights = params[4:] / std
    weights[-1] -= weights @ mean
    return LineCrf(weights, params[:4].reshape(2, 2))


@dataclass(frozen=True)
class _LineFeatures:
    """Features, lengths and line numbers of non-blank lines, plus their count per text."""

    features: np.ndarray
    chars: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> _LineFeatures:
        texts = Spans.of_texts(strings)
        words, lines = texts.words(), texts.lines()
        line_numbers, word_counts = ragged.concat_ranges(
            0, lines.counts_in(texts)
        ), words.counts_in(lines)
        has_words = word_counts > 0
        lines, line_numbers, word_counts = (
            lines[has_words],
            line_numbers[has_words],
            word_counts[has_words],
        )
        char_counts = lines.count_bytes(UTF8_START_BYTE)
        hashes = words.hashes()
        word_offsets = ragged.offsets(word_counts)

        repeats_previous = hashes == np.roll(hashes, 1)
        repeats_previous[word_offsets[:-1]] = False
        word_flags = (
            repeats_previous,
            in_repeated_window(hashes, words.counts_in(texts), 3),
            words.lengths <= 3,
            ~ALPHANUMERIC[texts.data[words.starts]],
        )
        byte_classes = (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)
        features = np.column_stack(
            (
                *(
                    ragged.segment_sums(flag, word_counts) / word_counts
                    for flag in word_flags
                ),
                *(
                    np.sqrt(lines.count_bytes(byte_mask) / char_counts)
                    for byte_mask in byte_classes
                ),
                np.log(word_counts).clip(max=6),
                np.log(char_counts / word_counts).clip(max=3),
                _CAPITAL[texts.data[words.starts[word_offsets[:-1]]]],
                _SENTENCE_END[texts.data[words.ends[word_offsets[1:] - 1] - 1]],
            )
        )
        return cls(
            features.astype(np.float32),
            char_counts,
            line_numbers,
            lines.counts_in(texts),
        )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    lines = _LineFeatures.of(texts)
    return ragged.to_list_array(lines.features.ravel(), lines.counts * FEATURE_COUNT)


def _with_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features and an intercept term to each line's features.

    At chain boundaries, the line's own features replace those of the missing neighbour.
    """
    index = np.arange(len(features))
    position = ragged.concat_ranges(0, chain_lengths)
    prev_index = index - (position > 0)
    next_index = index + (position < np.repeat(chain_lengths, chain_lengths) - 1)
    return np.hstack(
        (features, features[prev_index], features[next_index], np.ones((len(index), 1)))
    )
