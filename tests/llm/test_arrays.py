"""Test the array helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerkit.llm import ragged
from ledgerkit.llm.training import minimize
from ledgerkit.llm.words import Spans

pairs = st.tuples(st.integers(0, 40), st.integers(0, 40))


@settings(deadline=None)
@given(st.dictionaries(pairs, st.integers(0, 99)), st.lists(pairs, min_size=1))
def test_pair_hash_table_lookups_match_dict(entries, keys):
    table = ragged.PairHashTable(entries, -1)
    keys = [*keys, *entries]
    assert table.get(*np.array(keys).T).tolist() == [
        entries.get(pair, -1) for pair in keys
    ]
    assert table.as_dict() == entries


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3)), min_size=1))
def test_occurrences_are_counted_within_each_sequence(sequences):
    flat = np.array([item for sequence in sequences for item in sequence], np.uint64)
    lengths = np.array([len(sequence) for sequence in sequences])
    prior_counts = [
        items[:i].count(item) for items in sequences for i, item in enumerate(items)
    ]
    is_repeated = [items.count(item) > 1 for items in sequences for item in items]
    assert ragged.count_prior_occurrences(flat, lengths).tolist() == prior_counts
    assert ragged.repeated(flat, lengths).tolist() == is_repeated


@settings(deadline=None)
@given(st.lists(st.text("aaaaaaaaaaaaaaé\x00 \n\t ", max_size=60), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    spans = Spans.of_texts(pa.array(["skipped", *texts])[1:])
    actual = spans.words()
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert actual.counts_in(spans).tolist() == [len(words) for words in expected]
    assert spans.lines().counts_in(spans).tolist() == [
        text.count("\n") + 1 for text in texts
    ]
    flat = [word for words in expected for word in words]
    hashes = actual.hashes().tolist()
    assert len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes)))


def test_batch_slices_respect_size_limit_unless_single_item_exceeds_it():
    batches = ragged.batch_slices(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    target = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(point):
        return scales @ (point - target) ** 2, 2 * scales * (point - target)

    assert np.allclose(
        minimize(loss_and_gradient, np.zeros(3), tolerance=1e-12), target, atol=1e-4
    )
