"""Alignment, sketches and near-duplicate classes against brute force."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerkit.llm import alignment
from ledgerkit.llm.order_minhash import cluster_near_duplicates
from ledgerkit.llm.order_sketches import TileMembers, OrderMinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    label_connected_components,
    with_clashing_columns,
    words,
)
from tests.support import to_sorted_rows

sequences = st.lists(st.sampled_from([4, 8, 12]), max_size=25)


def edit_distance(first, second):
    row = np.arange(len(second) + 1)
    second = np.array(second, object)
    for item in first:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second != item))
        )
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return int(row[-1])


def apply_random_edits(original, edits, seed):
    rng, result = random.Random(seed), list(original)
    for word in words(edits, seed):
        at = rng.randrange(len(result))
        result[at : at + 1] = rng.choice(([word], [word], [], [word, result[at]]))
    return result


def count_shared_sketches(first, second):
    signatures = OrderMinHash().signatures(
        pa.array([" ".join(first), " ".join(second)])
    )
    return len(set.intersection(*map(set, signatures.field("sketches").to_pylist())))


@settings(deadline=None, max_examples=400)
@given(sequences, sequences, st.integers(0, 15), st.sampled_from([1, 2, 5, 99]))
def test_the_band_gives_the_edit_distance_up_to_its_limit(first, second, limit, size):
    with patch.multiple(alignment, _FIRST_BAND=size, _COLUMNS_PER_WINDOW=size):
        found = alignment.banded_distance(np.array(first), np.array(second), limit)
    distance = edit_distance(first, second)
    assert found == (distance if distance <= limit else None)


def test_long_sequences_are_aligned_through_several_windows_and_bands():
    first = words(5_000, "long")
    first, second = (
        np.array(list(map(hash, text)))
        for text in (first, apply_random_edits(first, 700, 1))
    )
    distance = edit_distance(first, second)
    found = [
        alignment.banded_distance(first, second, limit)
        for limit in (distance - 1, 1_000)
    ]
    assert found == [None, distance]


def test_sketches_notice_order_and_repetition_which_shingle_sets_do_not():
    blocks = [words(200, number) for number in range(8)]
    forwards = sum(blocks, [])
    backwards = sum(reversed(blocks), [])
    assert count_shared_sketches(forwards, [word.upper() for word in forwards]) == 64
    assert (
        count_shared_sketches(forwards, apply_random_edits(forwards, 8, "light")) > 48
    )
    assert count_shared_sketches(forwards, backwards) < 20
    assert count_shared_sketches(blocks[0], blocks[0] * 8) < 8


def test_nearly_all_pairs_above_the_threshold_become_candidates():
    originals = [words(random.Random(n).choice((10, 30, 200)), n) for n in range(300)]
    copies = [
        apply_random_edits(text, len(text) * (10 + n % 11) // 100, n + 900)
        for n, text in enumerate(originals)
    ]
    assert (
        np.mean([count_shared_sketches(*pair) > 0 for pair in zip(originals, copies)])
        > 0.97
    )


def test_the_parity_bound_dismisses_strangers_but_never_a_near_copy():
    method = OrderMinHash()
    original = words(130, "bound")
    texts = [
        *(apply_random_edits(original, edits, edits) for edits in range(0, 60, 3)),
        words(130, "other"),
    ]
    signed = method.signatures(pa.array([" ".join(text) for text in texts])).to_pylist()
    listed = [(n, n, row["n_words"], row["parity"]) for n, row in enumerate(signed)]
    fields = {
        "id": pa.int64(),
        "class": pa.int64(),
        "n_words": pa.int32(),
        "parity": pa.binary(),
    }
    members = TileMembers(pa.array([listed], pa.list_(pa.struct(fields))))
    assert len(set(members.widths)) == 2
    ((probes, targets, bounds),) = method.plausible_pairs(members, members)
    plausible = dict(zip(zip(probes, targets), bounds))
    assert len(texts) - 1 not in probes
    for (i, first), (j, second) in combinations(enumerate(texts), 2):
        if 5 * (distance := edit_distance(first, second)) <= max(
            len(first), len(second)
        ):
            assert plausible[i, j] <= 2 * distance


@pytest.mark.parametrize("tile_size", [6, 1_024])
def test_classes_equal_those_of_aligning_all_pairs(spark, tile_size):
    original = words(50, "family")
    passage = words(30, "passage")
    tie = words(50, "tie")
    texts = [apply_random_edits(original, n % 6, n) for n in range(40)]
    texts += [passage + words(3 + n, n) for n in range(20)]
    texts += [
        tie,
        tie[:40] + words(10, "x"),
        words(11, "y") + tie[11:],
        tie[25:] + tie[:25],
    ]
    texts.append(words(60, "drifting"))
    for step in range(6):
        texts.append(apply_random_edits(texts[-1], 6, f"step {step}"))
    random.Random(4).shuffle(texts)

    links = [
        (i, j)
        for (i, first), (j, second) in combinations(enumerate(texts), 2)
        if 5 * edit_distance(first, second) <= max(len(first), len(second))
    ]
    docs = documents(spark, [" ".join(text) for text in texts])
    classes = label_connected_components(len(texts), links)
    expected = [(n, lowest, n == lowest) for n, lowest in enumerate(classes)]
    assert (
        to_sorted_rows(cluster_near_duplicates(docs, tile_size=tile_size)) == expected
    )


def test_odd_rows_get_classes(spark, odd_documents):
    long_copy = documents(
        spark, [" ".join(apply_random_edits(EDGE_CASE_TEXTS[7].split(), 300, "long"))]
    )
    docs = odd_documents.union(long_copy.withColumn("doc_id", long_copy["doc_id"] + 20))
    rows = collect_sorted_by_id(cluster_near_duplicates(with_clashing_columns(docs)))
    assert [row["class_id"] for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 7, None]
    assert [row["doc_id"] for row in rows if not row["kept"]] == [1, 2, 20]


def test_an_empty_table_has_no_classes(odd_documents):
    assert cluster_near_duplicates(odd_documents.limit(0)).collect() == []
