"""Tests for bucket boundaries against brute force, and packing without token loss or duplication."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerkit.llm.packing import find_optimal_boundaries, pack_batches
from ledgerkit.session import local_frame
from tests.llm.corpora import with_clashing_columns
from tests.support import to_sorted_rows

COLUMNS = "doc_id long, token_ids array<int>"
histograms = st.dictionaries(
    st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9
)


@settings(deadline=None)
@given(histograms, st.integers(1, 5))
def test_boundaries_minimize_padding(histogram, max_buckets):
    def total_padded_length(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    candidates = combinations(histogram, min(max_buckets, len(histogram)) - 1)
    actual = find_optimal_boundaries(histogram, max_buckets)
    assert actual == sorted(set(actual)) and len(actual) <= max_buckets
    assert total_padded_length(actual) == min(
        total_padded_length([*inner, max(histogram)]) for inner in candidates
    )


def test_batches_contain_each_token_once_and_fill_token_budget(spark):
    rng = random.Random(3)
    lengths = [7] * 150 + [rng.randint(1, 90) for _ in range(300)] + [32, 64, 65, 5_000]
    encoded = [
        (doc_id, rng.choices(range(99), k=length))
        for doc_id, length in enumerate(lengths)
    ]
    docs = local_frame(spark, encoded, COLUMNS)
    options = {"max_length": 32, "token_budget": 100, "max_buckets": 4}
    packed_df = pack_batches(docs, **options)

    tokens_by_doc = defaultdict(list)
    slots_by_batch = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert len(row.token_ids) == row.n_tokens <= row.padded_length <= 32
        tokens_by_doc[row.doc_id] += row.token_ids
        slots_by_batch[row.batch_id, row.bucket, row.padded_length].append(row.slot)
    assert tokens_by_doc == dict(encoded)
    assert [batch_id for batch_id, _, _ in sorted(slots_by_batch)] == list(
        range(len(slots_by_batch))
    )
    last_batch_by_bucket = {
        bucket: batch_id for batch_id, bucket, _ in sorted(slots_by_batch)
    }
    assert sorted(last_batch_by_bucket) == [0, 1, 2, 3]
    for (batch_id, bucket, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 100
        assert len(slots) == 100 // length or batch_id == last_batch_by_bucket[bucket]
    assert to_sorted_rows(
        pack_batches(docs.repartition(3), **options)
    ) == to_sorted_rows(packed_df)


def test_preserves_empty_duplicate_and_null_id_documents(spark):
    edge_case_df = local_frame(
        spark, [(1, None), (2, []), *[(3, [5, 6])] * 2, (None, [7, 8])], COLUMNS
    )
    rows = to_sorted_rows(pack_batches(with_clashing_columns(edge_case_df)))
    assert rows[1:3] == [
        (doc_id, 0, 0, None, None, None, None, []) for doc_id in (1, 2)
    ]
    assert sorted(row[5:7] for row in rows if row[2]) == [(0, 0), (0, 1), (0, 2)]
    assert pack_batches(edge_case_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "ids", [[0, 32_767, 32_768, None, 65_535], [65_536], [-1, 5], [1 << 40]]
)
def test_preserves_values_and_type_for_token_ids_of_any_size(spark, ids):
    packed_df = pack_batches(
        local_frame(spark, [(1, ids)], "doc_id long, token_ids array<long>")
    )
    assert dict(packed_df.dtypes)["token_ids"] == "array<bigint>"
    assert packed_df.first().token_ids == ids


@pytest.mark.parametrize(("id_bytes", "highest"), [(2, 65_535), (4, 200_000)])
def test_binary_and_array_ids_produce_same_sequences_and_buckets(
    spark, id_bytes, highest
):
    rng = random.Random(4)
    sequences = [
        [highest, *rng.choices(range(highest), k=n)] for n in (0, 6, 7, 8, 15, 16, 300)
    ]
    array_rows = list(enumerate([*sequences, sequences[0], [], None]))
    binary_rows = [
        (
            n,
            (
                ids
                if ids is None
                else b"".join(id_.to_bytes(id_bytes, "little") for id_ in ids)
            ),
        )
        for n, ids in array_rows
    ]
    options = {"max_length": 8, "token_budget": 20, "max_buckets": 2}
    array_df = pack_batches(local_frame(spark, array_rows, COLUMNS), **options)
    binary_df = local_frame(spark, binary_rows, "doc_id long, token_ids binary")
    binary_df = pack_batches(binary_df, id_bytes=id_bytes, **options)
    assert binary_df.dtypes == array_df.dtypes
    assert to_sorted_rows(binary_df.drop("batch_id", "slot")) == to_sorted_rows(
        array_df.drop("batch_id", "slot")
    )
    assert to_sorted_rows(binary_df["batch_id", "slot"]) == to_sorted_rows(
        array_df["batch_id", "slot"]
    )


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="whole sequence"):
        pack_batches(local_frame(spark, [], COLUMNS), max_length=10, token_budget=9)
