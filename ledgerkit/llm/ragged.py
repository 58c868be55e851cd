"""Ragged NumPy arrays: many sequences as one flat array plus a count per sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)``; a start of 0 gives per-sequence indices."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning zero for empty ones. For booleans, count the true values."""
    totals = np.zeros(
        len(counts), np.int64 if values.dtype.kind in "bi" else values.dtype
    )
    non_empty = counts > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets(counts)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets(counts), pa.int32()), pa.array(values)
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive bounds as a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and lengths of Arrow strings or binaries, which must be non-null."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return data, np.diff(bounds) // data.itemsize


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix_hash(values: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each unsigned value combined with its integer salt."""
    mixed = values + salt.astype(np.uint64) * GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def count_prior_occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element's hash within its sequence."""
    order, is_run_start = _sort_into_runs(hashes, counts, "stable")
    positions = np.arange(len(order))
    prior_counts = np.empty(len(order), np.int64)
    prior_counts[order] = positions - np.maximum.accumulate(
        positions * is_run_start[:-1]
    )
    return prior_counts


def repeated(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose hash occurs more than once within their sequence."""
    order, is_run_start = _sort_into_runs(hashes, counts, "quicksort")
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~(is_run_start[:-1] & is_run_start[1:])
    return is_duplicate


def _sort_into_runs(
    hashes: np.ndarray, counts: np.ndarray, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes per sequence, and a mask of run boundaries."""
    keys = hashes + parent_indices(counts).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys, kind=sort_kind)
    keys, is_run_start = keys[order], np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    return order, is_run_start


class PairHashTable:
    """A hash table from pairs of non-negative 31-bit integers to integers, with batch lookups."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self.missing = default
        self._bits = (4 * len(entries) + 1).bit_length()
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        keys, home_slots = self._locate(pairs[:, 0], pairs[:, 1])
        # Linear probing without wrap-around: in home-slot order, each key takes the next free slot.
        order = np.argsort(home_slots)
        positions = np.arange(len(keys))
        slots = np.maximum.accumulate(home_slots[order] - positions) + positions
        self._keys = np.full(slots.max(initial=1 << self._bits) + 2, -1, np.int64)
        self._values = np.full(len(self._keys), default, np.int32)
        self._keys[slots] = keys[order]
        self._values[slots] = np.fromiter(entries.values(), np.int32)[order]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._values[slots]

    def as_dict(self) -> dict[tuple[int, int], int]:
        keys = self._keys[self._keys >= 0]
        values = self._values[self._keys >= 0]
        return dict(
            zip(
                zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist()),
                values.tolist(),
            )
        )

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)
