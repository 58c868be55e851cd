"""Vectorised line and word tokenisation, using spans over a single UTF-8 byte array."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerkit.llm import ragged


def byte_class(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a byte lookup table for the ASCII ``characters`` and optionally all non-ASCII bytes."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    table[128:] = beyond_ascii
    return table


NOT_SPACE = ~byte_class(string.whitespace)
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)
UTF8_START_BYTE = np.arange(256) & 0xC0 != 0x80
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Ordered, disjoint byte ranges of ``data``, a buffer of newline-terminated texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, lower_case: bool = False) -> Spans:
        texts = (pc.utf8_lower(texts) if lower_case else texts).cast(pa.string())
        data, lengths = ragged.from_binary_array(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        bounds = ragged.offsets(lengths)
        # Pad with spaces so that `hashes` can read eight bytes from any position.
        return cls(
            np.append(data, np.full(8, ord(" "), np.uint8)), bounds[:-1], bounds[1:] - 1
        )

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray) -> Spans:
        return Spans(self.data, self.starts[index], self.ends[index])

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def lines(self) -> Spans:
        """Split all texts into lines, including empty ones."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return Spans(self.data, np.concatenate(([0], ends + 1))[:-1], ends)

    def words(self, byte_table: np.ndarray = NOT_SPACE) -> Spans:
        """Split all texts into maximal runs of bytes that match ``byte_table``."""
        bounds = np.flatnonzero(np.diff(self._marks(byte_table), prepend=False))
        return Spans(self.data, bounds[0::2].copy(), bounds[1::2].copy())

    def prefixes(self, length: int) -> Spans:
        return Spans(
            self.data, self.starts, np.minimum(self.ends, self.starts + length)
        )

    def counts_in(self, outer: Spans) -> np.ndarray:
        """Count the spans contained in each span of ``outer``."""
        end_indices = np.searchsorted(self.starts, outer.ends, "right")
        return end_indices - np.searchsorted(self.starts, outer.starts)

    def count_bytes(self, byte_table: np.ndarray) -> np.ndarray:
        """Count the bytes in each span that match ``byte_table``."""
        bounds = np.column_stack((self.starts, self.ends)).ravel()
        totals = np.add.reduceat(self._marks(byte_table), bounds, dtype=np.int32)[::2]
        return np.where(self.lengths > 0, totals, 0).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's content that is stable across processes."""
        lengths = self.lengths
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra_blocks)
        offsets = 8 * ragged.concat_ranges(1, n_extra_blocks)
        blocks = uint64_view[self.starts[span_ids] + offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        hashes[long_spans] += ragged.segment_sums(
            ragged.mix_hash(blocks, offsets), n_extra_blocks
        )
        return ragged.mix_hash(hashes, lengths)

    def _marks(self, byte_table: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(byte_table.tobytes()), bool)


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` elements."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= ragged.GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    return combined


def in_repeated_window(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words in any n-gram of ``width`` words that repeats within its text."""
    window_counts = np.maximum(word_counts - width + 1, 0)
    starts = ragged.concat_ranges(ragged.offsets(word_counts)[:-1], window_counts)
    starts = starts[
        ragged.repeated(sliding_hashes(hashes, width)[starts], window_counts)
    ]
    covered = np.zeros(len(hashes), bool)
    for shift in range(width):
        covered[starts + shift] = True
    return covered
