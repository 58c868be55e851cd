"""Banded alignment of two sequences (Ukkonen, 1985) with bit-parallel columns (Myers, 1999)."""

from __future__ import annotations

import numpy as np

_FIRST_BAND = 512
_COLUMNS_PER_WINDOW = 2_048


def banded_distance(first: np.ndarray, second: np.ndarray, limit: int) -> int | None:
    """Return the edit distance between two sequences, or ``None`` if it exceeds ``limit``.

    An alignment with few edits stays near the diagonal, so only a band around it is computed. The
    band starts narrow and widens as needed; near-duplicates take one pass regardless of length.
    """
    for _ in ("ends", "starts"):
        first, second = first[::-1], second[::-1]
        min_length = min(len(first), len(second))
        prefix_length = np.append(
            first[:min_length] != second[:min_length], True
        ).argmax()
        first = first[prefix_length:]
        second = second[prefix_length:]
    columns, rows = sorted((first.tolist(), second.tolist()), key=len)

    band_width = max(min(_FIRST_BAND, limit), len(rows) - len(columns))
    while band_width <= limit:
        if (distance := _banded_edit_distance(rows, columns, band_width)) <= band_width:
            return distance
        band_width = max(min(4 * band_width, distance, limit), band_width + 1)
    return None


def _banded_edit_distance(rows: list[int], columns: list[int], band_width: int) -> int:
    """Return an upper bound on the edit distance, exact if the distance is at most ``band_width``.

    Each matrix column is encoded as two bit vectors, ``vp`` and ``vn``, which mark the rows with a
    positive and a negative vertical delta. They cover the rows from ``top`` to ``bottom``, a window
    that slides along the diagonal.
    """
    upper_width = (band_width - len(rows) + len(columns)) // 2
    top = bottom = vp = vn = cost_at_top = 0
    for start in range(0, len(columns), _COLUMNS_PER_WINDOW):
        symbols = columns[start : start + _COLUMNS_PER_WINDOW]
        num_dropped = max(start - upper_width, 0) - top
        num_added = (
            min(start + len(symbols) + band_width - upper_width, len(rows)) - bottom
        )
        vp |= ((1 << num_added) - 1) << (bottom - top)
        dropped_mask = (1 << num_dropped) - 1
        cost_at_top += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(symbols)
        )
        top = top + num_dropped
        bottom = bottom + num_added
        vp = vp >> num_dropped
        vn = vn >> num_dropped
        window_mask = (1 << (bottom - top)) - 1

        match_masks = dict.fromkeys(symbols, 0)
        for row, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for symbol in symbols:
            matches = match_masks[symbol] | vn
            diagonal_zero = (((matches & vp) + vp) ^ vp) | matches
            horizontal_pos = (vn | (window_mask ^ (diagonal_zero | vp))) << 1 | 1
            vp = (
                (diagonal_zero & vp) << 1
                | (window_mask ^ (diagonal_zero | horizontal_pos))
            ) & window_mask
            vn = horizontal_pos & diagonal_zero & window_mask
    return cost_at_top + vp.bit_count() - vn.bit_count() + len(rows) - bottom
