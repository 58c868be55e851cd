r"""Vectorised pre-tokenisation for byte-level BPE tokenizers.

The result is equivalent to applying the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
to the segments between special tokens.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from ledgerkit.llm import ragged
from ledgerkit.llm.words import UTF8_START_BYTE

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return each code point's class, using the Unicode version ``tokenizers`` was built with."""
    code_points = np.arange(0x110000, dtype="<u4")
    all_chars = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    class_table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        # The `regex` module tracks Unicode more closely, so its matches are a superset.
        candidates = regex.sub(f"[^{pattern}]+", "", all_chars)
        confirmed = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(candidates)
        class_table[ragged.code_points(confirmed)] = char_class
    return class_table


def pre_tokenize(
    texts: pa.Array, class_table: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as UTF-8 binaries, and the pre-token count per text."""
    data, _ = ragged.from_binary_array(texts)
    joined = data.tobytes().decode()
    offsets = ragged.offsets(pc.utf8_length(texts).to_numpy())
    special_spans = _find_special_token_spans(texts, joined, offsets, special_tokens)
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

    is_start = _token_start_mask(ragged.code_points(joined), class_table, is_boundary)
    is_start[
        ragged.concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    byte_mask = np.ones(len(data) + 1, bool)
    byte_mask[:-1] = UTF8_START_BYTE[data]
    byte_mask[byte_mask.copy()] = is_start
    counts = ragged.segment_sums(is_start[:-1], np.diff(offsets))
    return ragged.to_binary_array(data, np.flatnonzero(byte_mask)), counts


def _token_start_mask(
    code_points: np.ndarray, class_table: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts. No rule crosses a text or special-token boundary."""
    classes = class_table[code_points]
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; a plain space joins the next pre-token.
    last_space = (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    is_start[:-2] |= last_space
    is_start[1:-1] &= ~(last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_start[starts + 1], is_start[starts + len(contraction)] = False, True
    return is_start


def _find_special_token_spans(
    texts: pa.Array, joined: str, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the start and end offsets of every special token, using leftmost-longest matching."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_indices = (
        range(len(texts)) if any(token in joined for token in special_tokens) else ()
    )
    matches_by_text = (
        pattern.finditer(joined, offsets[i], offsets[i + 1]) for i in text_indices
    )
    return np.array(
        [match.span() for matches in matches_by_text for match in matches], int
    ).reshape(-1, 2)
