"""Exact token counts for SentencePiece BPE models, using vectorised merges on ragged arrays.

The texts in a chunk are split into pre-tokens at positions that no vocabulary piece can span. The
distinct pre-tokens are stored in one flat symbol array. Each iteration merges the lowest-ranked
pair in every pre-token at once; pre-tokens with no merges left are counted and removed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerkit.llm import ragged
from ledgerkit.llm.columns import as_valid_text, apply_arrow_udf

# SentencePiece represents spaces with this character.
SPACE_MARK = "▁"
# Vectorised merging is quadratic (one pair per sequence per step), so longer pre-tokens use a heap.
MAX_ARRAY_SYMBOLS = 256
_CHUNK_BYTES = 2 << 20
_NO_MERGE = 0
_BIGRAM_BITS = 22


def count_tokens(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the text, excluding BOS and EOS.

    Runs in one pass without a shuffle, and executors need no access to ``model_path``. Null and
    empty texts have 0 tokens, strings such as ``<s>`` are treated as ordinary text, and duplicate
    rows are preserved. Rank ties go to the leftmost pair, and no text is truncated. An existing
    ``n_tokens`` column is overwritten, and empty input gives empty output. Raises ``ValueError``
    if the model normalises its input or lacks byte fallback.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        SentencePieceModel.load(model_path)
    )
    counts = apply_arrow_udf(
        lambda texts: pa.array(broadcast_model.value.count(texts)),
        "long",
        as_valid_text(text_column),
        chunk_size=_CHUNK_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary stored as lookup arrays over integer symbols.

    Symbol 0 means no merge, and symbols 1 to 4 are unknown characters of that UTF-8 byte length.
    """

    characters: np.ndarray
    merges: ragged.PairHashTable
    ranks: np.ndarray
    costs: np.ndarray
    joinable: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        symbols = {
            piece: symbol for symbol, piece in enumerate(processor.id_to_piece(ids), 5)
        }

        characters = np.digitize(np.arange(0x110000), (0, 0x80, 0x800, 0x10000)).astype(
            np.int32
        )
        merges, bigrams = {}, []
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                characters[ord(piece)] = symbol
            for split in range(1, len(piece)):
                bigrams.append(piece[split - 1 : split + 1])
                if piece[:split] in symbols and piece[split:] in symbols:
                    merges[symbols[piece[:split]], symbols[piece[split:]]] = symbol
        joinable = np.zeros(1 << _BIGRAM_BITS, bool)
        joinable[_bigram_slots(ragged.code_points("".join(bigrams)))[::2]] = True

        _, ranks = np.unique(
            [np.inf] * 5 + [-processor.get_score(id_) for id_ in ids], False, True
        )
        model = cls(
            characters=characters,
            merges=ragged.PairHashTable(merges, _NO_MERGE),
            ranks=ranks,
            costs=np.append(np.arange(5), np.ones(len(ids), np.int64)),
            joinable=joinable,
            prefix=processor.normalize("a").removesuffix("a"),
        )
        samples = ["  Tokenisation,  ﬁnally\t12345 \U0010fffd ", " ".join(symbols)]
        if model.count(pa.array(samples)).tolist() != [
            len(ids) for ids in processor.encode(samples)
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return model

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        lengths = pc.utf8_length(texts).to_numpy()
        offsets = ragged.offsets(lengths + len(self.prefix) * (lengths > 0))
        joined = "".join(self.prefix + text for text in texts.to_pylist() if text)
        code_points = ragged.code_points(joined.replace(" ", SPACE_MARK))

        # A bigram hash collision can only suppress a split, which does not affect the counts.
        is_split = np.ones(len(code_points) + 1, bool)
        is_split[1:-1] = ~self.joinable[_bigram_slots(code_points)]
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pre_tokens = ragged.to_binary_array(
            code_points, split_offsets
        ).dictionary_encode()

        distinct, sizes = ragged.from_binary_array(pre_tokens.dictionary, np.uint32)
        token_counts = self._survivors(self.characters[distinct], sizes)
        pre_tokens_per_text = np.diff(np.searchsorted(split_offsets, offsets))
        return ragged.segment_sums(
            token_counts[pre_tokens.indices.to_numpy()], pre_tokens_per_text
        )

    def _survivors(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the token count of each symbol sequence after all BPE merges."""
        counts = np.zeros(len(sizes), np.int64)
        offsets = ragged.offsets(sizes)
        is_short = sizes <= MAX_ARRAY_SYMBOLS
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, sizes)], sizes[is_short]
        )
        for i in np.flatnonzero(~is_short):
            counts[i] = self._merge_by_heap(
                symbols[offsets[i] : offsets[i + 1]].tolist()
            )
        return counts

    def _merge_in_step(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(sizes), np.int64)
        active_ids = np.arange(len(sizes))
        # Look up the merge result for each symbol and its right neighbour.
        merged = self.merges.get(symbols, np.roll(symbols, -1))
        while len(sizes):
            offsets = ragged.offsets(sizes)
            merged[offsets[1:] - 1] = _NO_MERGE
            # With the position in the low bits, the minimum is the leftmost pair of lowest rank.
            rank_keys = self.ranks[merged] << 32 | np.arange(len(merged))
            best = np.minimum.reduceat(rank_keys, offsets[:-1]) & 0xFFFFFFFF
            done = merged[best] == _NO_MERGE
            drop_mask = np.repeat(done, sizes)
            counts[active_ids[done]] = ragged.segment_sums(
                self.costs[symbols[drop_mask]], sizes[done]
            )

            best, starts = best[~done], offsets[:-1][~done]
            symbols[best] = merged[best]
            drop_mask[best + 1] = True
            keep_indices = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_indices]
            merged = merged[keep_indices]
            active_ids = active_ids[~done]
            sizes = sizes[~done] - 1

            merge_positions = best - starts + ragged.offsets(sizes)[:-1]
            changed = np.concatenate((merge_positions - 1, merge_positions))
            right_symbols = symbols.take(changed + 1, mode="wrap")
            merged[changed] = self.merges.get(symbols[changed], right_symbols)
        return counts

    def _merge_by_heap(self, symbols: list[int]) -> int:
        """Count one long sequence's tokens in O(n log n), merging in ``_merge_in_step`` order."""
        merges, ranks = self._as_python
        end, heap = len(symbols), []
        symbols.append(_NO_MERGE)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 2))

        def push_candidate(left: int) -> None:
            if left >= 0 and (
                merged := merges.get((symbols[left], symbols[next_index[left]]))
            ):
                heapq.heappush(heap, (ranks[merged], left, merged))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, merged = heapq.heappop(heap)
            right = next_index[left]
            if merges.get((symbols[left], symbols[right])) == merged:
                symbols[left], symbols[right] = merged, _NO_MERGE
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return self.costs[symbols].sum()

    @cached_property
    def _as_python(self) -> tuple[dict[tuple[int, int], int], list[int]]:
        return self.merges.as_dict(), self.ranks.tolist()


def _bigram_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points to a slot in the bigram table."""
    return (code_points[:-1] * np.uint32(2_053) + code_points[1:]) & np.uint32(
        (1 << _BIGRAM_BITS) - 1
    )
