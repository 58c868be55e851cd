"""Byte-level BPE encoding via dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding the pair's bytes yields the same two tokens (Berglund and van der Merwe,
2023). An Aho-Corasick automaton lists the tokens that are suffixes of each prefix, and only one of
them is compatible with the last token of the preceding bytes. That token is stored per prefix, and
the encoding is recovered by backtracking with the token lengths as back-pointers. No merges are
applied, and the running time is linear in the text length.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerkit.llm import ragged
from ledgerkit.llm.columns import (
    quoted_col,
    make_struct_array,
    as_valid_text,
    apply_arrow_udf,
    with_struct_fields,
)
from ledgerkit.llm.compact_ids import compacted
from ledgerkit.llm.pre_tokens import character_classes, pre_tokenize

# Pre-tokens are encoded in batches, one byte per vectorized step. Longer ones are too rare to
# benefit from vectorization, so they use a scalar loop with the same recurrence.
MAX_ARRAY_BYTES = 96
_CHUNK_SIZE = 2 << 20
_NONE = -1
_NEVER_MERGED = np.iinfo(np.int32).max


class BpeCodec:
    """Encoder and decoder backed by a byte-level BPE file from the ``tokenizers`` library.

    Encoding and decoding each take one pass with no shuffle. Duplicate rows are preserved, output
    columns overwrite existing columns of the same name, and empty input gives empty output. Merge
    ties resolve to the leftmost pair, as in the library. Text is never truncated or padded.

    Executors do not need access to the file. Raises ``ValueError`` if the file configures anything
    other than plain byte-level BPE.
    """

    def __init__(self, spark: SparkSession, path: str):
        model = BpeModel.load(path)
        self._model = spark.sparkContext.broadcast(model)
        self.id_bytes = 2 if len(model.spellings) <= 1 << 16 else 4

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``token_ids`` column. Null or empty text yields an empty array.

        Special tokens are never inserted, but any that appear in the text map to their own ids.
        """
        token_ids = self._apply(
            BpeModel.encode, "array<int>", as_valid_text(text_column)
        )
        return docs.withColumn("token_ids", token_ids)

    def encode_compact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Like :meth:`encode`, but pack ``token_ids`` as binary with ``id_bytes`` bytes per id."""
        id_bytes = self.id_bytes

        def encode(model: BpeModel, texts: pa.Array) -> pa.Array:
            return compacted(model.encode(texts), id_bytes)

        return docs.withColumn(
            "token_ids", self._apply(encode, "binary", as_valid_text(text_column))
        )

    def decode(self, rows: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add a ``decoded_text`` column, preserving special tokens.

        Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
        replaced with U+FFFD.
        """
        decoded_text = self._apply(BpeModel.decode, "string", quoted_col(ids_column))
        return rows.withColumn("decoded_text", decoded_text)

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` with one Python worker per task instead of two."""

        def encode_and_decode(model: BpeModel, texts: pa.Array) -> pa.Array:
            token_ids = model.encode(texts)
            return make_struct_array(
                token_ids=token_ids, decoded_text=model.decode(token_ids)
            )

        return_type = "token_ids array<int>, decoded_text string"
        return with_struct_fields(
            docs,
            self._apply(encode_and_decode, return_type, as_valid_text(text_column)),
        )

    def _apply(
        self,
        method: Callable[[BpeModel, pa.Array], pa.Array],
        return_type: str,
        column: Column,
    ) -> Column:
        broadcast_model = self._model
        return apply_arrow_udf(
            lambda values: method(broadcast_model.value, values),
            return_type,
            column,
            chunk_size=_CHUNK_SIZE,
        )


@dataclass(frozen=True)
class SuffixAutomaton:
    """Aho-Corasick automaton that finds the tokens ending at each byte.

    ``longest`` maps a state to its longest matching token, and ``shorter`` maps a token to the
    next shorter match.
    """

    edges: ragged.PairHashTable
    fallback: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, tokens: dict[bytes, int], vocab_size: int) -> SuffixAutomaton:
        """Build the automaton. Every byte must be a token so that a transition is always found."""
        prefixes = {token[:end] for token in tokens for end in range(len(token) + 1)}
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edges = {}
        fallback = [0]
        longest = [_NONE]
        shorter = np.full(vocab_size, _NONE)
        for prefix, state in list(states.items())[1:]:
            edges[states[prefix[:-1]], prefix[-1]] = state
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            fallback.append(states[suffix])
            longest.append(tokens.get(prefix, longest[fallback[state]]))
            if prefix in tokens:
                shorter[tokens[prefix]] = longest[fallback[state]]
        return cls(
            ragged.PairHashTable(edges, _NONE),
            np.array(fallback),
            np.array(longest),
            shorter,
        )

    def read(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        next_states = self.edges.get(states, next_bytes)
        if len(unmatched := np.flatnonzero(next_states == _NONE)):
            next_states[unmatched] = self.read(
                self.fallback[states[unmatched]], next_bytes[unmatched]
            )
        return next_states


@dataclass(frozen=True)
class BpeModel:
    """BPE vocabulary stored as arrays indexed by token id.

    Each token has its bytes (``spellings``), merge pair (``parts``) and merge time (``made``).
    A merge of rank r has time 2r. Equal-rank merges apply left to right, so the odd times in
    between indicate whether a token was created before or after an adjacent merge of the same rank.
    """

    spellings: pa.Array
    sizes: np.ndarray
    parts: np.ndarray
    made: np.ndarray
    merge_times: ragged.PairHashTable
    automaton: SuffixAutomaton
    specials: dict[str, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str) -> BpeModel:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_plain_bpe(config, path)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (
            max([*vocabulary.values(), *special_tokens.values()]) + 1
        )
        for token in vocabulary.keys() - special_tokens:
            token_bytes[vocabulary[token]] = token.translate(alphabet).encode("latin1")
        for token, id_ in special_tokens.items():
            token_bytes[id_] = token.encode()

        creation_times = {vocabulary[chr(code_point)]: _NONE for code_point in alphabet}
        parts = np.full((2, len(token_bytes)), _NONE)
        merge_times = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocabulary[left], vocabulary[right])
            merged_id = vocabulary[left + right]
            if (
                merged_id in creation_times
                or pair[0] not in creation_times
                or pair[1] not in creation_times
            ):
                raise ValueError(
                    f"{path} does not make each token once, from earlier tokens"
                )
            creation_times[merged_id] = merge_times[pair] = 2 * rank
            parts[:, merged_id] = pair
        return cls(
            spellings=pa.array(token_bytes, pa.large_binary()),
            sizes=np.array([len(value) for value in token_bytes]),
            parts=parts,
            made=np.array(
                [creation_times.get(id_, _NONE) for id_ in range(len(token_bytes))]
            ),
            merge_times=ragged.PairHashTable(merge_times, _NEVER_MERGED),
            automaton=SuffixAutomaton.of(
                {token_bytes[id_]: id_ for id_ in creation_times}, len(token_bytes)
            ),
            specials=special_tokens,
            classes=character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once."""
        pre_tokens, pre_token_counts = pre_tokenize(texts, self.classes, self.specials)
        pre_tokens = pre_tokens.dictionary_encode()
        encodings = self._encode_each(pre_tokens.dictionary).take(pre_tokens.indices)
        token_counts = ragged.segment_sums(
            encodings.value_lengths().to_numpy(), pre_token_counts
        )
        return ragged.to_list_array(encodings.flatten(), token_counts)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        flat_ids = token_ids.flatten().fill_null(_NONE).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        token_counts = ragged.segment_sums(
            is_valid, token_ids.value_lengths().fill_null(0).to_numpy()
        )
        data, sizes = ragged.from_binary_array(self.spellings.take(flat_ids[is_valid]))
        text_bytes = ragged.to_binary_array(
            data, ragged.offsets(ragged.segment_sums(sizes, token_counts))
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether re-encoding each token pair would yield the same two tokens.

        Undoes the merges of both tokens in reverse order. A pair is compatible unless two subtokens
        adjacent across the boundary could have merged while both existed.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        cutoff = np.full(len(left), _NEVER_MERGED)
        while len(pending):
            can_merge = self.merge_times.get(left, right) < cutoff
            is_compatible[pending[can_merge]] = False
            left_time = self.made[left]
            right_time = self.made[right] + 1
            unresolved = np.flatnonzero(
                ~can_merge & ((left_time != _NONE) | (right_time > 0))
            )
            split_left = (left_time >= right_time)[unresolved]
            pending = pending[unresolved]
            cutoff = np.maximum(left_time, right_time)[unresolved]
            left, right = left[unresolved], right[unresolved]
            left = np.where(split_left, self.parts[1][left], left)
            right = np.where(split_left, right, self.parts[0][right])
        return is_compatible

    def _encode_each(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, lengths = ragged.from_binary_array(pre_tokens)
        offsets = ragged.offsets(lengths)
        starts = offsets[:-1]
        last_token = np.empty(len(data), np.int32)
        order = pc.sort_indices(pre_tokens).to_numpy()
        is_long = lengths > MAX_ARRAY_BYTES
        short_indices = order[~is_long[order]]
        self._fill_side_by_side(
            last_token, data, starts[short_indices], lengths[short_indices]
        )
        for start, length in zip(starts[is_long], lengths[is_long], strict=True):
            span = slice(start, start + length)
            last_token[span] = self._one_by_one.last_tokens(data[span].tobytes())
        for special_token, id_ in self.specials.items():
            matches = pc.equal(
                pre_tokens, pa.scalar(special_token.encode(), pre_tokens.type)
            )
            last_token[offsets[1:][matches.to_numpy(zero_copy_only=False)] - 1] = id_

        is_token_end = np.zeros(len(data), bool)
        positions = offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.sizes[last_token[positions]]
            in_bounds = positions >= starts
            positions = positions[in_bounds]
            starts = starts[in_bounds]
        return ragged.to_list_array(
            last_token[is_token_end], ragged.segment_sums(is_token_end, lengths)
        )

    def _fill_side_by_side(
        self,
        last_token: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Write the final token of each pre-token prefix to ``last_token`` at its last byte index.

        Prefixes shared by adjacent pre-tokens are computed once, so sorted input is fastest.
        """
        states = np.zeros(1, np.int32)
        prefix_ids = np.zeros(len(starts), np.int64)
        for length in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero(lengths >= length)
            starts = starts[active]
            lengths = lengths[active]
            prefix_ids = prefix_ids[active]
            ends = starts + length - 1
            is_new = np.diff(prefix_ids << 8 | data[ends], prepend=-1) != 0
            new_indices = np.flatnonzero(is_new)
            positions = new_ends = ends[new_indices]
            states = self.automaton.read(
                states[prefix_ids[new_indices]], data[positions]
            )
            tokens = self.automaton.longest[states]
            prefix_ids = np.cumsum(is_new) - 1
            while len(positions):
                last_token[positions] = tokens
                # Skip the check if the token spans the whole prefix or is the last candidate.
                sizes = self.sizes[tokens]
                to_check = np.flatnonzero((sizes < length) & (sizes > 1))
                positions = positions[to_check]
                tokens = tokens[to_check]
                failed = np.flatnonzero(
                    ~self.compatible(last_token[positions - sizes[to_check]], tokens)
                )
                positions = positions[failed]
                tokens = self.automaton.shorter[tokens[failed]]
            last_token[ends] = last_token[new_ends][prefix_ids]

    @cached_property
    def _one_by_one(self) -> _ScalarModel:
        return _ScalarModel(self)


class _ScalarModel:
    """Model lookup tables as Python dicts and lists, which are faster than arrays for scalars."""

    def __init__(self, model: BpeModel):
        automaton = model.automaton
        self.edges = automaton.edges.as_dict()
        self.merge_times = model.merge_times.as_dict()
        self.fallback = automaton.fallback.tolist()
        self.longest = automaton.longest.tolist()
        self.shorter = automaton.shorter.tolist()
        self.sizes = model.sizes.tolist()
        self.parts = model.parts.tolist()
        self.made = model.made.tolist()

    def last_tokens(self, pre_token: bytes) -> list[int]:
        last_token, state = [], 0
        for length, byte in enumerate(pre_token, 1):
            while (state, byte) not in self.edges:
                state = self.fallback[state]
            state = self.edges[state, byte]
            token = self.longest[state]
            while (size := self.sizes[token]) < length and not self.fit(
                last_token[-size], token
            ):
                token = self.shorter[token]
            last_token.append(token)
        return last_token

    def fit(self, left: int, right: int) -> bool:
        """Scalar version of :meth:`BpeModel.compatible`."""
        cutoff = _NEVER_MERGED
        while self.merge_times.get((left, right), _NEVER_MERGED) >= cutoff:
            left_time = self.made[left]
            right_time = self.made[right] + 1
            if left_time >= right_time:
                left, cutoff = self.parts[1][left], left_time
            elif right_time:
                right, cutoff = self.parts[0][right], right_time
            else:
                return True
        return False


def _byte_alphabet() -> dict[int, int]:
    """Map the printable code points used by a byte-level vocabulary to the bytes they represent."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(unprintable, 256))


def _validate_plain_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or model.get("type", "BPE") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
