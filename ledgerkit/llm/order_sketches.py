"""Order MinHash sketches (Marçais et al., 2019) and a cheap lower bound on edit distance.

A *k-mer* is a sequence of k words, labelled with its number of prior occurrences in the text. A
sketch selects the few k-mers with the lowest values under a random hash and lists them in text
order. Two texts share a sketch only if they contain those k-mers in the same order.

A text's *parity* is a bit vector with one bit flipped per word, labelled in the same way. An edit
flips at most two bits, so the Hamming distance between parities can rule out a pair without
aligning the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ledgerkit.llm import ragged
from ledgerkit.llm.alignment import banded_distance
from ledgerkit.llm.columns import make_struct_array
from ledgerkit.llm.words import Spans, sliding_hashes

SIGNATURE_SCHEMA = "n_words int, parity binary, sketches array<long>"
_VALUES_PER_CHUNK = 1 << 20
_MIN_PARITY_BITS = 256
# Parity bits per word: few when shuffled, more for a tighter bound when computed from the text.
_STORED_BITS, _SHARP_BITS = 2, 32


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and candidate sampling settings for near-duplicate detection.

    Two texts are near duplicates if their *edit similarity* is at least ``threshold``. This is one
    minus the edit distance of their lowercased words divided by the longer text's word count.

    If they share a fraction J of their k-mers, the probability that no sketch matches is
    ``(1 - J ** kmers_per_sketch) ** sketch_count``. With the defaults and scattered edits, that is
    under one in 100,000 at an edit similarity of 0.9, and about 8% at exactly 0.8.
    """

    threshold: float = 0.8
    kmer_words: int = 5
    kmers_per_sketch: int = 2
    sketch_count: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0.5 <= self.threshold <= 1
            or not 1 <= self.kmers_per_sketch < self.kmer_words
        ):
            raise ValueError(
                "need a threshold from 0.5 to 1, and fewer k-mers per sketch than k"
            )

    def edit_limit(self, lengths: np.ndarray, other_lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance between near duplicates with these word counts."""
        return (
            np.maximum(lengths, other_lengths) * (1 - self.threshold) + 1e-9
        ).astype(np.int64)

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute the word count, parity and sketches of each text."""
        words, counts = _hash_words(texts)
        sketches = self._sketches(*self._labelled_kmers(words, counts)).view(np.int64)
        return make_struct_array(
            n_words=counts.astype(np.int32),
            parity=_parities(words, counts, _STORED_BITS),
            sketches=ragged.to_list_array(
                sketches.ravel(), np.full(len(texts), self.sketch_count)
            ),
        )

    def are_near(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Check element-wise whether the texts are near duplicates, using banded alignment."""
        (words, counts), (other_words, other_counts) = _hash_words(texts), _hash_words(
            other_texts
        )
        distances = map(
            banded_distance,
            np.split(words, np.cumsum(counts)),
            np.split(other_words, np.cumsum(other_counts)),
            self.edit_limit(counts, other_counts).tolist(),
        )
        return pa.array([distance is not None for distance in distances])

    def plausible_pairs(
        self, probes: TileMembers, targets: TileMembers
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find candidate probe-target pairs that share a tile but belong to different clusters.

        Yields their indices and twice the lower bound on their edit distance, ordered by probe.
        """
        # Sort targets by tile and length so each probe's candidates form a contiguous range.
        keys = ragged.parent_indices(targets.counts) << 32 | targets.n_words
        order = np.lexsort((targets.ids, keys))
        tile = ragged.parent_indices(probes.counts) << 32
        length_bounds = np.outer(
            (self.threshold, 1 / self.threshold), probes.n_words
        ).astype(np.int64)
        starts, ends = np.searchsorted(keys[order], tile + length_bounds + [[0], [2]])
        candidate_counts = ends - starts
        for chunk in ragged.batch_slices(
            candidate_counts * probes.widths, _VALUES_PER_CHUNK
        ):
            probe = ragged.parent_indices(candidate_counts[chunk]) + chunk.start
            target = order[ragged.concat_ranges(starts[chunk], candidate_counts[chunk])]
            lengths = probes.n_words[probe]
            other_lengths = targets.n_words[target]
            limit = self.edit_limit(lengths, other_lengths)
            bound = np.abs(lengths - other_lengths)
            eligible = np.flatnonzero(
                (bound <= limit) & (probes.classes[probe] != targets.classes[target])
            )
            probe, target = probe[eligible], target[eligible]
            # A substitution flips two bits, while each word of length difference flips only one.
            bound = bound[eligible] + _hamming_distances(probes, probe, targets, target)
            if (within_limit := bound <= 2 * limit[eligible]).any():
                yield probe[within_limit], target[within_limit], bound[within_limit]

    def spanning_links(
        self,
        probes: TextTileMembers,
        targets: TextTileMembers,
        largest_clusters: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the cluster edges of a spanning forest over the near duplicates in the tiles.

        Targets outside their tile's largest cluster are also probes, so those pairs appear twice.
        """
        parents: dict[int, int] = {}

        def find_root(cluster: int) -> int:
            while cluster in parents:
                parents[cluster] = cluster = parents.get(
                    parents[cluster], parents[cluster]
                )
            return cluster

        in_largest = targets.classes == largest_clusters.repeat(targets.counts)
        for probe, target, bound in self.plausible_pairs(probes, targets):
            unique = np.flatnonzero(
                in_largest[target] | (probes.ids[probe] > targets.ids[target])
            )
            limits = self.edit_limit(probes.n_words[probe], targets.n_words[target])
            pair_clusters = probes.classes[probe], targets.classes[target]
            pairs = np.column_stack((probe, target, *pair_clusters, limits))
            for i, j, *clusters, limit in pairs[
                unique[np.argsort(bound[unique])]
            ].tolist():
                low, high = sorted(map(find_root, clusters))
                words = probes.words[i], targets.words[j]
                if low != high and banded_distance(*words, limit) is not None:
                    parents[high] = low
                    yield high, low

    def _labelled_kmers(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return labelled k-mers and their count per text. Padding ensures every text has some."""
        padding = self.kmer_words - 1
        padded = np.zeros(len(words) + padding * (len(counts) + 1), np.uint64)
        padded[
            np.arange(len(words)) + padding * (ragged.parent_indices(counts) + 1)
        ] = words
        kmers = sliding_hashes(padded, self.kmer_words)
        return (
            ragged.mix_hash(
                kmers, ragged.count_prior_occurrences(kmers, counts + padding)
            ),
            counts + padding,
        )

    def _sketches(self, kmers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        salts = ragged.mix_hash(
            np.uint64(self.seed), np.arange(1, self.sketch_count + 1)
        )
        multipliers = salts.astype(np.uint32) | 1
        values = kmers.astype(np.uint32)
        selected = np.empty(
            (len(counts), self.kmers_per_sketch, self.sketch_count), np.int64
        )
        for text_index, text_kmers in enumerate(
            np.split(values, np.cumsum(counts)[:-1])
        ):
            step = max(_VALUES_PER_CHUNK // len(text_kmers), 1)
            for start in range(0, self.sketch_count, step):
                ranks = multipliers[start : start + step, None] * text_kmers
                for min_indices in selected[text_index, :, start : start + step]:
                    min_indices[:] = ranks.argmin(axis=1)
                    ranks[np.arange(len(ranks)), min_indices] = 0xFFFFFFFF

        in_text_order = (
            np.sort(selected, axis=1) + ragged.offsets(counts)[:-1, None, None]
        )
        sketches = np.broadcast_to(salts, (len(counts), self.sketch_count))
        for position in in_text_order.transpose(1, 0, 2):
            sketches = ragged.mix_hash(kmers[position], sketches)
        return sketches


class TileMembers:
    """The probe or target side of a batch of tiles.

    Built from lists of structs with ``id``, ``class``, ``n_words`` and ``parity`` fields.
    """

    def __init__(self, member_lists: pa.ListArray):
        members = member_lists.flatten()
        self.counts = member_lists.value_lengths().to_numpy().astype(np.int64)
        self.ids = members.field("id").to_numpy()
        self.classes = members.field("class").to_numpy()
        self.n_words, parities = self._describe(members)
        self._bits, self.widths = ragged.from_binary_array(parities, np.uint64)
        self._starts = ragged.offsets(self.widths)

    def parities(self, indices: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the selected parities, which must be equally wide, to ``width`` values."""
        vectors = sliding_window_view(self._bits, self.widths[indices[0]])[
            self._starts[indices]
        ]
        while vectors.shape[1] > width:
            vectors = np.bitwise_xor(*np.hsplit(vectors, 2))
        return vectors

    def _describe(self, members: pa.StructArray) -> tuple[np.ndarray, pa.Array]:
        return members.field("n_words").to_numpy(), members.field("parity")


class TextTileMembers(TileMembers):
    """Tile members built from a ``text`` field, with hashed ``words`` available for alignment."""

    def _describe(self, members: pa.StructArray) -> tuple[np.ndarray, pa.Array]:
        words, counts = _hash_words(members.field("text"))
        self.words = np.split(words, np.cumsum(counts))
        return counts, _parities(words, counts, _SHARP_BITS)


def _hamming_distances(
    probes: TileMembers, probe: np.ndarray, targets: TileMembers, target: np.ndarray
) -> np.ndarray:
    shapes = probes.widths[probe] << 32 | targets.widths[target]
    distances = np.zeros(len(probe), np.int64)
    for shape in np.unique(shapes).tolist():
        pairs = np.flatnonzero(shapes == shape)
        width = min(divmod(shape, 1 << 32))
        diff_bits = probes.parities(probe[pairs], width) ^ targets.parities(
            target[pairs], width
        )
        distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances


def _hash_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = Spans.of_texts(strings, lower_case=True)
    words = texts.words()
    return words.hashes(), words.counts_in(texts)


def _parities(words: np.ndarray, counts: np.ndarray, bits_per_word: int) -> pa.Array:
    """Compute each text's parity vector, with its size rounded up to a power of two."""
    min_bits = np.maximum(bits_per_word * counts, _MIN_PARITY_BITS)
    sizes = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
    bit_offsets = ragged.offsets(sizes)
    labelled = ragged.mix_hash(
        words, ragged.count_prior_occurrences(words, counts)
    ).view(np.int64)
    bit_indices = np.repeat(bit_offsets[:-1], counts) + (
        labelled & np.repeat(sizes - 1, counts)
    )
    parities = np.zeros(bit_offsets[-1] // 8, np.uint8)
    np.bitwise_xor.at(
        parities, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
    )
    return ragged.to_binary_array(parities, bit_offsets // 8).cast(pa.binary())
