"""Shingling, tensored MinHash LSH keys, and exact comparison within a bounded group of sets."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.llm.ragged import sizes_to_offsets
from epipanel.llm.words import Words, splitmix64

# Parity bitmap bits per shingle, based on the mean set size. More bits give a tighter bound.
_PARITY_BITS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. Each text gets ``n_halves`` half keys of ``half_hashes``
    minhashes, and every pair of half keys forms the key of one hash table. Thus m half keys cover
    m(m-1)/2 tables, whereas standard banding would compute new minhashes for each table.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    half_hashes: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the miss rate in (0, 1)"
            )

    @property
    def n_halves(self) -> int:
        """Minimum number of half keys needed to meet ``miss_rate`` for pairs at the threshold."""
        match_prob = self.threshold**self.half_hashes
        return next(
            n
            for n in count(2)
            if (1 - match_prob) ** n + n * match_prob * (1 - match_prob) ** (n - 1)
            <= self.miss_rate
        )

    def allowed_difference(self, total_size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference for near-duplicate sets of this combined size."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return total_size * (denominator - numerator) // (denominator + numerator)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle fingerprints of each text.

    A text with at least one but fewer than ``shingle_words`` words forms a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    ngrams = words.grams(shingle_words)
    sizes = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    return [
        _sorted_unique(ngrams[start : start + size])
        for start, size in zip(words.offsets, sizes)
    ]


def compute_lsh_half_keys(
    shingle_sets: Sequence[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Return one row of LSH half keys per set. Half keys at different positions never match."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    shingles = np.concatenate(shingle_sets)
    seeds = splitmix64(np.arange(config.n_halves * config.half_hashes)) | np.uint64(1)
    keys = np.zeros((len(shingle_sets), config.n_halves), np.uint64)
    for key_index, multipliers in enumerate(seeds.reshape(-1, config.half_hashes)):
        key = np.uint64(key_index)
        for multiplier in multipliers:
            key = splitmix64(key + np.minimum.reduceat(shingles * multiplier, starts))
        keys[sizes > 0, key_index] = key
    return keys.view(np.int64)


def find_spanning_edges(
    shingle_sets: Sequence[np.ndarray],
    components: np.ndarray,
    probes: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield enough verified edges (index pairs) to connect each probe to all its near duplicates.

    Sets with the same label in ``components`` are already connected and are not compared. Each edge
    merges two components, so a cluster of near duplicates needs only one comparison per duplicate.
    """
    components = components.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = _build_parity_bitmaps(shingle_sets, sizes)
    unvisited = np.ones(len(shingle_sets), bool)
    for probe in probes:
        unvisited[probe] = False
        max_diff = config.allowed_difference(sizes + sizes[probe])
        is_candidate = (
            unvisited
            & (components != components[probe])
            & (abs(sizes - sizes[probe]) <= max_diff)
        )
        candidates = np.flatnonzero(is_candidate)
        lower_bounds = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[lower_bounds <= max_diff[candidates]]:
            if components[candidate] == components[probe]:
                continue
            if (
                len(
                    np.setxor1d(
                        shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                    )
                )
                <= max_diff[candidate]
            ):
                components[components == components[candidate]] = components[probe]
                yield probe, candidate


def _build_parity_bitmaps(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build one bitmap per set, in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    n_bits = 64 * math.ceil(_PARITY_BITS * sizes.mean() / 64)
    bit_indices = (np.concatenate(shingle_sets) % np.uint64(n_bits)).astype(np.int64)
    bit_indices += np.repeat(np.arange(len(shingle_sets)) * n_bits, sizes)
    flip_counts = np.zeros(len(shingle_sets) * n_bits, np.uint8)
    np.add.at(flip_counts, bit_indices, np.uint8(1))
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(shingle_sets), -1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
