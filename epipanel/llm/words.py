"""Tokenize text on ASCII whitespace and compute 64-bit hashes of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from epipanel.llm.ragged import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    get_list_lengths,
    sums,
    get_utf8_buffers,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as a flat word array and a word count per text."""

    strings: pa.Array
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        sizes = sums(non_empty, sizes_to_offsets(get_list_lengths(token_lists)))
        return cls(tokens if non_empty.all() else tokens.filter(non_empty), sizes)

    @property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    @property
    def owners(self) -> np.ndarray:
        return sizes_to_parent_indices(self.sizes)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.sizes) - np.arange(len(self.strings))

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        word_hashes = hash_strings(self.strings)
        remaining = self.remaining
        ngram_hashes = splitmix64(word_hashes)
        for shift in range(1, n):
            ngram_hashes = splitmix64(
                ngram_hashes + np.roll(word_hashes, -shift) * (remaining > shift)
            )
        return ngram_hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes.

    Hashing is vectorized over 8-byte chunks to avoid a Python call per string.
    """
    data, offsets = get_utf8_buffers(strings)
    n_chunks = np.diff(offsets) // 8 + 1
    chunk_starts = concat_ranges(offsets[:-1], n_chunks, step=8)
    bytes_left = np.repeat(offsets[1:], n_chunks) - chunk_starts
    sliding_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    chunks = sliding_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    return sums(
        splitmix64(splitmix64(chunks) + bytes_left.astype(np.uint64)),
        sizes_to_offsets(n_chunks),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijection in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
