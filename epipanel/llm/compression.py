"""Compare the compressed sizes of text windows under two Zstandard dictionaries.

Before compression, each word is encoded as two eight-byte hashes: one for its stem and one for the
full word. A dictionary match then covers a whole stem or word and saves the same number of bytes
regardless of word length. In raw text, short accidental matches would dominate meaningful ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from epipanel.llm.ragged import sizes_to_offsets, concat_ranges, get_utf8_buffers
from epipanel.llm.words import Words, hash_strings, splitmix64

STEM_CHARS = 5

_QUOTES_AND_DASHES = "‘’“”«»¡¿…–—"
# The greedy match finder tries every position, and a six-byte minimum avoids accidental matches.
_LEVEL, _MIN_MATCH = 5, 6
# Zstandard only compresses a block if that saves a few bytes; this padding ensures it always does.
_DICTIONARY_PADDING = bytes(64)


@dataclass(frozen=True)
class Terms:
    """Hashed terms for a batch of texts: one row of codes per word, and a word count per text."""

    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
        byte_map = bytes(
            n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(byte_map)),
        ]
        words = Words.of(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))
        trimmed = pc.utf8_trim(words.strings, _QUOTES_AND_DASHES)
        stem_codes = splitmix64(
            hash_strings(pc.utf8_slice_codeunits(trimmed, 0, STEM_CHARS))
        )
        return cls(
            np.column_stack([stem_codes, hash_strings(trimmed)]).view(np.int64),
            words.sizes,
        )

    def select(self, mask: np.ndarray) -> "Terms":
        return Terms(self.codes[np.repeat(mask, self.sizes)], self.sizes[mask])


def build_compression_dictionary(codes: Sequence[int]) -> bytes:
    """Build a raw-content Zstandard dictionary from the given term codes."""
    return (
        _DICTIONARY_PADDING
        + np.sort(np.array(codes, np.int64)).tobytes()
        + _DICTIONARY_PADDING
    )


def compute_window_savings(
    terms: Terms, baseline: bytes, candidate: bytes, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes saved per window by ``candidate`` over ``baseline``, and window counts per text.

    Windows cover the whole text without overlapping. A text with no words has one empty window.
    """
    n_windows = np.maximum(-(-terms.sizes // window_words), 1)
    starts = concat_ranges(sizes_to_offsets(terms.sizes)[:-1], n_windows, window_words)
    word_bytes = terms.codes.itemsize * terms.codes.shape[1]
    bounds = (np.append(starts, len(terms.codes)) * word_bytes).tolist()
    data = terms.codes.tobytes()
    windows = [
        b"".join([_DICTIONARY_PADDING, data[start:end], _DICTIONARY_PADDING])
        for start, end in zip(bounds, bounds[1:])
    ]
    baseline_sizes, candidate_sizes = (
        _compute_compressed_sizes(windows, x, window_words * word_bytes)
        for x in (baseline, candidate)
    )
    return baseline_sizes - candidate_sizes, n_windows


def _compute_compressed_sizes(
    windows: list[bytes], dict_data: bytes, window_bytes: int
) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=window_bytes, dict_size=len(dict_data), min_match=_MIN_MATCH
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_data, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.array([len(compressor.compress(window)) for window in windows], np.int64)
