"""Locate known passages in text using winnowing fingerprints and banded local alignment."""

from dataclasses import dataclass

import numpy as np

# Each fingerprint hashes NGRAM_SIZE characters, and winnowing keeps the minimum of each window of
# WINNOW_WINDOW_SIZE hashes. Two texts that share NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1 consecutive
# characters therefore share a fingerprint (Schleimer et al., 2003).
NGRAM_SIZE = 8
WINNOW_WINDOW_SIZE = 8

_MATCH, _MISS = 2, -1
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Letters:
    """Text normalised to lowercase letters and digits. Each alphanumeric run is a word."""

    codes: np.ndarray
    # Start offset of each word in ``codes``, followed by the length of ``codes``.
    word_offsets: np.ndarray
    # Start and end offsets of each word in the original text, in code points.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str, folding_table: np.ndarray) -> "Letters":
        folded = folding_table.take(
            np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
        )
        in_word = folded != 0
        starts, ends = np.flatnonzero(np.diff(np.pad(in_word, 1))).reshape(-1, 2).T
        return cls(
            folded[in_word], np.append(0, np.cumsum(ends - starts)), starts, ends
        )

    def words(self, start_word: int, stop_word: int) -> list[bytes]:
        offsets = self.word_offsets[start_word : stop_word + 1].tolist()
        return [
            self.codes[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.word_offsets, positions, side="right") - 1


def build_case_folding_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to lowercase, or to 0 if not alphanumeric."""
    characters = map(chr, range(2**16))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else 0 for c in characters], np.uint16
    )


def winnow(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints that are the minimum of any window, and their start positions."""
    hashes = codes.astype(np.uint64) * np.uint64(_HASH_BASE)
    for span in _get_doubling_spans(NGRAM_SIZE):
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
        )
    ranks = window_mins = (hashes >> np.uint64(32)).astype(np.uint32)
    for span in _get_doubling_spans(WINNOW_WINDOW_SIZE):
        window_mins = np.minimum(window_mins[:-span], window_mins[span:])
    # A rank is a window minimum if it equals the largest minimum among the windows containing it.
    max_of_mins = np.pad(window_mins, WINNOW_WINDOW_SIZE - 1)
    for span in _get_doubling_spans(WINNOW_WINDOW_SIZE):
        max_of_mins = np.maximum(max_of_mins[:-span], max_of_mins[span:])
    positions = np.flatnonzero(ranks == max_of_mins[: len(ranks)])
    return hashes[positions], positions


def align(
    template: np.ndarray, words: np.ndarray, band_width: int
) -> tuple[int, np.ndarray]:
    """Find the best local alignment using banded Smith-Waterman.

    Template word i can only align with one of ``words[i : i + band_width]``. Returns the score
    and the ordered (template, text) positions of the matching words.
    """
    candidates = np.lib.stride_tricks.sliding_window_view(words, band_width)
    match_scores = np.where(candidates == template[:, None], _MATCH, _MISS)
    scores = np.zeros((len(template) + 1, band_width + 1), np.int64)
    gap_penalties = _MISS * np.arange(band_width)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        best_from_prev = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + _MISS), 0
        )
        row[:-1] = np.maximum.accumulate(best_from_prev - gap_penalties) + gap_penalties

    i, offset = divmod(int(scores.argmax()), band_width + 1)
    best_score, matches = int(scores[i, offset]), []
    while cell_score := scores[i, offset]:
        if cell_score == scores[i - 1, offset] + match_scores[i - 1, offset]:
            i -= 1
            if match_scores[i, offset] == _MATCH:
                matches.append((i, i + offset))
        elif cell_score == scores[i - 1, offset + 1] + _MISS:
            i, offset = i - 1, offset + 1
        else:
            offset -= 1
    return best_score, np.array(matches[::-1], np.int64).reshape(-1, 2)


def _get_doubling_spans(length: int) -> list[int]:
    """Return the spans 1, 2, 4, ... that double a window up to ``length``, a power of two."""
    return [2**power for power in range(length.bit_length() - 1)]
