"""License detection: find candidates with an inverted index, then verify them by alignment."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epipanel.functions.columns import column
from epipanel.llm.alignment import (
    NGRAM_SIZE,
    WINNOW_WINDOW_SIZE,
    Letters,
    align,
    build_case_folding_table,
    winnow,
)
from epipanel.llm.batches import annotate_with_kernel
from epipanel.llm.license_templates import TEMPLATES, LicenseTemplate
from epipanel.llm.ragged import sizes_to_offsets, concat_ranges

# Maximum number of consecutive words that may be inserted or deleted.
MAX_SHIFT = 32

_FILTER_BITS = 20
_LICENSES_SCHEMA = (
    "licenses array<struct<license string, start int, end int, coverage double>>"
)


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    text: int
    first_word: int
    last_word: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` array of matches with ``license``, ``start``, ``end`` and ``coverage``.

    Coverage is the fraction of the template's words found in order in the text, and must be at
    least ``min_coverage``. Matching ignores case, punctuation and layout. Offsets are zero-based,
    end-exclusive code point positions, and matches are sorted by offset. Overlaps are resolved by
    highest alignment score, then highest coverage, then template order.

    Texts are scanned in full, and null or empty texts have no matches. All rows are preserved,
    including duplicates, and empty input yields empty output. An existing ``licenses`` column is
    overwritten.
    """
    index = TemplateIndex(templates, min_coverage)

    def scan_batch(texts: pa.Array) -> dict:
        return {"licenses": index.scan(texts)}

    return annotate_with_kernel(docs, column(text_column), scan_batch, _LICENSES_SCHEMA)


class TemplateIndex:
    """Inverted index from winnowed fingerprints to their templates and word positions."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._min_coverage = min_coverage
        self._folding = build_case_folding_table()
        self._licenses = [template.license for template in templates]
        self._word_ids: dict[bytes, int] = {}
        self._words, self._required, postings = zip(*map(self._read, templates))

        self._n_prints = np.array([len(fingerprints) for fingerprints, _ in postings])
        fingerprints, word_indices = map(np.concatenate, zip(*postings))
        order = np.argsort(fingerprints)
        self._prints = fingerprints[order]
        self._posted_words = word_indices[order]
        self._posted_templates = np.repeat(np.arange(len(templates)), self._n_prints)[
            order
        ]
        self._shifts = np.array([len(word_ids) // 3 for word_ids in self._words]).clip(
            1, MAX_SHIFT
        )
        # This prefilter rejects nearly all of a text's fingerprints with a single lookup.
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[_get_filter_indices(fingerprints)] = True

    def scan(self, batch: pa.Array) -> list[list[dict]]:
        texts = batch.to_pylist()
        letters = Letters.of("\n".join(texts), self._folding)
        text_offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        word_offsets = np.searchsorted(letters.starts, text_offsets)
        matches = [
            match
            for candidate in self._candidates(letters, word_offsets)
            if (match := self._confirm(letters, word_offsets, *candidate))
        ]

        spans_by_text = [[] for _ in texts]
        is_matched = np.zeros(len(letters.starts), bool)
        for match in sorted(matches, key=lambda match: (-match.score, -match.coverage)):
            span_mask = is_matched[match.first_word : match.last_word + 1]
            if not span_mask.any():
                span_mask[:] = True
                spans_by_text[match.text].append(
                    {
                        "license": match.license,
                        "start": letters.starts[match.first_word]
                        - text_offsets[match.text],
                        "end": letters.ends[match.last_word] - text_offsets[match.text],
                        "coverage": match.coverage,
                    }
                )
        return [
            sorted(spans, key=lambda span: span["start"]) for spans in spans_by_text
        ]

    def _read(self, template: LicenseTemplate) -> tuple:
        """Return a template's word IDs, required-word mask, and fingerprints with word indices."""
        letters = Letters.of(template.text, self._folding)
        if len(letters.codes) < NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1:
            raise ValueError(
                f"The template {template.text!r} is too short to have a fingerprint"
            )
        words = letters.words(0, len(letters.starts))
        ids = np.array(
            [self._word_ids.setdefault(word, len(self._word_ids)) for word in words]
        )
        required = np.zeros(len(words), bool)
        for brace_match in re.finditer(r"\{[^}]*\}", template.text):
            required[slice(*np.searchsorted(letters.starts, brace_match.span()))] = True
        fingerprints, positions = winnow(letters.codes)
        fingerprints, first_indices = np.unique(fingerprints, return_index=True)
        return ids, required, (fingerprints, letters.word_at(positions[first_indices]))

    def _candidates(
        self, letters: Letters, word_offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the text, template and band for each run of nearby diagonals with enough hits.

        A hit's diagonal is the word index where the template would start if the hit were a match.
        """
        fingerprints, positions = winnow(letters.codes)
        in_filter = self._filter[_get_filter_indices(fingerprints)]
        fingerprints = fingerprints[in_filter]
        word_indices = letters.word_at(positions[in_filter])
        starts = np.searchsorted(self._prints, fingerprints)
        n_postings = np.searchsorted(self._prints, fingerprints, side="right") - starts
        postings = concat_ranges(starts, n_postings)
        word_indices = np.repeat(word_indices, n_postings)

        text_ids = np.searchsorted(word_offsets, word_indices, side="right") - 1
        diagonals = word_indices - self._posted_words[postings]
        hits = np.stack([diagonals, self._posted_templates[postings], text_ids])
        diagonals, template_ids, text_ids = hits = hits[:, np.lexsort(hits)]
        deltas = np.diff(hits, prepend=-1)
        starts = np.flatnonzero(
            (deltas[0] > self._shifts[template_ids]) | deltas[1:].any(axis=0)
        )
        n_hits = np.diff(starts, append=len(text_ids))

        # A fingerprint spans three or four consecutive words and only matches if all of them do.
        is_candidate = (
            n_hits >= self._min_coverage**4 * self._n_prints[template_ids[starts]]
        )
        for first, last in zip(
            starts[is_candidate], (starts + n_hits - 1)[is_candidate]
        ):
            shift = self._shifts[template_ids[first]]
            yield text_ids[first], template_ids[first], diagonals[
                first
            ] - shift, diagonals[last] + shift

    def _confirm(
        self,
        letters: Letters,
        word_offsets: np.ndarray,
        text_id: int,
        template_id: int,
        low: int,
        high: int,
    ) -> _Match | None:
        template_words = self._words[template_id]
        required = self._required[template_id]
        text_words = np.full(high - low + len(template_words), -1)
        start = max(low, word_offsets[text_id])
        stop = min(low + len(text_words), word_offsets[text_id + 1])
        ids = [self._word_ids.get(word, -1) for word in letters.words(start, stop)]
        if not set(ids).issuperset(template_words[required].tolist()):
            return None

        text_words[start - low : stop - low] = ids
        score, pairs = align(template_words, text_words, high - low + 1)
        coverage = len(pairs) / len(template_words)
        if (
            coverage < self._min_coverage
            or required[pairs[:, 0]].sum() < required.sum()
        ):
            return None
        return _Match(
            score,
            coverage,
            self._licenses[template_id],
            text_id,
            *(low + pairs[[0, -1], 1]),
        )


def _get_filter_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Extract the middle bits, as winnowing biases the high bits and the low bits mix poorly."""
    return (fingerprints.view(np.int64) >> 24) & (2**_FILTER_BITS - 1)
