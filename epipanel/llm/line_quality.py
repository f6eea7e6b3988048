"""Line-level quality filtering: remove non-prose lines, then reject texts that lose too much."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from epipanel.functions.columns import column
from epipanel.llm.batches import annotate_with_kernel, to_numpy_mask
from epipanel.llm.ragged import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_list_lengths,
    sums,
    to_list_array,
    get_utf8_buffers,
)
from epipanel.llm.words import Words, hash_strings, splitmix64

SYMBOLS = "#*$%&|<>"
# Punctuation that is rare in prose but common in markup, code and overly emphatic text.
NOISY_PUNCTUATION = "#*$%&<>{}=^~!?"
# Sentence or clause terminators, optionally followed by closing quotes and brackets.
SENTENCE_END = r"""(?:[.!?:;…؟।]["'’”»)\]]*(?:\s|$)|[。！？])"""
# Separators between menu or breadcrumb items.
MENU_SEPARATOR = r"\||\s[>›»•·]\s"
# Patterns for lines that contain only a navigation link.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "contact us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to (main )?content",
)
# Phrases that identify a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of (use|service)",
    "uses? cookies",
)
REPEAT_WINDOW = 3

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long,
    lost_chars long, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Patterns and thresholds for removing lines and rejecting documents.

    A line containing at least one word is removed by the first rule that matches:

    - navigation: it matches one of the ``navigation_lines``, or is a menu whose items average at
      most ``max_item_words`` words;
    - boilerplate: it duplicates an earlier line, or has at most ``max_notice_words`` words and
      contains one of the ``boilerplate_phrases``;
    - punctuation: it has no sentence terminator, or has more than ``max_marks_per_word`` noisy
      punctuation marks per word, not counting the first mark.

    Line and phrase patterns are case-insensitive regular expressions.
    """

    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    max_item_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 30
    max_marks_per_word: float = 0.5
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to ``docs``.

    Metrics on the original text are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` flags texts that are too short
    or too repetitive by these metrics. Cleaning metrics are the number of lines removed by each
    rule and ``lost_chars`` (code points in the removed words). ``kept`` is true unless
    ``base_failed`` is set or too much text was removed.

    Texts are evaluated in full. Null texts are treated as empty and therefore fail. All rows are
    preserved, including duplicates, and empty input yields empty output. Existing columns with the
    same names as the output columns are overwritten.
    """
    metrics_df = annotate_with_kernel(
        docs,
        column(text_column),
        partial(_compute_quality_metrics, rules=rules),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return rows that pass ``assess_quality``, with cleaned text and other columns unchanged."""
    packed_df = docs.select(struct("*").alias("row"), column(text_column).alias("text"))
    filtered_df = assess_quality(packed_df, rules).where("kept")
    output_columns = {name: col("row")[name] for name in docs.columns}
    output_columns[text_column] = col("clean_text")
    return filtered_df.select(
        *(expr.alias(name) for name, expr in output_columns.items())
    )


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> dict:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    n_lines = get_list_lengths(line_lists)
    sum_per_text = partial(sums, offsets=sizes_to_offsets(n_lines))

    words = Words.of(lines)
    word_chars = sums(pc.utf8_length(words.strings).to_numpy(), words.offsets)
    is_duplicate = (words.sizes > 0) & _is_duplicate_in_text(
        hash_strings(lines), sizes_to_parent_indices(n_lines), keep="first"
    )

    is_navigation = _is_navigation(lines, words.sizes, rules)
    is_boilerplate = ~is_navigation & (
        is_duplicate | _is_boilerplate(lines, words.sizes, rules)
    )
    has_bad_punctuation = (
        ~is_navigation
        & ~is_boilerplate
        & _has_bad_punctuation(lines, words.sizes, rules)
    )
    is_removed = is_navigation | is_boilerplate | has_bad_punctuation
    clean_lines = to_list_array(lines.filter(~is_removed), sum_per_text(~is_removed))
    return {
        "n_words": sum_per_text(words.sizes),
        "word_chars": sum_per_text(word_chars),
        "n_symbols": _count_ascii_chars(SYMBOLS, texts),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": _count_repeated_words(
            Words(words.strings, sum_per_text(words.sizes))
        ),
        "n_navigation_lines": sum_per_text(is_navigation),
        "n_boilerplate_lines": sum_per_text(is_boilerplate),
        "n_punctuation_lines": sum_per_text(has_bad_punctuation),
        "lost_chars": sum_per_text(word_chars * is_removed),
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    has_short_items = n_words - n_separators <= rules.max_item_words * (
        n_separators + 1
    )
    is_link = _matches_any(
        lines, [rf"^\PL*(?:{pattern})\PL*$" for pattern in rules.navigation_lines]
    )
    return ((n_separators > 0) & has_short_items) | is_link


def _is_boilerplate(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words <= rules.max_notice_words) & _matches_any(
        lines, rules.boilerplate_phrases
    )


def _has_bad_punctuation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    is_noisy = (
        _count_ascii_chars(NOISY_PUNCTUATION, lines) - 1
        > rules.max_marks_per_word * n_words
    )
    return (n_words > 0) & (is_noisy | ~_matches_any(lines, [SENTENCE_END]))


def _matches_any(lines: pa.Array, patterns: list[str] | tuple[str, ...]) -> np.ndarray:
    if not patterns:
        return np.zeros(len(lines), bool)
    return to_numpy_mask(
        pc.match_substring_regex(lines, "|".join(patterns), ignore_case=True)
    )


def _count_ascii_chars(ascii_characters: str, strings: pa.Array) -> np.ndarray:
    data, offsets = get_utf8_buffers(strings)
    byte_mask = np.isin(np.arange(256), list(ascii_characters.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.grams(REPEAT_WINDOW)
    is_repeat_start = (words.remaining >= REPEAT_WINDOW) & _is_duplicate_in_text(
        ngrams, words.owners, keep=False
    )
    in_repeat = np.logical_or.reduce(
        [np.roll(is_repeat_start, shift) for shift in range(REPEAT_WINDOW)]
    )
    return sums(in_repeat, words.offsets)


def _is_duplicate_in_text(
    fingerprints: np.ndarray, text_ids: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Flag duplicate fingerprints within each text. ``keep`` works as in pandas ``duplicated``."""
    return pd.Index(fingerprints + splitmix64(text_ids)).duplicated(keep)
