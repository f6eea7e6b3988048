"""Detect and mask credentials using known regex patterns and sliding-window entropy.

All logic is built from column expressions, so a scan is a single pass in the JVM with no shuffle.
"""

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    concat,
    element_at,
    exists,
    get,
    least,
    length,
    lit,
    octet_length,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from epipanel.functions.columns import column

ENTROPY_KIND = "entropy"

# Sums of c * log2(c) use fixed-point arithmetic to avoid floating-point drift as the window slides.
_FIXED_POINT_UNIT = 2.0**-30
# Long runs are scanned in chunks of this many windows, stopping at the first high-entropy chunk.
_CHUNK_SIZE = 1_024


@dataclass(frozen=True)
class SecretPattern:
    """Regex for a known secret format; ``group`` must match at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy threshold for an alphabet.

    A run of ``window`` characters from ``alphabet`` is high-entropy if it has at least ``min_bits``
    bits per character.
    """

    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Hexadecimal, Base32, and Base64 (standard and URL-safe).
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + "234567", window=20, min_bits=3.6),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.9
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Words and numbers, alone or joined into an identifier or a path.
    r"^(?:(?:(?:[A-Z]?[a-z]++)++|[A-Z]++)?+[0-9]*+(?:[+/_-]++|$))++$",
    # UUIDs and integrity digests.
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|123456789|abcdefghi",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The allow-list suppresses entropy findings, never pattern matches."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST


def find_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based code point positions, with ``end`` exclusive. Findings are sorted by
    start, then by pattern order, with entropy last. Within a kind, matches are leftmost and
    non-overlapping.

    An entropy candidate is a maximal run of characters from any of the classes. It is reported if
    any window in it reaches a class's entropy threshold and it contains no allow-list match.

    Texts are scanned in full; null or empty text has no findings. All rows are preserved, including
    duplicates, and empty input gives empty output. An existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(column(text_column), rules, length)
    )


def mask_secrets(
    docs: DataFrame,
    rules: SecretRules = SecretRules(),
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every span that ``find_secrets`` detects with ``mask``.

    Overlapping or adjacent findings are merged into one mask. Null texts and texts without findings
    are unchanged. All rows and all other columns are preserved.
    """
    text = column(text_column)

    def apply_mask(findings: Column) -> Column:
        segments = _evaluate_once(
            text.cast("binary"), lambda utf8: _extract_unmasked_segments(utf8, findings)
        )
        return when(size(findings) > 0, array_join(segments, mask)).otherwise(text)

    # Use byte offsets: seeking to a byte is O(1), whereas seeking to a code point scans the text.
    return docs.withColumn(
        text_column,
        _evaluate_once(_find_secret_spans(text, rules, octet_length), apply_mask),
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all windows of ``run``.

    ``run`` must contain only characters from the class; the result is null if it is shorter than a
    window. A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts. Each
    step updates two counts and the sum incrementally. The window starts as w padding characters.
    """
    width = char_class.window
    terms = [round(n * math.log2(n or 1) / _FIXED_POINT_UNIT) for n in range(width + 2)]
    deltas = array(*(lit(b - a).cast("long") for a, b in zip(terms, terms[1:])))

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - width), lit(0)).alias("leaves"),
                (i >= width - 1).alias("is_full"),
            ),
        )

    def slide_window(state: Column, step: Column) -> Column:
        def update_count(n: Column, code: Column) -> Column:
            return (
                n
                + (code == step.enters).cast("int")
                - (code == step.leaves).cast("int")
            )

        change = (
            deltas[state.counts[step.enters]] - deltas[state.counts[step.leaves] - 1]
        )
        total = state.total + when(step.enters != step.leaves, change).otherwise(0)
        return struct(
            transform(state.counts, update_count).alias("counts"),
            total.alias("total"),
            least(state.lowest, when(step.is_full, total)).alias("lowest"),
        )

    initial_state = struct(
        array_prepend(array_repeat(lit(0), len(char_class.alphabet)), width).alias(
            "counts"
        ),
        lit(terms[width]).cast("long").alias("total"),
        lit(None).cast("long").alias("lowest"),
    )
    codes = transform(split(run, ""), lambda c: position(c, lit(char_class.alphabet)))
    return (
        math.log2(width)
        - aggregate(
            _evaluate_once(codes, build_steps), initial_state, slide_window
        ).lowest
        * _FIXED_POINT_UNIT
        / width
    )


def _find_secret_spans(
    text: Column, rules: SecretRules, length_fn: Callable[[Column], Column]
) -> Column:
    def find_spans(
        order: int, kind: str, pattern: str, predicate: Callable[[Column], Column]
    ) -> Column:
        matches = F.filter(
            _find_regex_matches(text, pattern, length_fn),
            lambda match: predicate(match.value),
        )
        labels = lit(order).alias("order"), lit(kind).alias("kind")
        spans = transform(
            matches,
            lambda match: struct(
                (match.end - length_fn(match.value)).alias("start"),
                *labels,
                match.end.alias("end"),
            ),
        )
        return coalesce(spans, array())

    detectors = [
        (rule.kind, rule.pattern, _has_min_length(rule)) for rule in rules.shapes
    ]
    if rules.classes:
        alphabet = "".join(char_class.alphabet for char_class in rules.classes)
        min_window = min(char_class.window for char_class in rules.classes)
        candidate_pattern = f"{_to_regex_char_class(alphabet)}{{{min_window},}}"
        detectors.append((ENTROPY_KIND, candidate_pattern, _has_high_entropy(rules)))
    sorted_spans = sort_array(
        concat(*(find_spans(i, *detector) for i, detector in enumerate(detectors)))
    )
    fields = ("kind", "start", "end")
    return transform(
        sorted_spans, lambda span: struct(*(span[x].alias(x) for x in fields))
    )


def _has_min_length(rule: SecretPattern) -> Callable[[Column], Column]:
    def predicate(value: Column) -> Column:
        captured = (
            regexp_extract(value, rule.pattern, rule.group) if rule.group else value
        )
        return length(captured) >= rule.min_length

    return predicate


def _has_high_entropy(rules: SecretRules) -> Callable[[Column], Column]:
    def meets_threshold(candidate: Column, char_class: CharacterClass) -> Column:
        char_regex = _to_regex_char_class(char_class.alphabet)
        width = char_class.window
        chunk_pattern = f"(?=({char_regex}{{{width},{_CHUNK_SIZE + width - 1}}})){char_regex}{{1,{_CHUNK_SIZE}}}"
        runs = regexp_extract_all(candidate, lit(chunk_pattern), 1)
        return exists(
            runs, lambda run: max_window_entropy(run, char_class) >= char_class.min_bits
        )

    def predicate(candidate: Column) -> Column:
        is_allowed = is_high_entropy = lit(False)
        for pattern in rules.allow_list:
            is_allowed |= candidate.rlike(pattern)
        for char_class in rules.classes:
            is_high_entropy |= meets_threshold(candidate, char_class)
        return ~is_allowed & is_high_entropy

    return predicate


def _to_regex_char_class(alphabet: str) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]"


def _find_regex_matches(
    text: Column, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the ``value`` and ``end`` offset of each match, or null if there are no matches.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(
            gaps, values, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        matches = zip_with(
            values,
            _evaluate_once(steps, _cumulative_sums),
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches)

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _cumulative_sums(steps: Column) -> Column:
    """Return the inclusive prefix sums of ``steps``.

    Appending copies the array, so the sums are built in blocks of about sqrt(n) elements.
    """
    block_size = ceil(sqrt(size(steps))).cast("int")

    def add_step(totals: Column, step: Column) -> Column:
        return concat(totals, array(element_at(totals, -1) + step))

    def add_block(totals: Column, start: Column) -> Column:
        carry = array(coalesce(try_element_at(totals, lit(-1)), lit(0)))
        block_totals = aggregate(F.slice(steps, start, block_size), carry, add_step)
        return concat(totals, F.slice(block_totals, 2, block_size))

    block_starts = sequence(lit(1), size(steps), block_size)
    return aggregate(block_starts, array().cast("array<int>"), add_block)


def _extract_unmasked_segments(utf8: Column, findings: Column) -> Column:
    """Return the text segments before, between and after the findings.

    With starts and ends sorted independently, a gap exists exactly where an end precedes the next
    start.
    """
    gaps = zip_with(
        array_prepend(sort_array(findings.end), 0),
        array_append(findings.start, length(utf8)),
        lambda end, start: struct(
            (end + 1).alias("first"), (start - end).alias("length")
        ),
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap.length > 0) | (i == 0) | (i == size(findings))
    )
    return transform(
        unmasked, lambda gap: substring(utf8, gap.first, gap.length).cast("string")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise recomputes an expression each time a lambda references it.
    """
    return transform(array(value), lambda x: func(x))[0]
