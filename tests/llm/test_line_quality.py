import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from epipanel.llm import queries
from epipanel.llm.line_quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_by_doc_id,
    prose,
    read_sample_table,
    with_ids,
    split_words,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "é😀 ", "#<", "\n", "\r\n", "\t", " ", "a b c\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, prose(49), prose(50), prose(400_000) + "\nend.\nend."]
    assessed_df = assess_quality(documents(spark, texts))
    expected = [(doc_id, *measures(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(assessed_df, "doc_id", *METRIC_COLUMNS) == expected


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | About us | Shop.", "navigation"),
        ("News > World > Europe", "navigation"),
        ("Read more »", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("Opening line.", "boilerplate"),
        ("A heading without an end", "punctuation"),
        ("BUY!! IT!! NOW!!", "punctuation"),
        ("so### many$$$ marks.", "punctuation"),
        ("Why?", None),
        ("“It rose by 5%,” they said.”", None),
        ("The condition a > b holds for each of the values in this list.", None),
        ("これは文です。", None),
        ("  ", None),
    ],
)
def test_rules_are_applied_per_line(spark, line, rule):
    lines = ["Opening line.", line, prose(80)]
    row = assess_quality(documents(spark, ["\n".join(lines)])).first()
    violated_rules = [
        name
        for name in ("navigation", "boilerplate", "punctuation")
        if row[f"n_{name}_lines"]
    ]
    assert violated_rules == ([rule] if rule else []) and row.kept
    assert row.clean_text == "\n".join(lines[::2] if rule else lines)


def test_rejects_document_when_too_much_text_is_removed(spark):
    texts = [f"{'a' * 59}.\n{'b' * n_removed}" for n_removed in (40, 41)]
    assessed_df = assess_quality(documents(spark, texts), QualityRules(min_words=1))
    assert collect_column_by_doc_id(assessed_df, "kept") == [True, False]


def test_handles_edge_case_inputs(spark):
    text = prose(60)
    rows = [
        (None, text),
        (1, f"menu\n{text}"),
        (1, f"menu\n{text}"),
        (2, None),
        (3, ""),
    ]
    docs = with_ids(spark, rows).withColumns(
        {name: lit(7) for name in ("KEPT", "row", "a.b")}
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == [
        (None, text, 7, 7, 7),
        (1, text, 7, 7, 7),
        (1, text, 7, 7, 7),
    ]
    assert assess_quality(docs).filter("kept").count() == 3
    assert filter_by_quality(docs.limit(0)).isEmpty()


def test_sample_report_agrees_with_labels(spark, sample_dir):
    report = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(sample_dir)).collect()
    }
    for doc in read_sample_table(sample_dir):
        assert tuple(
            report[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ) == measures(doc["text"])
    labeled_rows = [
        (report[label["doc_id"]], label["quality"])
        for label in read_sample_table(sample_dir, "labels")
    ]
    is_correct = [
        row.kept == quality for row, quality in labeled_rows if not row.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
