import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from epipanel.llm.batches import annotate_with_kernel, slice_text_batches
from epipanel.llm.words import Words, hash_strings, word_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_by_doc_id,
    split_words,
)
from tests.support import get_executed_plan


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\t\x0b\x1c\x00\x85é😀", max_size=30)))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.strings.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.sizes.tolist() == [len(split_words(text)) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\x00é", max_size=20)))
def test_hashes_match_if_and_only_if_strings_are_equal(strings):
    hashes = hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


def test_batch_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 4, None, "b" * 7, "c" * 50, "d", ""])
    assert slice_text_batches(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert slice_text_batches(texts[:0]) == []


def test_spark_word_count_matches_python_reference(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "n", word_count(col("text"))
    )
    assert collect_column_by_doc_id(counts_df, "n") == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_kernel_is_evaluated_once_when_filtering_on_its_output(spark):
    def compute_lengths(texts):
        return {"n": [len(text) for text in texts.to_pylist()]}

    docs = documents(spark, ["abc", None, "abcdefgh", "ab"]).withColumn(
        "N", lit("clash")
    )
    filtered_df = annotate_with_kernel(
        docs, col("text"), compute_lengths, "n long", batch_bytes=2
    ).filter("n > 2")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == ["doc_id", "text", "n"] and collect_column_by_doc_id(
        filtered_df, "n"
    ) == [3, 8]
