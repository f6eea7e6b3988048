import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from epipanel.llm import queries
from epipanel.llm.compression import (
    Terms,
    build_compression_dictionary,
    compute_window_savings,
)
from epipanel.llm.toxicity import (
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity_model,
)
from epipanel.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_by_doc_id,
    generate_words,
    prose,
    read_sample_table,
    with_ids,
)

# These insults are made up for the tests.
INSULTS = ["grubwit", "snarkle", "dolt", "blatherpox"]


def rant(n_words, seed):
    rng = random.Random(seed)
    words = generate_words(n_words, seed)
    for _ in range(2 + n_words // 40):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + "!")
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where a third of the documents are near-duplicates of one toxic text."""
    texts = [
        rant(60 + n % 200, n) if n % 5 == 0 else prose(60 + n % 200, n)
        for n in range(600)
    ]
    texts += [f"{rant(400, seed=-1)} copy{n}" for n in range(300)]
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in range(900)]
    labels += [(0, 0), (1, 0), (None, 1), (2, None), (3, 7), (10**6, 1)]
    docs = with_ids(spark, [*enumerate(texts), (None, "x"), (1, texts[1])])
    conflicting_columns = {name: lit("x") for name in ("label", "id", "fold", "toxic")}
    return train_toxicity_model(
        docs.withColumns(conflicting_columns), make_labels_df(spark, labels)
    )


def test_only_windows_with_dictionary_terms_have_compression_savings():
    insult_dictionary = build_compression_dictionary(
        Terms.of(pa.array(INSULTS)).codes.ravel()
    )
    words = generate_words(200)
    words[70], words[199] = "«GRUBWIT»,", "snarkling"
    terms = Terms.of(pa.array([" ".join(words), "", "dolt"]))
    savings, n_windows = compute_window_savings(
        terms, build_compression_dictionary([]), insult_dictionary, window_words=64
    )
    assert n_windows.tolist() == [4, 1, 1]
    assert (savings > 0).tolist() == [False, True, False, True, False, True]
    assert (
        compute_window_savings(
            terms, insult_dictionary, build_compression_dictionary([]), 64
        )[0]
        == -savings
    ).all()


def test_classifies_unseen_texts(spark, model):
    texts = [
        make_text(n, 5_000 + n)
        for n in range(20, 620, 6)
        for make_text in (prose, rant)
    ]
    scores = np.array(
        collect_column_by_doc_id(
            score_toxicity(documents(spark, texts), model), "toxicity"
        )
    )
    assert scores[::2].max() < 0.3 <= scores[1::2].min()


def test_does_not_flag_benign_words_from_toxic_near_duplicates(spark, model):
    benign_text = " ".join(generate_words(400, seed=-1))
    assert (
        score_toxicity(documents(spark, [benign_text]), model).first().n_toxic_windows
        == 0
    )


def test_handles_edge_case_inputs_and_long_text_with_toxic_suffix(spark, model):
    toxic_suffix_text = f"{prose(200_000)} {rant(4_000, 1)}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, ""), (99, toxic_suffix_text)]
    docs = with_ids(spark, rows).withColumn("Toxicity", lit("x"))
    *edge_case_rows, long_row = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert len(edge_case_rows) == len(rows) - 1 and all(
        0 < row.toxicity < 0.1 for row in edge_case_rows
    )
    assert long_row.n_windows > 200_000 / 64 and long_row.n_toxic_windows > 30
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 0), (1, 1), (2, 1)]], ids=str
)
def test_insufficient_labels_yield_constant_score(spark, labels):
    docs = documents(spark, [prose(50), None, "", rant(50, 0)])
    model = train_toxicity_model(
        docs, make_labels_df(spark, labels), ToxicityTrainingConfig(max_per_label=1)
    )
    (score,) = set(collect_column_by_doc_id(score_toxicity(docs, model), "toxicity"))
    assert 0 < score < 1


def test_sample_report_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    report = queries.toxicity_scores(spark, str(data_dir)).filter("held_out")
    predictions = dict(report.select("doc_id", "predicted").collect())
    labels = [
        row
        for row in read_sample_table(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    false_positive_rate, recall = (
        np.mean([predictions[row["doc_id"]] for row in labels if row["toxic"] == label])
        for label in (0, 1)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.02
