import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from epipanel.llm import queries
from epipanel.llm.language_model import TrainingConfig, train_language_model
from epipanel.llm.maxent import SMOOTHING, WEIGHT_ROW_WIDTH, MaxentModel, Tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_by_doc_id,
    lowercase_ascii,
    prose,
    read_sample_table,
    with_ids,
    split_words,
)
from tests.support import assert_same_rows

SMALL_TRAINING_CONFIG = TrainingConfig(table_bits=12, frequent_words=50)


def compute_unigram_scores(training_texts, rows):
    def tokenize(text):
        return [*split_words(lowercase_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    doc_frequencies = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(n > 0 for n in freqs),
            sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
        )
        for doc_id, freqs in doc_frequencies
    ]


def make_random_model(n_frequent, weights):
    """Return a model and its unigram distribution for words 1 to 400, where word n has count 1000 // n."""
    words = np.arange(1, 401)
    counts = 1000 // words
    smoothed_total = counts.sum() + SMOOTHING * (len(words) + 1)
    model = MaxentModel(
        words[:n_frequent],
        counts[:n_frequent],
        smoothed_total,
        weights,
        SMALL_TRAINING_CONFIG.contexts,
    )
    return model, (np.append(counts, 0) + SMOOTHING) / smoothed_total


@pytest.mark.parametrize("n_frequent", [0, 20, 300, 400])
def test_next_word_probabilities_sum_to_one(n_frequent):
    weights = (
        np.random.default_rng(0).normal(size=(64, WEIGHT_ROW_WIDTH)).astype(np.float32)
    )
    model, unigram_probs = make_random_model(n_frequent, weights)
    trigrams = np.array([[7, 3, word] for word in range(1, 402)])
    lifts = model.log10_lifts(Tokens(trigrams.ravel(), np.full(401, 3)))[2::3]
    assert unigram_probs @ 10**lifts == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights, direction = rng.normal(size=(2, 64, WEIGHT_ROW_WIDTH))
    tokens = Tokens(rng.integers(1, 500, 200), np.array([120, 80]))
    observed, expected = np.zeros((2, 64, WEIGHT_ROW_WIDTH))
    make_random_model(300, weights)[0].tally(tokens, observed, expected)
    objective_plus, objective_minus = (
        make_random_model(300, weights + step * direction)[0].log10_lifts(tokens).sum()
        * math.log(10)
        for step in (1e-5, -1e-5)
    )
    assert ((observed - expected) * direction).sum() == pytest.approx(
        (objective_plus - objective_minus) / 2e-5, rel=1e-5
    )


def test_counts_are_exact_for_frequent_rare_and_unknown_words(spark):
    training_texts = [
        *(prose(80, seed) for seed in range(40)),
        *EDGE_CASE_TEXTS,
        *[prose(80)] * 20,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(300_000, seed=99)]),
        (None, "ONE éa"),
        (3, "one"),
    ]
    model = train_language_model(
        documents(spark, training_texts).repartition(3), SMALL_TRAINING_CONFIG
    )
    assert len(model.parameters["words"]) <= SMALL_TRAINING_CONFIG.frequent_words
    conflicting_columns = {name: lit("x") for name in ("row", "score", "id", "word")}
    scored_df = model.score(with_ids(spark, rows).withColumns(conflicting_columns))
    assert_same_rows(
        scored_df.drop("score"), compute_unigram_scores(training_texts, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_learns_skip_gram_features_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("epipanel.llm.language_model.TOKENS_PER_TASK", 100)
    rng = random.Random(0)
    pairs = [rng.choice([("open", "close"), ("left", "right")]) for _ in range(600)]
    docs = documents(spark, [f"{a} gap{rng.random()} {b}" for a, b in pairs])
    eval_docs = documents(spark, ["open unseen close", "open unseen right"])
    scores, repartitioned_scores = (
        collect_column_by_doc_id(
            train_language_model(corpus, SMALL_TRAINING_CONFIG).score(eval_docs),
            "score",
        )
        for corpus in (docs, docs.repartition(5))
    )
    assert scores[0] > scores[1] + 1
    assert repartitioned_scores == pytest.approx(scores, abs=1e-4)


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []), SMALL_TRAINING_CONFIG)
    assert model.score(documents(spark, [])).isEmpty()
    assert_same_rows(
        model.score(documents(spark, ["any words"])), [(0, 3, 0, 0.0, 0.0)]
    )


def test_sample_report_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_sample_table(sample_dir)]
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    report = queries.language_scores(spark, str(sample_dir))
    baseline_df = report.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_same_rows(baseline_df, compute_unigram_scores(training_texts, rows))
    held_out = report.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(training_texts)
    assert held_out[0].train_tokens == sum(
        len(split_words(text)) + 1 for text in training_texts
    )
    assert (
        np.median([(row.score - row.base_score) / row.n_tokens for row in held_out])
        > 0.05
    )
