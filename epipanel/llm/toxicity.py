"""Toxicity classification by compression distance.

Text is considered toxic if it compresses better with the toxic dictionary than the non-toxic one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from epipanel.functions.columns import column
from epipanel.llm.batches import annotate_with_kernel, to_numpy_mask, slice_text_batches
from epipanel.llm.compression import (
    Terms,
    build_compression_dictionary,
    compute_window_savings,
)
from epipanel.llm.minhash import build_shingle_sets
from epipanel.llm.ragged import sizes_to_offsets, sizes_to_parent_indices, sums
from epipanel.llm.words import splitmix64
from epipanel.operators.ordering import top_k_per_group
from epipanel.sources.scratch import materialize, releasing_scratch

# Candidate minimum savings, in bytes, for a window to count as toxic. Calibration selects one.
THRESHOLDS = (1, 4, 8, 12, 16, 24)

_N_FOLDS = 4
_NEAR_DUPLICATE_KEYS = 3
_COUNT_BYTES = 4 * 2**20
_RIDGE_PENALTY = 0.1
_SAVINGS_SCHEMA = "n_words long, peak_saving long, savings array<long>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity classifier.

    Training uses at most ``max_per_label`` documents per label, sampled by a hash of their ids.
    Each label's dictionary holds at most ``max_terms`` words and stems: those more than
    ``min_lift`` times as frequent in that class as in the other, with a G statistic of at least
    ``min_evidence``. ``window_words`` is the window size in words.
    """

    max_per_label: int = 20_000
    max_terms: int = 8_192
    min_lift: float = 4.0
    min_evidence: float = 20.0
    window_words: int = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class compression dictionaries, a window savings threshold, and logistic coefficients."""

    ordinary: bytes
    toxic: bytes
    window_words: int
    threshold: int
    coefficients: tuple[float, ...]

    def judge(self, texts: pa.Array) -> dict:
        terms = Terms.of(texts)
        savings, n_windows = compute_window_savings(
            terms, self.ordinary, self.toxic, self.window_words
        )
        offsets = sizes_to_offsets(n_windows)
        is_toxic = savings >= self.threshold
        peaks = np.maximum.reduceat(savings, offsets[:-1])
        features = _build_features(
            terms.sizes, peaks, sums(savings * is_toxic, offsets)
        )
        return {
            "toxicity": _sigmoid(features @ self.coefficients),
            "n_windows": n_windows,
            "n_toxic_windows": sums(is_toxic, offsets),
        }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability of label 1, and the total and toxic window counts.

    The score depends only on the text, which is not truncated. Null text is treated as empty and
    scored like any text without a toxic window. All rows are preserved, including duplicates.
    Existing ``toxicity``, ``n_windows`` and ``n_toxic_windows`` columns are replaced.
    """
    schema = "toxicity double, n_windows long, n_toxic_windows long"
    return annotate_with_kernel(docs, column(text_column), model.judge, schema)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit both dictionaries and the calibration on the ``docs`` labelled 0 or 1 in ``labels``.

    Calibration uses out-of-fold savings: each document is scored with dictionaries fitted without
    it. Near-duplicates are removed before fitting. Other labels and null ids are ignored, and an id
    with conflicting labels is treated as toxic. With fewer than two classes, the model predicts the
    smoothed positive rate for every text.
    """
    label = column(label_column).cast("int")
    valid_labels = labels.select(
        column(id_column).alias("id"), label.alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )

    with releasing_scratch(docs.sparkSession):
        label_table = materialize(
            valid_labels, "labels", n_toxic=count_if(col("label") == 1)
        )
        n_toxic = label_table.observed["n_toxic"]
        # Smooth with pseudo-counts (1 toxic, 9 non-toxic) to keep the log odds finite.
        prior = math.log((n_toxic + 1) / (label_table.n_rows - n_toxic + 9))
        sample = _deduplicate_sample(
            _sample_by_label(texts, label_table.frame, config.max_per_label)
        )
        *fold_dictionaries, final_dictionaries = _build_fold_dictionaries(
            sample, config
        )
        savings = _compute_held_out_savings(
            sample, fold_dictionaries, config.window_words
        )
    return ToxicityModel(
        *final_dictionaries, config.window_words, *_calibrate(savings, prior)
    )


def _sample_by_label(
    texts: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return the ``id``, ``text`` and ``label`` of up to ``max_per_label`` documents per label."""
    by_label = [labels.where(col("label") == label) for label in (0, 1)]
    non_toxic, toxic = (
        df.orderBy(xxhash64("id")).limit(max_per_label) for df in by_label
    )
    sampled = texts.join(broadcast(non_toxic.union(toxic)), "id")
    return sampled.groupBy("id", "label").agg(F.min("text").alias("text"))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates from the size-limited ``sample`` and assign each text a ``fold``.

    Many copies of one toxic text would make all its words look toxic. Near-duplicates share some
    of their smallest shingle hashes, so these serve as deduplication keys: a text is kept only if
    it ranks first within its label for every one of its keys.
    """

    def compute_dedup_keys(batch: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(batch, shingle_words=3)
        return {
            "keys": [
                shingles[:_NEAR_DUPLICATE_KEYS].view(np.int64)
                for shingles in shingle_sets
            ]
        }

    keyed = annotate_with_kernel(
        sample, col("text"), compute_dedup_keys, "keys array<long>"
    )
    keyed = materialize(
        keyed.withColumn("turn", xxhash64("id", "text")), "sample"
    ).frame
    exploded = keyed.select("turn", "label", explode("keys").alias("key"))
    first_per_key = exploded.groupBy("key", "label").agg(F.min("turn").alias("turn"))
    return (
        keyed.join(broadcast(first_per_key.groupBy("turn").count()), "turn", "left")
        .where(zeroifnull("count") == size("keys"))
        .select("text", "label", pmod("turn", _N_FOLDS).cast("int").alias("fold"))
    )


def _build_fold_dictionaries(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> list[tuple[bytes, bytes]]:
    """Build a (non-toxic, toxic) dictionary pair per held-out fold, then one from all folds."""
    groups = [(fold, label) for fold in range(_N_FOLDS) for label in (0, 1)]
    count_columns = [f"n_{fold}_{label}" for fold, label in groups]

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_text_batches(batch["text"], _COUNT_BYTES):
                terms, counts = _count_terms(batch[rows])
                yield pa.record_batch([terms, *counts], ["term", *count_columns])

    partial_counts = sample.mapInArrow(
        count_partition_terms,
        ", ".join(f"{name} long" for name in ["term", *count_columns]),
    )
    summed = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    counts = materialize(
        summed, "terms", **{name: F.sum(name) for name in count_columns}
    )

    def score_terms(held_out_fold: int, label: int) -> Column:
        class_columns, other_columns = (
            [
                name
                for name, group in zip(count_columns, groups)
                if group[0] != held_out_fold and group[1] == class_label
            ]
            for class_label in (label, 1 - label)
        )
        totals = [
            1 + sum(counts.observed[name] or 0 for name in names)
            for names in (class_columns, other_columns)
        ]
        g_score = _g_statistic(
            expr("+".join(class_columns)),
            expr("+".join(other_columns)),
            *totals,
            config,
        )
        return struct(
            lit(2 * held_out_fold + label).alias("slot"), g_score.alias("strength")
        )

    score_exprs = [
        score_terms(fold, label) for fold in range(_N_FOLDS + 1) for label in (0, 1)
    ]
    term_scores = counts.frame.select("term", inline(array(*score_exprs)))
    significant_terms = term_scores.where(col("strength") >= config.min_evidence)
    sort_order = [desc("strength"), col("term")]
    top_terms = top_k_per_group(
        significant_terms, ["slot"], sort_order, config.max_terms, "rank"
    )
    terms = dict(top_terms.groupBy("slot").agg(collect_list("term")).collect())
    dictionaries = [
        build_compression_dictionary(terms.get(slot, []))
        for slot in range(len(score_exprs))
    ]
    return list(zip(dictionaries[::2], dictionaries[1::2]))


def _count_terms(sample: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and their counts by fold and label.

    Each distinct word in a text adds one to its own count and one to its stem's.
    """
    terms = Terms.of(sample["text"].fill_null(""))
    doc_indices = sizes_to_parent_indices(terms.sizes)
    is_first = ~pd.Index(
        terms.codes[:, 1] + splitmix64(doc_indices).view(np.int64)
    ).duplicated()
    group_ids = (2 * sample["fold"].to_numpy() + sample["label"].to_numpy())[
        doc_indices[is_first]
    ]
    term_indices, unique_terms = pd.factorize(terms.codes[is_first].ravel())
    flat_indices = np.repeat(group_ids, 2) * np.int64(len(unique_terms)) + term_indices
    counts = np.bincount(flat_indices, minlength=2 * _N_FOLDS * len(unique_terms))
    return unique_terms, counts.reshape(2 * _N_FOLDS, -1)


def _g_statistic(
    class_count: Column,
    other_count: Column,
    class_total: int,
    other_total: int,
    config: ToxicityTrainingConfig,
) -> Column:
    """Return a term's G statistic for a class, or null unless its lift exceeds ``min_lift``."""
    pooled_rate = (class_count + other_count) / (class_total + other_total)
    contributions = [
        when(n > 0, n * log(n / (pooled_rate * total))).otherwise(0.0)
        for n, total in ((class_count, class_total), (other_count, other_total))
    ]
    return when(
        class_count / class_total > config.min_lift * other_count / other_total,
        2 * sum(contributions),
    )


def _compute_held_out_savings(
    sample: DataFrame, fold_dictionaries: list[tuple[bytes, bytes]], window_words: int
) -> pa.Table:
    """Return each sampled text's label and total out-of-fold savings at each of ``THRESHOLDS``."""

    def compute_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for rows in slice_text_batches(fold_batch["text"]):
                    terms = Terms.of(fold_batch["text"][rows].fill_null(""))
                    savings, n_windows = compute_window_savings(
                        terms, *dictionaries, window_words
                    )
                    offsets = sizes_to_offsets(n_windows)
                    totals = [
                        sums(savings * (savings >= threshold), offsets)
                        for threshold in THRESHOLDS
                    ]
                    yield pa.record_batch(
                        {
                            "label": fold_batch["label"][rows],
                            "n_words": terms.sizes,
                            "peak_saving": np.maximum.reduceat(savings, offsets[:-1]),
                            "savings": list(np.column_stack(totals)),
                        }
                    )

    return sample.mapInArrow(compute_savings, f"label int, {_SAVINGS_SCHEMA}").toArrow()


def _calibrate(savings: pa.Table, prior: float) -> tuple[int, tuple[float, ...]]:
    """Return the threshold and logistic coefficients with the lowest loss.

    The sample's class balance differs from the corpus's, so the intercept is corrected using
    ``prior``, the corpus log odds.
    """
    is_toxic = to_numpy_mask(pc.equal(savings["label"], 1))
    if is_toxic.all() or not is_toxic.any():
        return THRESHOLDS[0], (prior, 0.0, 0.0, 0.0)

    n_words = savings["n_words"].to_numpy()
    peaks = savings["peak_saving"].to_numpy()
    totals = pc.list_flatten(savings["savings"]).to_numpy().reshape(len(savings), -1)
    fits = [
        _fit_logistic(_build_features(n_words, peaks, total), is_toxic)
        for total in totals.T
    ]
    best = int(np.argmin([loss for loss, _ in fits]))
    coefficients = fits[best][1]
    coefficients[0] += prior - math.log(is_toxic.sum() / (~is_toxic).sum())
    return THRESHOLDS[best], tuple(coefficients.tolist())


def _build_features(
    n_words: np.ndarray, peak: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Build the feature matrix for logistic calibration.

    The columns are an intercept and the log1p of the total savings in toxic windows, that total
    per 100 words, and the peak window savings.
    """
    per_100_words = 100 * total / np.maximum(n_words, 100)
    return np.column_stack(
        [np.ones(len(total)), *np.log1p([total, per_100_words, peak.clip(0)])]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with Newton's method and return the loss and coefficients.

    A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    ridge = _RIDGE_PENALTY * (np.arange(features.shape[1]) > 0)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + ridge @ weights**2 / 2

    coefficients = np.zeros(features.shape[1])
    improvement = math.inf
    while improvement > 1e-9:
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + ridge * coefficients
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        previous_loss = compute_loss(coefficients)
        while (improvement := previous_loss - compute_loss(coefficients - step)) < 0:
            step /= 2
        coefficients -= step
    return compute_loss(coefficients), coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
