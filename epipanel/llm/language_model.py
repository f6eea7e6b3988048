"""Train a hashed maximum-entropy language model on a corpus and use it to score texts."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from epipanel.functions.columns import column
from epipanel.llm.batches import slice_text_batches
from epipanel.llm.maxent import (
    SMOOTHING,
    WEIGHT_ROW_WIDTH,
    MaxentModel,
    Tokens,
    newton_step,
)
from epipanel.llm.ragged import sums, to_list_array
from epipanel.operators.joins import LookupTable
from epipanel.sources.scratch import materialize, releasing_scratch

# A task flushes its word counts after buffering this many tokens. A gradient needs to cover about
# as many to justify its transfer cost.
TOKENS_PER_TASK = 4_000_000
# Once all cores are busy, gradient tasks grow to this size, so a failure costs only a few minutes.
MAX_TOKENS_PER_TASK = 256_000_000

_ROWS_PER_BLOCK = 1_024
_COUNT_BLOCK_SCHEMA = "block int, sums binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model features and training schedule.

    Each entry in ``contexts`` defines a feature from the tokens at those offsets before the word:
    by default a bigram, a trigram and a skip-gram. Features are hashed into 2 ** ``table_bits``
    weight rows. At most ``frequent_words`` words are broadcast; rarer ones are looked up by a join.
    The corpus is split into ``n_updates`` shards, with one gradient update per shard.
    ``prior_strength`` regularises each weight, acting as that many pseudo-observations.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    table_bits: int = 18
    frequent_words: int = 2**20
    n_updates: int = 4
    prior_strength: float = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``rare_words`` holds the ``count`` of each ``word`` that is not broadcast."""

    n_tokens: int
    rare_words: DataFrame
    parameters: dict

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the ID and document-level metrics for each row of ``docs``.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` counts tokens seen in
        training. ``score`` is the log10 probability of the text, and ``base_score`` is the same
        under the smoothed unigram model. Null text is treated as empty and has one token. IDs may
        be null or duplicated, and other columns are ignored.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self.parameters)
        texts = docs.select(
            column(id_column).alias("id"), column(text_column).alias("text")
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _score_batches(batches, MaxentModel(**broadcast_params.value))

        schema = f"""
            id {texts.dtypes[0][1]}, n_tokens long, log_counts double, lift double, rare array<long>
        """
        indexed_df = texts.mapInArrow(score_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
        scored_df = materialize(indexed_df, "scores").frame

        # The broadcast model treats rare words as unknown, so correct for those seen in training.
        rare_tokens_df = scored_df.select("row", explode("rare").alias("word"))
        correction = F.sum(log10(1 + col("count") / SMOOTHING))
        corrections_df = (
            LookupTable(self.rare_words, ["word"])
            .attach_to(rare_tokens_df)
            .dropna()
            .groupBy("row")
            .agg(count("*").alias("n_found"), correction.alias("correction"))
        )
        log_mass = math.log10(self.parameters["total_mass"])
        base_score = (
            col("log_counts") + zeroifnull("correction") - col("n_tokens") * log_mass
        )
        return scored_df.join(corrections_df, "row", "left").select(
            col("id").alias(id_column),
            "n_tokens",
            (col("n_tokens") - size("rare") + zeroifnull("n_found")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Build the vocabulary and train on all tokens in ``docs``, ignoring ASCII case.

    Gradients are summed over all tasks before each update, so the model does not depend on how
    ``docs`` is partitioned, up to rounding. Null text is treated as empty, and rows are not
    deduplicated. If ``docs`` is empty, every word is unknown and has probability 1.
    """
    shard_expr = pmod(xxhash64(column(id_column)), config.n_updates)
    texts = docs.select(column(text_column).alias("text"), shard_expr.alias("part"))
    partial_counts_df = texts.select("text").mapInArrow(
        _count_tokens, "word long, count long"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    vocabulary = materialize(word_counts_df, "vocabulary", n_tokens=F.sum("count"))
    n_tokens = vocabulary.observed["n_tokens"] or 0

    is_frequent = col("count") > _find_rare_count_threshold(
        vocabulary.frame, config.frequent_words
    )
    frequent_vocabulary = _sort_vocabulary_by_count(
        vocabulary.frame.filter(is_frequent)
    )
    pa.default_memory_pool().release_unused()
    weights = np.zeros((2**config.table_bits, WEIGHT_ROW_WIDTH), np.float32)
    parameters = {
        **frequent_vocabulary,
        "total_mass": n_tokens + SMOOTHING * (vocabulary.n_rows + 1),
        "weights": weights,
        "contexts": config.contexts,
    }

    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    shard_tokens = n_tokens // config.n_updates
    n_tasks = max(
        min(shard_tokens // TOKENS_PER_TASK + 1, n_cores),
        shard_tokens // MAX_TOKENS_PER_TASK,
    )
    curvature = np.full_like(weights, config.prior_strength)
    for shard_id in range(config.n_updates):
        shard_df = (
            texts.filter(col("part") == shard_id).select("text").coalesce(n_tasks)
        )
        with releasing_scratch(docs.sparkSession):
            for row_slice, observed, expected in _aggregate_feature_counts(
                shard_df, parameters
            ):
                newton_step(
                    weights[row_slice], curvature[row_slice], observed, expected
                )
    return LanguageModel(n_tokens, vocabulary.frame.filter(~is_frequent), parameters)


def _find_rare_count_threshold(vocabulary_df: DataFrame, n_frequent: int) -> int:
    """Return the lowest count threshold exceeded by at most ``n_frequent`` words.

    N tokens produce fewer than sqrt(2N) distinct counts, so the histogram is safe to collect.
    """
    histogram = (
        vocabulary_df.groupBy("count").count().toDF("times", "n_words").toArrow()
    )
    histogram = histogram.sort_by([("times", "descending")])
    rare_counts = histogram["times"].to_numpy()[
        np.cumsum(histogram["n_words"].to_numpy()) > n_frequent
    ]
    return int(rare_counts.max(initial=0))


def _sort_vocabulary_by_count(frequent_df: DataFrame) -> dict[str, np.ndarray]:
    """Collect a bounded vocabulary subset, sorted by descending count and then by word."""
    words, counts = (
        values.to_numpy() for values in frequent_df.select("word", "count").toArrow()
    )
    order = np.lexsort((words, -counts))
    return {"words": words[order], "counts": counts[order]}


def _aggregate_feature_counts(
    texts: DataFrame, parameters: dict
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the observed and expected feature counts in ``texts`` for each block of weight rows.

    Per-task counts are summed by block on the executors. The totals are materialized and then
    fetched to the driver one partition at a time.
    """
    broadcast_params = texts.sparkSession.sparkContext.broadcast(parameters)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaxentModel(**broadcast_params.value)
        counts = np.zeros((2, *broadcast_params.value["weights"].shape))
        for _, tokens in _tokenize_batches(batches):
            model.tally(tokens, *counts)
        for start_row in range(0, counts.shape[1], _ROWS_PER_BLOCK):
            if (block := counts[:, start_row : start_row + _ROWS_PER_BLOCK]).any():
                yield _serialize_block(start_row, block)

    partial_counts_df = texts.mapInArrow(count_features, _COUNT_BLOCK_SCHEMA)
    totals_df = partial_counts_df.repartition("block").mapInArrow(
        _sum_blocks, _COUNT_BLOCK_SCHEMA
    )
    materialized_df = materialize(totals_df, "tallies").frame
    broadcast_params.destroy()
    for start_row, block_bytes in materialized_df.toLocalIterator():
        counts = np.frombuffer(block_bytes, np.float32).reshape(2, -1, WEIGHT_ROW_WIDTH)
        yield slice(start_row, start_row + _ROWS_PER_BLOCK), *counts


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(np.float64)
    for batch in batches:
        for start_row, block_bytes in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[start_row] += np.frombuffer(block_bytes.as_buffer(), np.float32)
    for start_row, block in totals.items():
        yield _serialize_block(start_row, block)


def _serialize_block(start_row: int, block: np.ndarray) -> pa.RecordBatch:
    block_bytes = block.astype(np.float32).tobytes()
    return pa.record_batch(
        {"block": pa.array([start_row], pa.int32()), "sums": [block_bytes]}
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_buffered_tokens() -> pa.RecordBatch:
        words, counts = np.unique_counts(np.concatenate(token_buffer))
        return pa.record_batch({"word": words, "count": counts})

    token_buffer = []
    for _, tokens in _tokenize_batches(batches):
        token_buffer.append(tokens.prints)
        if sum(map(len, token_buffer)) >= TOKENS_PER_TASK:
            yield count_buffered_tokens()
            token_buffer.clear()
    if token_buffer:
        yield count_buffered_tokens()


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: MaxentModel
) -> Iterator[pa.RecordBatch]:
    for batch, tokens in _tokenize_batches(batches):
        counts = model.counts_of(tokens)
        offsets = tokens.offsets
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_tokens": tokens.sizes,
                "log_counts": sums(np.log10(counts + SMOOTHING), offsets),
                "lift": sums(model.log10_lifts(tokens), offsets),
                "rare": to_list_array(
                    tokens.prints[counts == 0], sums(counts == 0, offsets)
                ),
            }
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for row_slice in slice_text_batches(batch["text"]):
            yield batch[row_slice], Tokens.of(batch["text"][row_slice])
