"""Predefined reports over a data directory with ``documents``, ``labels`` and ``embeddings``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from epipanel.llm.language_model import train_language_model
from epipanel.llm.license_scan import find_licenses
from epipanel.llm.line_quality import assess_quality
from epipanel.llm.minhash import SimilarityConfig
from epipanel.llm.mixing import MixConfig, round_robin_weights, plan_mix
from epipanel.llm.near_duplicates import cluster_near_duplicates
from epipanel.llm.neighbours import build_index
from epipanel.llm.pieces import PieceCodec, encode_pieces, load_codec
from epipanel.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, find_secrets
from epipanel.llm.sharding import assign_shards, compute_shard_id
from epipanel.llm.toxicity import score_toxicity, train_toxicity_model
from epipanel.sources.dataset import load, spread
from epipanel.sources.filesystem import join_path
from epipanel.sources.scratch import materialize_and_clean_up

N_SHARDS = 16
N_NEIGHBOURS = 20
TOXICITY_THRESHOLD = 0.3
TRAINING_MIX = MixConfig(round_robin_weights(5, 2, 1), epochs=1.5, max_repeats=2)
PIECE_MODEL = "piece_bpe_32k.model"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of pattern matches, and spans as text."""
    scanned = find_secrets(load(spark, data_dir, "documents").select("doc_id", "text"))

    def count_findings(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    pattern_spans = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return scanned.select(
        "doc_id",
        *(
            count_findings(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("secrets"), "kind").alias("spans"),
        count_findings(ENTROPY_KIND).alias("n_entropy"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and line cleaning statistics."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    ]
    checksum = crc32("clean_text").alias("clean_crc32")
    return assess_quality(_load_texts(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns, checksum
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter("vec_id % 20 = 0")
    return materialize_and_clean_up(
        spark,
        "neighbours",
        lambda: build_index(embeddings).search(query_vectors, N_NEIGHBOURS),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text = coalesce("text", lit(""))
    manifest = load(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(manifest, N_SHARDS)
    return sharded.withColumn("grown_shard", compute_shard_id(sharded, N_SHARDS + 1))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 0.85."""
    return cluster_near_duplicates(
        _load_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    docs = _load_texts(spark, data_dir)
    held_out = _in_fold(0, of=10)

    def train_and_score() -> DataFrame:
        model = train_language_model(docs.filter(~held_out))
        return model.score(docs).select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )

    return materialize_and_clean_up(spark, "scores", train_and_score)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with the parity and round-trip check results."""
    encoded = encode_pieces(_load_texts(spark, data_dir), load_default_codec(spark))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "parity", "round_trip")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their spans as text, and the highest template coverage."""
    matches = col("licenses")
    return find_licenses(_load_texts(spark, data_dir)).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches.license)), ",").alias("licenses"),
        coalesce(array_max(matches.coverage), lit(0.0)).alias("coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained with 25% of the labels held out."""
    docs = _load_texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    mix_plan = plan_mix(load(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def load_default_codec(spark: SparkSession, model_dir: str | None = None) -> PieceCodec:
    """Load the corpus tokenizer from ``model_dir``, defaulting to the local ``TOKENIZER_DIR``."""
    model_dir = model_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return load_codec(spark, join_path(model_dir, PIECE_MODEL))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",")
