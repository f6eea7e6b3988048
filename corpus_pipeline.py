"""Convert raw documents to training tokens: clean, deduplicate, mask, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns and keep ``n_chars`` in sync with the text. Null IDs,
languages and sources pass through, extra columns are unchanged, and empty input gives empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from epipanel.llm.line_quality import filter_by_quality
from epipanel.llm.mixing import mix_sources
from epipanel.llm.near_duplicates import drop_near_duplicates
from epipanel.llm.pieces import encode_pieces
from epipanel.llm.queries import TRAINING_MIX, load_default_codec
from epipanel.llm.secret_scan import mask_secrets
from epipanel.session import build_session
from epipanel.sources.dataset import load, spread
from epipanel.sources.scratch import materialize, releasing_scratch, new_scratch_path
from epipanel.sources.tables import write_table

# Limit memory use: Arrow batches default to 64 MB, and the JVM and Python each buffer several.
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "3m"


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, empty or fail quality checks."""
    _configure_arrow_batch_size(spark)
    return _update_char_counts(filter_by_quality(spread(docs, "doc_id")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document per near-duplicate group, and all texts without words."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets. No documents are dropped, and null text stays null."""
    return _update_char_counts(mask_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep the original ID."""
    return mix_sources(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token IDs, including duplicates. Null text produces no tokens."""
    _configure_arrow_batch_size(spark)
    encoded_df = encode_pieces(spread(docs, "doc_id"), load_default_codec(spark))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "ids", "parity", "round_trip"
    )


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write to ``output_path`` (default: a scratch path).

    Each stage is materialized as Parquet, so losing an executor does not recompute earlier stages.
    Intermediate tables are deleted at the end.
    """
    output_path = output_path or new_scratch_path(spark, "tokens")
    docs = load(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with releasing_scratch(spark):
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name).frame
        return write_table(final_stage(spark, docs, sf_dir), output_path).frame


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Apply ``ARROW_BATCH`` unless already set. It is not restored because stages run lazily."""
    config_key, batch_size = ARROW_BATCH
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, batch_size)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_FOLDER OUTPUT")
    run(build_session(), *sys.argv[1:])
