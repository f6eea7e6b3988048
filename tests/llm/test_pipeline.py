from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import lit

import corpus_pipeline
from epipanel.llm.pieces import decode_pieces
from epipanel.llm.queries import load_default_codec
from epipanel.sources.scratch import get_checkpoint_dir
from epipanel.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.samples import write_parquet_file
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PLAIN = prose(200)
OTHER = prose(200, seed=1)
LONG = prose(200_000, seed=2)
# Fake password, used only for testing.
TEXT_WITH_SECRET = f"{OTHER} My password: hunter22 is safe."
REDACTED_TEXT = f"{OTHER} My [SECRET] is safe."
ROWS = [
    (1, f"Home | News | Shop\n{PLAIN}", "en", "a", 0),
    (1, f"Home | News | Shop\n{PLAIN}", "en", "a", 0),
    (2, f"{PLAIN} And more.", "en", "b", None),
    (3, TEXT_WITH_SECRET, None, "a", 0),
    (4, "BUY!! NOW!! " * 60, "en", "a", 0),
    (None, LONG, "en", None, 0),
    *((10 + n, text, "en", "a", 0) for n, text in enumerate(EDGE_CASE_TEXTS)),
]


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    conflicting_columns = {
        name: lit("x") for name in ("kept", "row", "secrets", "copies", "ids")
    }
    docs = input_df = create_small_dataframe(spark, ROWS, SCHEMA).withColumns(
        conflicting_columns
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "unused").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "text")

    near_duplicate = (2, f"{PLAIN} And more.")
    assert stage_outputs["quality_rules"] == [
        (None, LONG),
        (1, PLAIN),
        (1, PLAIN),
        near_duplicate,
        (3, TEXT_WITH_SECRET),
    ]
    assert stage_outputs["near_duplicates"] == [
        (None, LONG),
        (1, PLAIN),
        (3, TEXT_WITH_SECRET),
    ]
    assert stage_outputs["secret_scan"] == [
        (None, LONG),
        (1, PLAIN),
        (3, REDACTED_TEXT),
    ]
    assert stage_outputs["source_mix"][-4:] == [
        (1, PLAIN),
        (1, PLAIN),
        (3, REDACTED_TEXT),
        (3, REDACTED_TEXT),
    ]


def test_each_stage_handles_unfiltered_edge_case_rows(spark):
    docs = create_small_dataframe(spark, ROWS[-len(EDGE_CASE_TEXTS) :], SCHEMA)
    counts = {
        name: stage(spark, docs, "unused").count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("quality_rules") == 0
    assert len(EDGE_CASE_TEXTS) <= counts.pop("source_mix") <= 2 * len(EDGE_CASE_TEXTS)
    assert set(counts.values()) == {len(EDGE_CASE_TEXTS)}


def test_run_outputs_tokens_and_cleans_up_checkpoints(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", ROWS, SCHEMA)
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.glob("epipanel/*"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens"))
    assert set(checkpoint_dir.glob("epipanel/*")) == existing_paths
    decoded = collect_sorted_rows(
        decode_pieces(tokens_df, load_default_codec(spark)),
        "doc_id",
        "decoded",
        "parity",
    )
    assert set(decoded) == {
        (None, LONG, True),
        (1, PLAIN, True),
        (3, REDACTED_TEXT, True),
    }


def test_run_handles_empty_input(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", [], SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
