import shutil
from pathlib import Path

import pytest

from epipanel.errors import ValidationError
from epipanel.plans import features
from epipanel.plans.full_run import STAGES, FullRun
from epipanel.sources.dataset import DOCUMENT_SCHEMA
from tests.samples import SAMPLE_PANEL, make_fetch_documents, write_parquet_file
from tests.support import assert_same_rows, collect_sorted_rows

DOCUMENTS = [
    *make_fetch_documents(1, [("AAA", 2000, 50.0, 50.0), ("AAA", None, 1.0, 1.0)]),
    *make_fetch_documents(2, SAMPLE_PANEL),
    *make_fetch_documents(3, [("AAA", 2001, 101.0, 1.0)]),
    *make_fetch_documents(4, SAMPLE_PANEL)[:1],
]


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("unbroken")
    documents_path = write_parquet_file(
        run_dir / "documents.parquet", DOCUMENTS, DOCUMENT_SCHEMA
    )
    run = FullRun(spark, documents_path, str(run_dir))
    return run, collect_sorted_rows(run.start())


def copy_run(baseline, target_dir, documents_path="no such documents"):
    run, _ = baseline
    shutil.copytree(Path(run.raw_path).parent, target_dir, dirs_exist_ok=True)
    return FullRun(run.spark, documents_path, str(target_dir))


def test_run_processes_only_valid_fetches_and_keeps_latest_records(spark, unbroken):
    run, metrics = unbroken
    metrics = {(stage, metric): value for stage, metric, value in metrics}
    assert len(metrics) == 14
    assert [metrics[stage, "rows"] for stage in STAGES] == [27, 26, 25, 24, 10]
    assert (metrics["ingest", "fetches"], metrics["validate", "fetches"]) == (3, 2)
    assert metrics["train", "rmse"] == pytest.approx(1.225433)
    validation_results = collect_sorted_rows(
        spark.read.parquet(run.verdicts_path), "fetch_id", "verdict"
    )
    assert validation_results[2:] == [(3, "target_range"), (4, "incomplete")]


def test_resuming_completed_run_is_noop(unbroken, tmp_path):
    assert collect_sorted_rows(copy_run(unbroken, tmp_path).resume()) == unbroken[1]


def test_failed_run_resumes_without_source_documents(
    spark, unbroken, tmp_path, monkeypatch
):
    baseline_run, expected_metrics = unbroken

    def simulate_failure(*_):
        raise RuntimeError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(features, "explore", simulate_failure)
        FullRun(spark, baseline_run.documents_path, str(tmp_path)).start()
    assert not (tmp_path / "models").exists()

    resumed_run = FullRun(spark, "no such documents", str(tmp_path))
    assert list(resumed_run.finished_stages()) == ["ingest", "validate", "clean"]
    assert_same_rows(resumed_run.resume(), expected_metrics)
    assert_same_rows(
        *(spark.read.parquet(run.features_path) for run in (resumed_run, baseline_run))
    )


def test_table_without_success_marker_is_incomplete(unbroken, tmp_path):
    run = copy_run(unbroken, tmp_path)
    for table_path, n_finished in [
        (run.features_path, 3),
        (run.raw_path, 3),
        (run.clean_path, 0),
    ]:
        (Path(table_path) / "_SUCCESS").unlink()
        assert tuple(run.finished_stages()) == STAGES[:n_finished]


def test_new_run_ignores_stale_tables_from_previous_run(unbroken, tmp_path):
    documents_path = write_parquet_file(
        tmp_path / "refused.parquet", DOCUMENTS[4:], DOCUMENT_SCHEMA
    )
    run = copy_run(unbroken, tmp_path, documents_path)
    with pytest.raises(ValidationError, match="No fetch passed"):
        run.start()
    assert list(run.finished_stages()) == ["ingest"]
