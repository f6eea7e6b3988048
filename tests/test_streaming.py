"""Tests for streaming jobs, covering out-of-order micro-batches, restarts and batch replay."""

import random
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epipanel import DIABETES_OBESITY as STUDY
from epipanel.errors import ModelError
from epipanel.plans import maintenance
from epipanel.queries import streams_sql as sql
from epipanel.queries.validation_sql import VALIDATE_FETCHES
from epipanel.sources.dataset import load, stream_schemas
from epipanel.sources.keyed_table import KeyedTable
from epipanel.streaming import feeds, monitors, revisions, scoring
from epipanel.streaming.runtime import read_stream
from tests.samples import (
    DIABETES,
    SAMPLE_PANEL,
    OBESITY,
    core,
    day,
    write_parquet_file,
    make_observation_rows,
    record,
    update,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

SCHEMAS = stream_schemas(STUDY)

JOBS = [
    (feeds.ingest_stream, ["feed_documents"], sql.STREAM_INGEST_FEEDS),
    (feeds.join_stream, ["observations"], sql.STREAM_JOIN_INDICATORS),
    (monitors.count_update_faults, ["panel_updates"], sql.STREAM_VALIDATION_COUNTS),
    (monitors.watch_duplicate_keys, ["observations"], sql.STREAM_DUPLICATE_KEYS),
    (monitors.track_period_statistics, ["observations"], sql.STREAM_YEARLY_STATS),
    (
        revisions.upsert_stream,
        ["panel_updates", "clean_panel"],
        sql.STREAM_UPSERT_PANEL,
    ),
    (
        revisions.trend_stream,
        ["panel_updates", "clean_panel"],
        sql.STREAM_COUNTRY_TRENDS,
    ),
    (
        revisions.refit_stream,
        ["panel_updates", "clean_panel"],
        sql.STREAM_REFIT_BASELINE,
    ),
    (scoring.score_stream, ["scoring_rows", "model_versions"], sql.STREAM_SCORE_ROWS),
]
METADATA_COLUMNS = {
    revisions.upsert_stream: ["published_at"],
    revisions.refit_stream: ["mean", "std"],
    scoring.score_stream: [STUDY.feature],
}


@pytest.fixture
def small_tables_act_large(monkeypatch):
    """Lower the KeyedTable thresholds so small inputs trigger bucketing and compaction."""
    table_factory = partial(KeyedTable, rows_per_bucket=800, compact_after=3)
    for module in (feeds, monitors, revisions, scoring, maintenance):
        monkeypatch.setattr(module, "KeyedTable", table_factory)


@pytest.mark.usefixtures("small_tables_act_large")
@pytest.mark.parametrize(
    "start, tables, expected", JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_result_matches_sql_after_batching_restart_and_replay(
    spark, data_root, tmp_path, start, tables, expected
):
    data_dir = data_root / "sf0.01"
    landing_dir = tmp_path / "landing"
    stream_name, *static_names = tables
    table = pq.read_table(data_dir / f"{stream_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
    landing_dir.mkdir()

    def run_job(job_dir, parts):
        for part in parts:
            pq.write_table(
                table.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )
        stream = read_stream(
            spark, str(landing_dir), SCHEMAS[stream_name], files_per_batch=1
        )
        static_dfs = [load(spark, str(data_dir), name) for name in static_names]
        job = start(stream, *static_dfs, str(tmp_path / job_dir))
        return job.finish(), [progress.batchId for progress in job.query.recentProgress]

    assert run_job("first", [0, 1])[1] == [0, 1]
    # Simulate a crash after a batch's writes but before its commit, using a copy of the job state.
    shutil.copytree(tmp_path / "first", tmp_path / "crashed")
    for commit in (tmp_path / "crashed" / "checkpoint" / "commits").glob("*1*"):
        commit.unlink()
    result_df, batch_ids = run_job("crashed", [2])

    assert batch_ids == [1, 2]
    assert_matches_sql(
        result_df.drop(*METADATA_COLUMNS.get(start, [])), expected, data_dir
    )
    if start is feeds.ingest_stream:
        validation_results = KeyedTable(
            spark, str(tmp_path / "crashed" / "verdicts"), ["fetch_id"]
        )
        assert_matches_sql(validation_results.read(), VALIDATE_FETCHES, data_dir)


def test_refit_recovers_after_insufficient_training_data(spark, tmp_path):
    def run_job(file_name, updates):
        write_parquet_file(
            tmp_path / "landing" / file_name, updates, SCHEMAS["panel_updates"]
        )
        stream = read_stream(spark, str(tmp_path / "landing"), SCHEMAS["panel_updates"])
        return revisions.refit_stream(
            stream, core(spark, []), str(tmp_path / "job")
        ).finish()

    updates = [update(update_id, *row) for update_id, row in enumerate(SAMPLE_PANEL)]
    with pytest.raises(ModelError):
        run_job("few.parquet", [*updates[:2], update(99, None, 2000, 1.0, 1.0)])
    model = {row.term: row for row in run_job("rest.parquet", updates[2:]).collect()}
    feature = model["feature_obesity_scaled"]
    assert feature[1:5] == pytest.approx((2.952662, 25.695652, 9.835317, 10))
    rejected_df = spark.read.parquet(str(tmp_path / "job" / "rejected"))
    assert collect_sorted_rows(rejected_df, "update_id", "reasons") == [
        (99, "missing_country")
    ]


def test_refit_recovers_from_crash_between_merge_and_model_fit(
    spark, tmp_path, monkeypatch
):
    incorrect_rows = [
        (*row[:2], 50.0, 1.0 + row[1] % 4) if row[0] == "AAA" else row
        for row in SAMPLE_PANEL
    ]

    def run_job():
        stream = read_stream(spark, str(tmp_path / "landing"), SCHEMAS["panel_updates"])
        return revisions.refit_stream(
            stream, core(spark, incorrect_rows), str(tmp_path / "job")
        ).finish()

    def simulate_crash(*_):
        raise RuntimeError("the cluster went away")

    corrections = [
        update(update_id, *row) for update_id, row in enumerate(SAMPLE_PANEL[:7])
    ]
    write_parquet_file(
        tmp_path / "landing" / "first.parquet",
        corrections[:3],
        SCHEMAS["panel_updates"],
    )
    run_job()
    write_parquet_file(
        tmp_path / "landing" / "second.parquet",
        corrections[3:],
        SCHEMAS["panel_updates"],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(revisions, "solve_baseline", simulate_crash)
        run_job()
    coefficients = dict(collect_sorted_rows(run_job(), "term", "coefficient"))
    assert coefficients["intercept"] == pytest.approx(11.698952)
    assert coefficients["obesity_lag_3y_scaled"] == pytest.approx(-5.012277)


def test_newer_model_triggers_rescoring_on_restart(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    versions_df = load(spark, str(data_dir), "model_versions")
    for registered_df in (versions_df.orderBy("model_version").limit(1), versions_df):
        stream = read_stream(
            spark, str(data_dir / "scoring_rows.parquet"), SCHEMAS["scoring_rows"]
        )
        result_df = scoring.score_stream(stream, registered_df, str(tmp_path)).finish()
    assert_matches_sql(result_df.drop(STUDY.feature), sql.STREAM_SCORE_ROWS, data_dir)


def test_running_job_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    (tmp_path / "landing").mkdir()
    stream = read_stream(spark, str(tmp_path / "landing"), SCHEMAS["panel_updates"])
    job = monitors.count_update_faults(
        stream, str(tmp_path / "job"), interval="100 milliseconds"
    )
    try:
        assert job.read().isEmpty()
        on_time = update(1, "A", 2000, 1.0, 1.0, received=1)
        late = update(2, "A", 2000, 1.0, 1.0, received=1.01)
        write_parquet_file(
            tmp_path / "new.parquet", [on_time, late, late], SCHEMAS["panel_updates"]
        )
        (tmp_path / "landing" / "new.parquet").hardlink_to(tmp_path / "new.parquet")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_sorted_rows(job.read(), "n_updates", "n_late") == [(2, 1)]
    assert dict(spark.conf.getAll) == original_conf


# Record 1 is duplicated, record 3 has the same key, and record 4's join match arrives a batch later.
INPUT_BATCHES = [
    [
        record("A", 2000, 1.0, Id=1),
        record("A", 2000, 20.0, Id=2, IndicatorCode=OBESITY),
        record(None, 2001, 30.0, Id=4, IndicatorCode=OBESITY),
    ],
    [
        record("A", 2000, 1.0, Id=1),
        record("A", 2000, 20.0, Id=2, IndicatorCode=OBESITY),
        record("A", 2000, 5.0, Id=3),
        record(None, 2001, None, Id=5),
        record("A", 2000, 9.0, Id=6, Dim1="SEX_MLE"),
    ],
]
EXPECTED_ROWS_BY_JOB = {
    feeds.join_stream: [
        (1, 2, "A", 2000, "North", 1.0, 20.0),
        (3, 2, "A", 2000, "North", 5.0, 20.0),
        (5, 4, None, 2001, "North", None, 30.0),
    ],
    monitors.watch_duplicate_keys: [
        (OBESITY, "A", 2000, 2, 2, 2, True),
        (DIABETES, "A", 2000, 3, 1, 3, False),
    ],
    monitors.track_period_statistics: [
        (OBESITY, 2000, 1, 20.0, 0.0),
        (OBESITY, 2001, 1, 30.0, 0.0),
        (DIABETES, 2000, 2, 3.0, 2.0),
    ],
}


@pytest.mark.parametrize("start", EXPECTED_ROWS_BY_JOB)
def test_observation_streams_handle_duplicate_and_late_records(spark, tmp_path, start):
    for batch_id, records in enumerate(INPUT_BATCHES):
        rows = make_observation_rows(records)
        write_parquet_file(
            tmp_path / "in" / f"{batch_id}.parquet", rows, SCHEMAS["observations"]
        )
    stream = read_stream(
        spark, str(tmp_path / "in"), SCHEMAS["observations"], files_per_batch=1
    )
    assert (
        collect_sorted_rows(start(stream, str(tmp_path / "job")).finish())
        == EXPECTED_ROWS_BY_JOB[start]
    )


def test_scoring_writes_only_rows_affected_by_batch(spark, data_root, tmp_path):
    versions_df = load(spark, str(data_root / "sf0.001"), "model_versions")
    series = [(year, "A", year, 20.0, day(0)) for year in range(2000, 2020)]
    for batch_id, rows in enumerate([series, [(9999, "A", 2010, 25.0, day(1))]]):
        write_parquet_file(
            tmp_path / "in" / f"{batch_id}.parquet", rows, SCHEMAS["scoring_rows"]
        )
        stream = read_stream(spark, str(tmp_path / "in"), SCHEMAS["scoring_rows"])
        assert (
            scoring.score_stream(stream, versions_df, str(tmp_path / "job"))
            .finish()
            .count()
            == 20
        )
    (changes_dir,) = (tmp_path / "job" / "predictions").glob("*-changes-*")
    assert collect_sorted_rows(spark.read.parquet(str(changes_dir)), "year") == [
        (2010,),
        (2011,),
        (2012,),
        (2013,),
    ]


def test_trends_use_latest_valid_updates_for_revised_countries(spark, tmp_path):
    panel = [
        (country, year, year - 2000.0, 1.0)
        for country in "AB"
        for year in range(2000, 2004)
    ]
    updates = [
        update(1, "A", 2004, 4.0, 1.0, published=2),
        update(2, "A", 2004, 50.0, 1.0),
    ]
    updates += [update(3, "B", 2004, 101.0, 1.0), update(4, "NEW", 2000, 7.0, None)]
    schema = SCHEMAS["panel_updates"]
    stream = read_stream(
        spark, write_parquet_file(tmp_path / "log.parquet", updates, schema), schema
    )
    trends_df = revisions.trend_stream(
        stream, core(spark, panel), str(tmp_path / "job")
    ).finish()
    assert_same_rows(trends_df, [("A", 5, 2.0, 1.0), ("NEW", 1, 7.0, None)])
