import math

import pytest
from pyspark.sql.functions import avg, col

from epipanel import DIABETES_OBESITY as STUDY
from epipanel.errors import ModelError
from epipanel.models.design import build_training_rows
from epipanel.models.registry import compare_versions, prepare_scoring_inputs
from epipanel.models.running_fit import compute_baseline_sums, solve_baseline
from epipanel.plans import features, scoring, training
from epipanel.sources.dataset import scoring_schema
from epipanel.sources.tables import create_small_dataframe
from tests.samples import CORE_SCHEMA, SAMPLE_PANEL, core, day, write_parquet_file
from tests.support import NAN, assert_same_rows, collect_sorted_rows


def write_feature_table(spark, output_dir, rows):
    clean_path = write_parquet_file(output_dir / "clean.parquet", rows, CORE_SCHEMA)
    return features.build_features(
        spark, clean_path, str(output_dir / "features.parquet")
    ).features.path


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train twice on the sample panel and return the features path, models directory and runs."""
    base_dir = tmp_path_factory.mktemp("training")
    features_path = write_feature_table(spark, base_dir, SAMPLE_PANEL)
    models_dir = str(base_dir / "models")
    return (
        features_path,
        models_dir,
        [training.train(spark, features_path, models_dir) for _ in range(2)],
    )


def test_features_are_scaled_before_incomplete_rows_are_dropped(trained):
    _, _, (run, _) = trained
    expected = [11.698952, 2.952662, 8.104362, 0.264975, -5.012277]
    assert list(run.model.terms.values()) == pytest.approx(expected, abs=1e-6)
    assert (run.fit.n_rows, run.fit.rmse, run.fit.r2) == pytest.approx(
        (10, 1.225433, 0.949681)
    )


@pytest.mark.parametrize(
    "rows",
    [SAMPLE_PANEL, [(*row[:3], 0.1 * n) for n, row in enumerate(SAMPLE_PANEL)]],
    ids=["ordinary", "collinear lags"],
)
def test_baseline_from_partial_sums_matches_batch_training(spark, tmp_path, rows):
    rows = [*rows, (None, 2000, 1.0, 90.0)]
    run = training.train(
        spark, write_feature_table(spark, tmp_path, rows), str(tmp_path / "models")
    )
    sums = compute_baseline_sums(core(spark, rows[:7])) + compute_baseline_sums(
        core(spark, rows[7:])
    )
    baseline = solve_baseline(sums, core(spark, rows))
    assert baseline.model.terms == pytest.approx(run.model.terms, rel=1e-9)
    assert vars(baseline.fit) == pytest.approx(vars(run.fit), abs=1e-9)


def test_training_preserves_previous_runs(spark, trained):
    _, models_dir, runs = trained
    metrics_df = spark.read.parquet(f"{models_dir}/metrics")
    assert collect_sorted_rows(metrics_df, "model_version", "run_id", "model_type") == [
        (version, run.run_id, "LinearRegression")
        for version, run in enumerate(runs, start=1)
    ]
    expected = [(*term, run.run_id) for run in runs for term in run.model.terms.items()]
    assert_same_rows(spark.read.parquet(f"{models_dir}/coefficients"), expected)


def test_registered_models_reproduce_metrics_and_ties_rank_newest_first(spark, trained):
    _, models_dir, (run, _) = trained
    versions_df = spark.read.parquet(training.versions_path(models_dir))
    training_df = build_training_rows(core(spark))
    expected = [
        (version, 10, 0.0, run.fit.rmse, run.fit.r2, 3 - version) for version in (1, 2)
    ]
    assert_same_rows(compare_versions(versions_df, training_df), expected)
    assert collect_sorted_rows(compare_versions(versions_df, training_df.limit(0)))[
        1
    ] == (2, 0, None, None, None, 1)


def test_saved_scaler_and_model_score_new_rows(spark, trained, tmp_path):
    features_path, models_dir, (run, _) = trained
    input_rows = [
        (n, country, year, x, day(0))
        for n, (country, year, _, x) in enumerate(SAMPLE_PANEL)
    ]
    input_path = write_parquet_file(
        tmp_path / "rows.parquet", input_rows, scoring_schema(STUDY)
    )

    scaled_df = scoring.apply_saved_scaler(
        spark, input_path, features.scaler_path(features_path)
    ).drop("row_id")
    assert_same_rows(
        scaled_df, spark.read.parquet(features_path).select(*scaled_df.columns)
    )

    scored = scoring.score(
        spark, input_path, training.versions_path(models_dir), str(tmp_path / "out")
    )
    joined_df = scored.frame.join(spark.read.parquet(features_path), STUDY.keys)
    mse = joined_df.agg(avg((col("prediction") - col(STUDY.target)) ** 2)).first()[0]
    assert collect_sorted_rows(scored.frame, "model_version") == [(2,)] * 24
    assert math.sqrt(mse) == pytest.approx(run.fit.rmse)


def test_scoring_inputs_keep_latest_row_even_with_missing_value(spark):
    input_rows = [
        (2, "A", 2000, NAN),
        (1, "A", 2000, 5.0),
        (3, "A", 2030, 900.0),
        (4, None, 2000, 1.0),
    ]
    df = create_small_dataframe(
        spark, [(*row, day(0)) for row in input_rows], scoring_schema(STUDY)
    )
    actual = collect_sorted_rows(
        prepare_scoring_inputs(df), "row_id", "feature_obesity", "obesity_lag_1y"
    )
    assert actual == [(2, None, None), (3, 900.0, None)]


@pytest.mark.parametrize(
    "rows, message",
    [
        (SAMPLE_PANEL[:4], "without obesity_lag_3y_scaled"),
        ([(*row[:2], None, row[3]) for row in SAMPLE_PANEL], "no complete rows"),
    ],
)
def test_training_fails_without_usable_rows_and_writes_nothing(
    spark, tmp_path, rows, message
):
    with pytest.raises(ModelError, match=message):
        training.train(
            spark, write_feature_table(spark, tmp_path, rows), str(tmp_path / "models")
        )
    assert not (tmp_path / "models").exists()


def test_training_run_records_data_version(spark, trained, tmp_path):
    _, _, (first_run, _) = trained
    models_dir = str(tmp_path / "models")
    reordered_run, revised_run = (
        training.train(spark, write_feature_table(spark, tmp_path, rows), models_dir)
        for rows in (SAMPLE_PANEL[::-1], [("AAA", 2000, 5.1, 10.0), *SAMPLE_PANEL[1:]])
    )
    assert (
        first_run.data_version == reordered_run.data_version != revised_run.data_version
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{models_dir}/metrics"), "model_version", "data_version"
    ) == [
        (1, reordered_run.data_version),
        (2, revised_run.data_version),
    ]
