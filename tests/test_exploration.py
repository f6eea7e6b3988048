import math

import numpy as np
import pandas as pd
import pytest

from epipanel.operators import correlation, profile, trends
from epipanel.operators.drift import compute_psi
from epipanel.operators.exploration import exploration_report
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.scaling import Scaler, scalable_columns
from epipanel.operators.selection import select_core
from epipanel.plans import features
from epipanel.plans.inspection import preview_table
from epipanel.queries.exploration import eda_report
from epipanel.sources.tables import create_small_dataframe
from tests.samples import CORE_SCHEMA, SAMPLE_PANEL, core, write_parquet_file
from tests.support import NAN, assert_same_rows, collect_sorted_rows


def collect_exploration_report(spark, rows):
    lagged_df = add_feature_lags(select_core(core(spark, rows)))
    features_df = Scaler.fit(lagged_df, scalable_columns(lagged_df)).transform(
        lagged_df, keep_skipped=True
    )
    return {row[:3]: row.value for row in exploration_report(features_df).collect()}


def test_report_for_sample_panel(spark):
    report = collect_exploration_report(spark, SAMPLE_PANEL)
    expected = {
        ("coverage", "all", "countries"): 4,
        ("coverage", "all", "last_year"): 2006,
        ("missing", "target_diabetes", "count"): 2,
        ("missing", "obesity_lag_3y_scaled", "percent"): 54.2,
        ("describe", "target_diabetes", "std"): 6.07,
        ("describe", "target_diabetes", "p50"): 10.35,
        ("describe", "feature_obesity", "p75"): 30.5,
        ("correlation", "obesity_lag_1y", "r"): 0.9309,
        ("correlation", "obesity_lag_3y_scaled", "r"): 0.8148,
        ("top_mean", "DDD", "rank"): 1,
        ("top_mean", "AAA", "mean"): 6.24,
        ("trend", "2000", "target_diabetes"): 8.33,
        ("rising", "CCC", "rank"): 1,
        ("rising", "BBB", "slope"): -0.2981,
    }
    assert {key: report[key] for key in expected} == expected
    assert ("rising", "DDD", "rank") not in report and (
        "missing",
        "year",
        "count",
    ) not in report


def test_report_for_empty_panel(spark):
    report = collect_exploration_report(spark, [])
    assert {key[0] for key in report} == {"coverage", "describe", "correlation"}
    assert len(report) == 3 + 16 + 6 and set(report.values()) == {0, None}


def test_rankings_break_ties_by_code_and_put_missing_means_last(spark):
    rows = [
        (code, 2000 + step, None if base is None else base + 0.1 * step, 1.0)
        for code, base in [
            ("b", 0.7),
            ("B", 50.3),
            ("A", 50.3),
            ("0", None),
            (None, 90.0),
        ]
        for step in range(5)
    ]
    assert collect_sorted_rows(trends.top_k_by_slope(core(spark, rows))) == [
        (rank, code, 5, 0.1) for rank, code in enumerate("ABb", start=1)
    ]
    assert collect_sorted_rows(trends.top_k_by_mean(core(spark, rows))) == [
        (1, "A", 50.5),
        (2, "B", 50.5),
        (3, "b", 0.9),
        (4, "0", None),
    ]


def test_forecasts_start_after_last_target_and_are_clipped_to_percent_range(spark):
    rows = [("UP", 2000 + step, 80.0 + 4 * step, None) for step in range(5)]
    rows += [("FLAT", 2000 + step, 0.1, None) for step in range(5)] + [
        ("UP", 2010, NAN, None)
    ]
    forecasts_df = trends.forecast_trends(
        core(spark, rows + SAMPLE_PANEL[-4:]), horizon=2
    )
    expected = [("FLAT", 2005, 1, 0.1), ("FLAT", 2006, 2, 0.1)]
    assert_same_rows(
        forecasts_df, [*expected, ("UP", 2005, 1, 100.0), ("UP", 2006, 2, 100.0)]
    )


def test_regional_means_distinguish_global_rollup_from_null_region(spark):
    rows = [
        ("A", 2000, 1.0, NAN, None),
        ("B", 2000, 2.0, 4.0, "N"),
        (None, 2000, 6.0, None, "N"),
    ]
    panel_df = create_small_dataframe(
        spark, rows, f"{CORE_SCHEMA}, ParentLocation string"
    )
    assert collect_sorted_rows(trends.regional_means(panel_df)) == [
        ("region", None, 2000, 1, 1.0, None),
        ("region", "N", 2000, 1, 4.0, 4.0),
        ("world", None, 2000, 2, 3.0, 4.0),
    ]


def test_correlation_matrix_is_pairwise_complete(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(60, 2)), columns=["a.b", "c"])
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(flat=0.1, void=NAN)
    pdf["id"] = 2**40 + rng.integers(0, 10**6, 60)
    schema = "`a.b` double, c double, flat double, void double, id long, text string"
    df = create_small_dataframe(
        spark, [(*row, "1") for row in pdf.itertuples(index=False)], schema
    )

    matrix = pdf.corr()
    counts = pdf.notna().astype(int).T @ pdf.notna().astype(int)
    expected = [
        (a, b, counts[a][b], None if math.isnan(matrix[a][b]) else matrix[a][b])
        for a in pdf
        for b in pdf
    ]
    assert_same_rows(correlation.correlation_matrix(df.repartition(3)), expected)


def test_missing_profile_counts_null_and_nan(spark):
    rows = [("", NAN, 1), ("NaN", None, 2), (None, 1.0, 3)]
    df = create_small_dataframe(
        spark, rows, "`a text` string, `a.number` double, whole int"
    )
    actual = collect_sorted_rows(profile.missing_profile(df))
    assert actual == [("a text", 1, 3, 33.3), ("a.number", 2, 3, 66.7)]


def test_preview_returns_first_rows_or_warns_if_table_is_missing(
    spark, tmp_path, caplog
):
    path = tmp_path / "raw.parquet"
    assert preview_table(spark, str(path)) is None and "no table" in caplog.text

    write_parquet_file(
        path,
        [(None, 1, 1.0, 1.0), ("AAA", None, 1.0, 1.0), *SAMPLE_PANEL[8::-1]],
        CORE_SCHEMA,
    )
    preview_rows = collect_sorted_rows(preview_table(spark, str(path), n_rows=9))
    assert preview_rows[0] == (1, 11, 4, *SAMPLE_PANEL[0])
    assert [row[3:5] for row in preview_rows[-2:]] == [("AAA", None), ("BBB", 2000)]
    assert collect_sorted_rows(preview_table(spark, str(path), n_rows=99))[-1][:4] == (
        11,
        11,
        4,
        None,
    )


def test_approximate_quartiles_are_within_rank_error_tolerance(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 60_000)
    rows = [("a", value) for value in [*values, NAN]] + [("void", None)]
    df = create_small_dataframe(spark, rows, "name string, value double").repartition(
        16
    )
    (row,) = profile.approximate_quartiles(df, ["name"], "value").collect()
    assert (row.n_values, row.min_value, row.max_value) == (
        60_000,
        values.min(),
        values.max(),
    )
    for name, probability in profile.QUARTILES.items():
        assert (values <= row[name]).mean() == pytest.approx(probability, abs=0.001)


def test_psi_preserves_empty_bins(spark):
    def make_df(values):
        return create_small_dataframe(spark, [(value,) for value in values], "x double")

    baseline_df = make_df([1.0] * 6 + [2.0, 3.0, NAN])
    current_df = make_df([1.0, 9.0, 9.0, None])
    assert_same_rows(
        compute_psi(baseline_df, current_df, "x", n_bins=3),
        [
            (1, 1.0, 6, 1, (1 / 3 - 3 / 4) * math.log(4 / 9)),
            (2, 1.0, 0, 0, None),
            (3, None, 2, 2, (2 / 3 - 1 / 4) * math.log(8 / 3)),
        ],
    )
    empty_baseline_psi_df = compute_psi(make_df([]), current_df, "x", n_bins=2)
    assert collect_sorted_rows(empty_baseline_psi_df) == [
        (1, None, 0, 3, None),
        (2, None, 0, 0, None),
    ]


def test_saved_report_includes_constant_column_and_shuffles_by_country_once(
    spark, tmp_path, plans
):
    rows = [(*row[:2], 5.0, row[3]) for row in SAMPLE_PANEL]
    clean_path = write_parquet_file(tmp_path / "clean_panel.parquet", rows, CORE_SCHEMA)
    feature_table = features.build_features(
        spark, clean_path, str(tmp_path / "features")
    ).features
    plans.clear()
    report_df = features.explore(
        spark, feature_table.path, str(tmp_path / "report")
    ).frame
    assert "".join(plans).count("hashpartitioning(country_code") == 1
    assert ("missing", "target_diabetes_scaled", "count", 24) in collect_sorted_rows(
        report_df
    )
    assert_same_rows(report_df, eda_report(spark, str(tmp_path)))
