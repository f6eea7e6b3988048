"""Every fit is compared with a NumPy reference computed directly from the input rows."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from epipanel import DIABETES_OBESITY as STUDY
from epipanel.errors import ModelError, ValidationError
from epipanel.models import (
    baseline,
    clustering,
    collinearity,
    holdout,
    robust,
    search,
    uncertainty,
)
from epipanel.models.challenger import fit_challenger
from epipanel.models.design import build_training_rows
from epipanel.models.fixed_effects import fit_two_way_effects
from epipanel.models.linear import LinearModel, fit_linear
from epipanel.models.moments import compute_moments
from epipanel.models.per_entity import fit_per_entity
from epipanel.plans.training import challenge
from epipanel.queries import modelling
from epipanel.sources.tables import create_small_dataframe
from tests.samples import (
    CORE_SCHEMA,
    SAMPLE_PANEL,
    PANEL_SCHEMA,
    core,
    build_expected_training_rows,
    write_parquet_file,
    make_random_panel,
)
from tests.support import assert_same_rows, collect_sorted_rows

TERMS = ["intercept", *STUDY.predictors]


def replace_measures(rows, diabetes=None, obesity=None):
    """Return ``rows`` with a measure replaced by a function of the country number and year."""

    def compute_value(func, row, original):
        return func(int(row[0][1:]), row[1]) if func and row[0] and row[1] else original

    return [
        (
            *r[:2],
            compute_value(diabetes, r, r[2]),
            compute_value(obesity, r, r[3]),
            *r[4:],
        )
        for r in rows
    ]


def make_gapless_panel():
    noise = iter(np.random.default_rng(1).normal(size=1000))
    return [
        (
            f"C{n:03d}",
            year,
            9 + n + next(noise),
            None,
            ["North", None][n % 2],
            1.0,
            2.0 + n,
        )
        for n in range(8)
        for year in range(1995 + n, 2022)
    ]


def make_near_collinear_panel(decimals):
    """Build a panel with linear obesity trends, where only rounding prevents exactly collinear lags."""
    rng, rows = np.random.default_rng(decimals), []
    for country_index in range(40):
        level = rng.uniform(10, 30)
        slope = rng.uniform(0.1, 0.5)
        for year in range(1990, 2022):
            obesity = round(level + slope * (year - 1990), decimals)
            diabetes = 2 + 0.3 * obesity + rng.normal()
            rows.append(
                (
                    f"C{country_index:03d}",
                    year,
                    diabetes,
                    obesity,
                    "NSW"[country_index % 3],
                    1.0,
                    2.0,
                )
            )
    return rows


NEAR_COLLINEAR_PANELS = {
    f"lines to {decimals} decimals": make_near_collinear_panel(decimals)
    for decimals in (3, 4, 5, 6)
}
PANELS = NEAR_COLLINEAR_PANELS | {
    "ordinary": make_random_panel(),
    "collinear lags": replace_measures(
        make_gapless_panel(), obesity=lambda n, year: n + 0.1 * year - 197
    ),
    "constant feature": replace_measures(
        make_gapless_panel(), obesity=lambda n, year: 0.1
    ),
    "constant target": replace_measures(
        make_random_panel(12), diabetes=lambda n, year: 0.1
    ),
}


@pytest.fixture(params=PANELS)
def panel(request):
    return PANELS[request.param]


def get_tolerance(panel, default=1e-8):
    """Relax the tolerance for near-collinear lags, where any solver loses about eight digits."""
    return 1e-5 if panel in NEAR_COLLINEAR_PANELS.values() else default


def make_training_rows(spark, panel):
    extra_columns = ["ParentLocation", "Low_diabetes", "High_diabetes"]
    return build_training_rows(
        create_small_dataframe(spark, panel, PANEL_SCHEMA).repartition(3),
        keep=extra_columns,
    )


def to_xy_arrays(pdf):
    return pdf.filter(regex=r"^x\d").to_numpy(), pdf.y.to_numpy()


def fit_least_squares(x, y, weights=None):
    """Return the intercept and the minimum-norm slopes."""
    weights = np.ones(len(y)) if weights is None else weights
    x_mean = np.average(x, 0, weights)
    y_mean = np.average(y, 0, weights)
    slopes = solve_minimum_norm(
        (x - x_mean) * np.sqrt(weights)[:, None], (y - y_mean) * np.sqrt(weights)
    )
    return np.append(y_mean - x_mean @ slopes, slopes)


def solve_minimum_norm(x, y):
    u, singular_values, vt = np.linalg.svd(x, full_matrices=False)
    nonzero = singular_values > 1e-8
    return vt[nonzero].T @ (u[:, nonzero].T @ y / singular_values[nonzero])


def compute_regression_metrics(coefs, x, y):
    errors = coefs[0] + x @ coefs[1:] - y
    rmse = math.sqrt(np.mean(errors**2))
    return (
        errors.mean(),
        rmse,
        1 - rmse**2 / y.var() if np.ptp(y) else float(rmse < 1e-9),
    )


def compute_z_scores(x, reference):
    return (x - reference.mean(0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(0), np.inf
    )


def test_collinear_predictors_use_minimum_norm_solution(spark):
    df = spark.range(1, 7).selectExpr(
        "id AS a", "2 * id AS b", "0.1D AS flat", "5 * id + 1 AS y"
    )
    moments = compute_moments(df, df.columns)
    model = fit_linear(moments, ["a", "b", "flat"], "y")
    assert model.terms == pytest.approx({"intercept": 1, "a": 1, "b": 2, "flat": 0})
    assert (model.evaluate(moments).rmse, model.evaluate(moments).r2) == (0, 1)
    with pytest.raises(ModelError, match="no complete rows"):
        fit_linear(compute_moments(df.limit(0), df.columns), ["a"], "y")


def test_fitted_values(spark, panel):
    pdf = build_expected_training_rows(panel)
    x, y = to_xy_arrays(pdf)
    coefs = fit_least_squares(x, y)
    fitted_df = baseline.with_fitted_values(make_training_rows(spark, panel))
    expected = zip(pdf.country, pdf.year.astype(int), y - coefs[0] - x @ coefs[1:])
    assert_same_rows(
        fitted_df.select(*STUDY.keys, "residual"), expected, get_tolerance(panel)
    )


def compute_vif(x):
    def compute_column_vif(index):
        column = x[:, index]
        others = np.delete(x, index, axis=1)
        basis, _ = np.linalg.qr(others)
        return column @ column / np.sum((column - basis @ (basis.T @ column)) ** 2)

    return [compute_column_vif(index) for index in range(x.shape[1])]


def test_vif_on_sample_panel(run):
    actual = run(modelling.lag_feature_vif, SAMPLE_PANEL, CORE_SCHEMA)
    uncentred = [96.1546, 281.5908, 194.0909, 175.6823]
    centred = [10.7431, 34.7922, 25.6632, 28.4236]
    assert_same_rows(
        actual, zip(STUDY.predictors, [10] * 4, uncentred, centred), tolerance=1e-5
    )


def test_centred_vif_is_null_for_constant_predictor(run):
    actual = run(modelling.lag_feature_vif, PANELS["constant feature"])
    assert (
        collect_sorted_rows(actual, "vif_uncentred", "vif_centred")
        == [(math.inf, None)] * 4
    )


def test_each_feature_set_uses_its_own_complete_rows(run):
    schema = f"{CORE_SCHEMA}, Id_diabetes long, Id_obesity long, Low_obesity double"
    rows = [
        (*row, n**2, 7 * n % 11 or None, None) for n, row in enumerate(SAMPLE_PANEL)
    ]
    pdf = pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(",")])
    feature_sets = {"without_ids": ["feature_obesity", "year"]}
    feature_sets["with_ids"] = [*STUDY.record_ids, *feature_sets["without_ids"]]
    expected = []
    for label, features in feature_sets.items():
        complete_rows = pdf[features].dropna().to_numpy(float)
        ranked = sorted(
            zip(features, compute_vif(complete_rows)),
            key=lambda pair: -round(pair[1], 6),
        )
        expected += [
            (label, name, len(complete_rows), vif, rank)
            for rank, (name, vif) in enumerate(ranked, 1)
        ]
    assert_same_rows(run(modelling.vif_report, rows, schema, "raw_panel"), expected)


def test_vif_distinguishes_near_from_exact_collinearity(spark):
    rng = np.random.default_rng(0)
    base = 2**40 + rng.integers(0, 10**9, 500)
    data = np.column_stack([base, base + rng.integers(0, 10**5, 500), base % 50])
    df = create_small_dataframe(
        spark, data.tolist(), "a long, b long, c long"
    ).repartition(3)
    df = df.withColumns({"d": col("c") * 0.1, "void": lit(None).cast("double")})
    feature_sets = {"near": ["a", "b", "c"], "exact": ["d", "c"], "none": ["void", "a"]}

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(collinearity.rank_by_vif(df, feature_sets))
    }
    near_vifs = [actual["near", name][1] for name in "abc"]
    assert near_vifs[0] > 1e14 and near_vifs == pytest.approx(
        compute_vif(data * 1.0), rel=1e-6
    )
    assert [actual["exact", name] for name in "cd"] == [
        (500, math.inf, 1),
        (500, math.inf, 2),
    ]
    assert actual["none", "void"] == (0, None, 2)


def test_elimination_drops_highest_vif_until_within_threshold(run):
    # Reuse the synthetic interval as the feature's confidence interval.
    schema = (
        f"{CORE_SCHEMA}, ParentLocation string, Low_obesity double, High_obesity double"
    )
    panel = replace_measures(PANELS["ordinary"], diabetes=lambda n, year: 1.0)
    pdf = build_expected_training_rows(panel)[
        ["year", "low", "high", "x0", "x1", "x2", "x3"]
    ]
    pdf.columns = ["year", "Low_obesity", "High_obesity", *STUDY.predictors]
    expected, remaining = [], sorted(pdf)
    while max(vifs := compute_vif(pdf[remaining].to_numpy())) > 10:
        dropped = remaining.pop(int(np.argmax(np.round(vifs, 6))))
        expected.append((dropped, len(expected) + 1, max(vifs)))
    expected += [(name, None, vif) for name, vif in zip(remaining, vifs)]
    without_targets = [(*row[:2], None, *row[3:]) for row in panel]
    assert_same_rows(run(modelling.vif_elimination, without_targets, schema), expected)


def test_elimination_drops_first_feature_by_name_on_tie(spark):
    training_df = make_training_rows(spark, PANELS["ordinary"])
    dropped, retained = collect_sorted_rows(
        collinearity.eliminate_collinear(training_df, STUDY.predictors[1::-1])
    )
    assert dropped[:2] == ("feature_obesity", 1) and retained == (
        "obesity_lag_1y",
        None,
        1,
    )


def test_standard_errors(run):
    pdf = build_expected_training_rows(PANELS["ordinary"])
    x, y = to_xy_arrays(pdf)
    design = np.column_stack([np.ones(len(y)), x])
    coefs = fit_least_squares(x, y)
    residuals = y - design @ coefs
    gram_inv = np.linalg.inv(design.T @ design)
    scores = (
        pd.DataFrame(design * residuals[:, None])
        .groupby(pdf.country.values)
        .sum()
        .values
    )
    classical_se = np.sqrt(np.diag(gram_inv) * (residuals @ residuals) / (len(y) - 5))
    clustered_se = np.sqrt(np.diag(gram_inv @ scores.T @ scores @ gram_inv))
    actual = run(modelling.coefficient_errors, PANELS["ordinary"])
    assert_same_rows(actual, zip(TERMS, coefs, classical_se, clustered_se))

    singular_df = run(modelling.coefficient_errors, PANELS["collinear lags"])
    assert_same_rows(singular_df, [(term, None, None, None) for term in TERMS])


def test_backtest(spark, panel):
    pdf = build_expected_training_rows(panel)
    expected = []
    for year, test in pdf.groupby("year"):
        if len(train := pdf[pdf.year < year]) >= 30:
            metrics = compute_regression_metrics(
                fit_least_squares(*to_xy_arrays(train)), *to_xy_arrays(test)
            )[:2]
            expected.append((int(year), len(train), len(test), *metrics))
    assert_same_rows(
        holdout.backtest(make_training_rows(spark, panel)),
        expected,
        get_tolerance(panel),
    )


def test_collected_periods_are_limited_only_by_study_range(spark):
    constant_columns = {name: lit(1.0) for name in [*STUDY.predictors, STUDY.target]}
    daily_df = spark.range(12_000).toDF("year").withColumns(constant_columns)
    with pytest.raises(ValidationError, match="year has too many values"):
        holdout.backtest(daily_df)
    assert (
        holdout.backtest(daily_df, replace(STUDY, period_range=(0, 11_999))).count()
        == 11_970
    )


@pytest.mark.parametrize(
    "fold, column", [(STUDY.region, "region"), (STUDY.entity, "country")]
)
def test_cross_validation(spark, panel, fold, column):
    pdf = build_expected_training_rows(panel)
    expected = []
    for fold_name, test in pdf.groupby(pdf[column].fillna("")):
        train = pdf.drop(test.index)
        metrics = compute_regression_metrics(
            fit_least_squares(*to_xy_arrays(train)), *to_xy_arrays(test)
        )
        expected.append((fold_name or None, len(train), len(test), *metrics))
    actual = holdout.cross_validate(make_training_rows(spark, panel), fold)
    assert_same_rows(actual, expected, get_tolerance(panel, 1e-7))


def test_single_fold_has_no_training_rows(spark):
    training_df = build_training_rows(core(spark)).withColumn("fold", lit(1))
    assert collect_sorted_rows(holdout.cross_validate(training_df, "fold")) == [
        (1, 0, 10, None, None, None)
    ]


def test_ridge_search(run, panel):
    pdf = build_expected_training_rows(panel)
    (x, y), (holdout_x, holdout_y) = to_xy_arrays(pdf[pdf.year < 2015]), to_xy_arrays(
        pdf[pdf.year >= 2015]
    )
    z = compute_z_scores(x, x)
    holdout_z = compute_z_scores(holdout_x, x)
    fits = []
    for penalty in search.RIDGE_PENALTIES:
        slopes = np.linalg.solve(
            z.T @ z + len(y) * penalty * np.eye(4), z.T @ (y - y.mean())
        )
        coefs = np.append(y.mean(), slopes)
        fits.append(
            (
                penalty,
                *coefs,
                compute_regression_metrics(coefs, z, y)[1],
                compute_regression_metrics(coefs, holdout_z, holdout_y)[1],
            )
        )
    best = min(fits, key=lambda fit: (round(fit[-1], 9), -fit[0]))
    assert_same_rows(
        run(modelling.ridge_search, panel), [(*fit, fit is best) for fit in fits]
    )


def test_lasso_matches_exhaustive_sign_pattern_search(run, panel):
    x, y = to_xy_arrays(build_expected_training_rows(panel, depth=5))
    z = compute_z_scores(x, x)
    gram = z.T @ z / len(y)
    cross_cov = z.T @ (y - y.mean()) / len(y)
    path = run(modelling.lasso_lag_selection, panel).toPandas()
    assert set(path.penalty) == {0.01, 0.1, 1}

    def objective(slopes, penalty):
        return (
            np.mean((y - y.mean() - z @ slopes) ** 2) / 2
            + penalty * np.abs(slopes).sum()
        )

    for penalty, fit in path.groupby("penalty"):
        candidates = [
            np.linalg.pinv(gram * np.outer(signs, signs) ** 2, 1e-10)
            @ (cross_cov - penalty * signs)
            for signs in map(np.array, product([-1, 0, 1], repeat=6))
        ]
        min_objective = min(objective(slopes, penalty) for slopes in candidates)
        intercept, *slopes = fit.coefficient
        assert intercept == pytest.approx(y.mean())
        assert [objective(slopes, penalty), *fit.objective] == pytest.approx(
            [min_objective] * 8, abs=1e-8
        )


def test_lasso_path_ranges_from_least_squares_to_intercept_only(spark):
    x, y = to_xy_arrays(build_expected_training_rows(PANELS["ordinary"]))
    path = search.lasso_path(
        make_training_rows(spark, PANELS["ordinary"]), penalties=[0.0, 50.0]
    ).collect()
    assert [row.coefficient for row in path[:5]] == pytest.approx(
        fit_least_squares(compute_z_scores(x, x), y)
    )
    assert [row.coefficient for row in path[6:]] == [0] * 4


def test_fixed_effects_match_a_regression_on_dummies(run, panel):
    pdf = build_expected_training_rows(panel)
    dummies = pd.get_dummies(pdf[["country", "year"]].astype(str)).to_numpy(float)
    x, y = (
        v - dummies @ np.linalg.lstsq(dummies, v, rcond=1e-10)[0]
        for v in to_xy_arrays(pdf)
    )
    slopes = solve_minimum_norm(x, y)
    fit_stats = len(y), pdf.country.nunique(), math.sqrt(np.mean((y - x @ slopes) ** 2))
    expected = [
        (term, slope, *fit_stats) for term, slope in zip(STUDY.predictors, slopes)
    ]
    assert_same_rows(
        run(modelling.two_way_fixed_effects, panel), expected, get_tolerance(panel)
    )


def test_fixed_effects_handle_many_periods_and_disconnected_panels(run):
    earlier_rows = [
        (f"OLD {r[0]}", r[1] - 200, *r[2:])
        for r in make_random_panel(20, seed=1)
        if r[1]
    ]
    test_fixed_effects_match_a_regression_on_dummies(
        run, PANELS["ordinary"] + earlier_rows
    )


def fit_huber_irls(panel, threshold):
    x, y = to_xy_arrays(build_expected_training_rows(panel))
    abs_residuals = np.zeros(len(y))
    for _ in range(1000):
        coefs = fit_least_squares(
            x, y, threshold / np.maximum(abs_residuals, threshold)
        )
        abs_residuals = np.abs(y - coefs[0] - x @ coefs[1:])
    loss = np.where(
        abs_residuals <= threshold,
        abs_residuals**2 / 2,
        threshold * (abs_residuals - threshold / 2),
    ).mean()
    return [(term, value, len(y), loss) for term, value in zip(TERMS, coefs)]


def test_huber_fit_matches_converged_irls(spark, run, panel):
    assert_same_rows(
        run(modelling.robust_regression, panel), fit_huber_irls(panel, 1), 1e-6
    )
    low_threshold_df = robust.fit_huber(
        make_training_rows(spark, panel), threshold=0.05
    )
    assert_same_rows(low_threshold_df, fit_huber_irls(panel, 0.05), 1e-6)


def test_interval_weighted_fit(spark, panel):
    pdf = build_expected_training_rows(panel).query("high > low")
    (x, y), weights = to_xy_arrays(pdf), (pdf.high - pdf.low).to_numpy() ** -2
    coefs = fit_least_squares(x, y, weights)
    rmse = math.sqrt(np.average((y - coefs[0] - x @ coefs[1:]) ** 2, weights=weights))
    expected = [(term, value, len(y), rmse) for term, value in zip(TERMS, coefs)]
    actual = robust.fit_interval_weighted(make_training_rows(spark, panel))
    assert_same_rows(actual, expected, get_tolerance(panel))


def test_fit_per_entity(run, panel):
    expected = []
    for country, rows in build_expected_training_rows(panel).groupby("country"):
        if len(rows) >= 10:
            coefs = fit_least_squares(*to_xy_arrays(rows))
            expected.append(
                (
                    country,
                    len(rows),
                    *coefs,
                    *compute_regression_metrics(coefs, *to_xy_arrays(rows))[1:],
                )
            )
    assert_same_rows(
        run(modelling.country_models, panel), expected, get_tolerance(panel, 1e-9)
    )


@pytest.mark.parametrize(
    "fit, n_rows",
    [
        (baseline.with_fitted_values, 0),
        (holdout.backtest, 0),
        (lambda df: holdout.cross_validate(df, "ParentLocation"), 0),
        (search.search_ridge, 0),
        (search.search_lag_depth, 0),
        (search.lasso_path, 15),
        (robust.fit_interval_weighted, 0),
        (robust.fit_huber, 5),
        (uncertainty.standard_errors, 5),
        (uncertainty.bootstrap_errors, 5),
        (fit_two_way_effects, 4),
        (fit_per_entity, 0),
    ],
)
def test_empty_input_returns_no_coefficients(spark, fit, n_rows):
    actual = fit(make_training_rows(spark, PANELS["ordinary"][:2])).collect()
    assert [row.coefficient for row in actual] == [None] * n_rows


def test_clusters_are_a_k_means_optimum(run):
    rows = make_random_panel(150)
    rows += [("TWIN", *row[1:]) for row in rows if row[0] == "C001"]
    clustered_df = run(modelling.cluster_country_trends, rows)
    pdf = clustered_df.toPandas().set_index("country_code")

    profiles = []
    for country, series in pd.DataFrame(rows).groupby(0):
        measures = [series[[1, index]].dropna().to_numpy(float).T for index in (2, 3)]
        if min(len(years) for years, _ in measures) >= 5:
            trends = [
                (values.mean(), np.polyfit(years, values, 1)[0])
                for years, values in measures
            ]
            profiles.append((country, *np.ravel(trends)))
    assert_same_rows(clustered_df.drop("cluster"), profiles, tolerance=1e-9)

    features = pdf.drop(columns="cluster").to_numpy()
    points = compute_z_scores(features, features)
    centroids = np.array(
        [points[pdf.cluster == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == pdf.cluster).all()
    assert pdf.cluster["TWIN"] == pdf.cluster["C001"]


@pytest.mark.parametrize(
    "values", [[], [1.0] * 3, [0.0] * 200 + [1e-3, 2e-3, 1.0, 1e3]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    df = create_small_dataframe(
        spark, [(value, 0.1) for value in values], "x double, flat double"
    )
    assignments = set(
        collect_sorted_rows(clustering.with_clusters(df, ["x", "flat"]), "x", "cluster")
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(values))
    )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(clustering, "_MAX_STARTS", 1)
    with pytest.raises(ModelError, match="did not converge"):
        clustering.with_clusters(spark.range(100).selectExpr("double(id) AS x"), ["x"])


@pytest.mark.parametrize(
    "curve, limit", [(0.0, 1.1), (0.03, 0.9)], ids=["linear", "curved"]
)
def test_challenger_on_held_out_years(spark, tmp_path, curve, limit):
    panel = make_random_panel(150, curve=curve)
    clean_path = write_parquet_file(tmp_path / "clean.parquet", panel, PANEL_SCHEMA)
    result = challenge(spark, clean_path, str(tmp_path / "rival"))
    predictions_df = result.predictions.frame
    rmse = dict(collect_sorted_rows(result.metrics.frame, "model", "rmse"))

    pdf = build_expected_training_rows(panel)
    coefs = fit_least_squares(*to_xy_arrays(pdf[pdf.year < 2015]))
    assert rmse["baseline"] == pytest.approx(
        compute_regression_metrics(coefs, *to_xy_arrays(pdf[pdf.year >= 2015]))[1]
    )
    assert rmse["challenger"] < limit * rmse["baseline"]

    loaded_model = PipelineModel.load(result.model_path)
    unlabelled_df = (
        make_training_rows(spark, panel).where("year >= 2015").drop("target_diabetes")
    )
    columns = [*STUDY.keys, "baseline_prediction", "prediction"]
    assert_same_rows(
        loaded_model.transform(unlabelled_df).select(*columns),
        predictions_df.select(*columns),
    )


def test_challenger_has_no_holdout_target_leakage(run):
    def predict(panel):
        return run(modelling.nonlinear_challenger, panel).drop("target_diabetes")

    panel = PANELS["ordinary"]
    perturbed_panel = [
        (*r[:2], r[2] / 2, *r[3:]) if r[2] and (r[1] or 0) >= 2015 else r for r in panel
    ]
    assert_same_rows(predict(perturbed_panel), predict(panel))
    assert predict([row for row in panel if (row[1] or 0) >= 2012]).isEmpty()


@pytest.mark.parametrize("n_regions", [0, 70])
def test_challenger_indexes_each_region_separately(spark, n_regions):
    region = when(col("id") < n_regions, col("id").cast("string"))
    numeric_columns = {
        name: col("id") * 0.1
        for name in [*STUDY.predictors, STUDY.target, STUDY.period]
    }
    training_df = spark.range(80).withColumns(numeric_columns | {STUDY.region: region})
    model = fit_challenger(training_df, LinearModel(STUDY.target, 0.0, {}))
    assert len(set(model.stages[1].labelsArray[0])) == n_regions
    unseen_region_df = model.transform(training_df.withColumn(STUDY.region, lit("new")))
    assert unseen_region_df.dropna(subset="prediction").count() == 80


def test_errors_by_region_and_decade(spark):
    rows = [
        ("North", 2000, 5.0, 6.0),
        ("North", 2009, 12.0, 5.0),
        ("North", 2010, 1.0, 3.0),
    ]
    schema = (
        "ParentLocation string, year long, target_diabetes double, prediction double"
    )
    fitted_df = create_small_dataframe(spark, [*rows, (None, 1999, 2.0, 2.0)], schema)
    assert collect_sorted_rows(baseline.summarise_errors_by_region(fitted_df)) == [
        (None, 1990, 1, 0.0, 0.0, 0.0),
        ("North", 2000, 2, -3.0, 4.0, 5.0),
        ("North", 2010, 1, 2.0, 2.0, 2.0),
    ]
