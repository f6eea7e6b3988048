"""Queries for baseline training, model diagnostics and alternative models."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.models import (
    baseline,
    clustering,
    collinearity,
    holdout,
    robust,
    search,
    uncertainty,
)
from epipanel.models.design import build_training_rows
from epipanel.models.fixed_effects import fit_two_way_effects
from epipanel.models.linear import build_coefficient_table, error_metrics
from epipanel.models.per_entity import fit_per_entity
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.selection import numeric_columns, series_rows
from epipanel.plans.features import build_features
from epipanel.plans.inspection import measure_collinearity
from epipanel.plans.training import challenge, train
from epipanel.sources.dataset import load, table_path
from epipanel.sources.scratch import new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY

# Lag selection uses a greater lag depth than the baseline.
DEEP_STUDY = STUDY.with_lag_depth(5)


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline on scaled predictors and return its coefficients and training metrics."""
    features_path = new_scratch_path(spark, "features")
    build_features(spark, table_path(data_dir, "clean_panel"), features_path)
    run = train(spark, features_path, new_scratch_path(spark, "models"))
    fit = run.fit
    return build_coefficient_table(
        spark, run.model.terms, n_rows=fit.n_rows, rmse=fit.rmse, r2=fit.r2
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline prediction and residual for each training row."""
    return baseline.with_fitted_values(_rows(spark, data_dir)).drop(*STUDY.predictors)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the baseline's training errors into a single row of metrics."""
    return baseline_predictions(spark, data_dir).agg(
        *error_metrics("prediction", STUDY.target)
    )


def baseline_error_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline error metrics by region and decade."""
    predictions_df = baseline.with_fitted_values(_rows(spark, data_dir, STUDY.region))
    return baseline.summarise_errors_by_region(predictions_df)


def vif_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VIFs for the raw table's numeric columns, with and without the record IDs."""
    return measure_collinearity(spark, table_path(data_dir, "raw_panel"))


def lag_feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors for the baseline predictors."""
    return collinearity.compare_vif(_rows(spark, data_dir), STUDY.predictors)


def vif_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run VIF-based feature elimination on year, obesity, and the obesity bounds and lags."""
    bound_columns = STUDY.feature_feed.bounds
    lagged_df = add_feature_lags(
        series_rows(load(spark, data_dir, "clean_panel"), keep=bound_columns)
    )
    return collinearity.eliminate_collinear(
        lagged_df, [STUDY.period, *bound_columns, *STUDY.predictors]
    )


def coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classical and country-clustered standard errors for the unscaled baseline."""
    return uncertainty.standard_errors(_rows(spark, data_dir))


def bootstrap_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coefficient uncertainty with a country-level cluster bootstrap."""
    return uncertainty.bootstrap_errors(_rows(spark, data_dir))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each year, training on all earlier years."""
    return holdout.backtest(_rows(spark, data_dir))


def cross_validate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline with leave-one-region-out cross-validation."""
    return holdout.cross_validate(_rows(spark, data_dir, STUDY.region), STUDY.region)


def ridge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression at five penalties and evaluate each on the later, held-out years."""
    return search.search_ridge(_rows(spark, data_dir))


def lasso_lag_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of five obesity lags lasso selects as the penalty increases."""
    training_df = build_training_rows(load(spark, data_dir, "clean_panel"), DEEP_STUDY)
    return search.lasso_path(training_df, DEEP_STUDY)


def lag_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare obesity lag depths up to five, trading off fit against model complexity."""
    training_df = build_training_rows(load(spark, data_dir, "clean_panel"), DEEP_STUDY)
    return search.search_lag_depth(training_df, DEEP_STUDY)


def two_way_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of obesity and its lags with country and year fixed effects."""
    return fit_two_way_effects(_rows(spark, data_dir))


def robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression to limit the influence of outliers."""
    return robust.fit_huber(_rows(spark, data_dir))


def interval_weighted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weighted least squares, giving more weight to rows with narrow uncertainty intervals."""
    return robust.fit_interval_weighted(
        _rows(spark, data_dir, *STUDY.target_feed.bounds)
    )


def country_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline regression separately for each country."""
    return fit_per_entity(_rows(spark, data_dir))


def cluster_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into five clusters by the level and trend of diabetes and obesity."""
    profiles = clustering.build_trend_profiles(load(spark, data_dir, "clean_panel"))
    return clustering.with_clusters(profiles, numeric_columns(profiles))


def nonlinear_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and non-linear challenger predictions for the held-out years."""
    comparison = challenge(
        spark, table_path(data_dir, "clean_panel"), new_scratch_path(spark, "rival")
    )
    return comparison.predictions.frame


def _rows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return build_training_rows(load(spark, data_dir, "clean_panel"), keep=keep)
