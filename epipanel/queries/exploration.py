"""Profiling, correlation, ranking and trend queries for the raw and clean panels."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators import correlation, profile, trends
from epipanel.operators.exploration import exploration_report
from epipanel.operators.scaling import Scaler, scalable_columns
from epipanel.operators.selection import numeric_columns
from epipanel.plans.inspection import correlate_candidates, preview_table
from epipanel.queries.features import core_panel, temporal_lags
from epipanel.sources.dataset import load, table_path
from epipanel.sources.scratch import materialize_and_clean_up, materialize
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY as STUDY


def preview_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's shape and first ten rows, or no rows if the table does not exist."""
    preview_df = preview_table(spark, table_path(data_dir, "raw_panel"))
    if preview_df is None:
        return create_small_dataframe(
            spark, [], "row_no int, n_rows long, n_columns int"
        )
    return preview_df


def raw_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row and column counts."""
    return profile.table_shape(load(spark, data_dir, "raw_panel"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing values in each raw column that has any."""
    return profile.missing_profile(load(spark, data_dir, "raw_panel"))


def numeric_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw table's numeric columns, excluding the target."""
    raw_df = load(spark, data_dir, "raw_panel")
    return raw_df.select(*numeric_columns(raw_df, exclude=[STUDY.target]))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric raw columns, excluding the target."""
    return correlate_candidates(spark, table_path(data_dir, "raw_panel"))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration report with all seven summaries of the feature table."""
    return _summarise_features(spark, data_dir, exploration_report)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's country count and its first and last year."""
    return profile.panel_coverage(core_panel(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for both measures."""
    return profile.describe_columns(core_panel(spark, data_dir), STUDY.measures)


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of diabetes with each obesity lag, scaled and unscaled."""
    return _summarise_features(spark, data_dir, correlation.lag_correlations)


def country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's year range, mean diabetes prevalence and yearly slope."""
    return trends.compute_entity_trends(load(spark, data_dir, "clean_panel"))


def highest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by mean diabetes prevalence."""
    return trends.top_k_by_mean(load(spark, data_dir, "clean_panel"))


def fastest_rising_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by yearly slope of diabetes prevalence."""
    return trends.top_k_by_slope(load(spark, data_dir, "clean_panel"))


def five_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worldwide means of both measures for every fifth year."""
    return trends.period_means(load(spark, data_dir, "clean_panel"))


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly means of both measures per region and worldwide."""
    return trends.regional_means(load(spark, data_dir, "clean_panel"))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's diabetes prevalence for the next five years from its linear trend."""
    return trends.forecast_trends(load(spark, data_dir, "clean_panel"))


def _summarise_features(
    spark: SparkSession, data_dir: str, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def compute_summary() -> DataFrame:
        lagged_df = materialize(temporal_lags(spark, data_dir), "lags").frame
        scaler = Scaler.fit(lagged_df, scalable_columns(lagged_df))
        return summarise(scaler.transform(lagged_df, keep_skipped=True))

    return materialize_and_clean_up(spark, "report", compute_summary)
