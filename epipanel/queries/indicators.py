"""Queries across all indicators in the observations table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators import correlation, indicators, profile
from epipanel.plans.features import widen
from epipanel.sources.dataset import load, table_path
from epipanel.sources.scratch import materialize, new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY

# Catalog labels of the indicators included in the wide panel.
PANEL_LABELS = (
    "target_diabetes",
    "feature_obesity",
    "inactivity",
    "raised_pressure",
    "smoking",
    "overweight",
    "urban_share",
    "sugar_supply",
    "health_spend",
)


def validate_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and rule violations per indicator, including those not in the catalog."""
    catalog = load(spark, data_dir, "indicators")
    return indicators.assess_indicator_quality(
        load(spark, data_dir, "observations"), catalog
    )


def misspelt_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes that fail to match as join keys because of casing or whitespace."""
    return indicators.find_malformed_entity_codes(load(spark, data_dir, "observations"))


def interval_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid uncertainty intervals per indicator."""
    return indicators.summarise_invalid_intervals(load(spark, data_dir, "observations"))


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each observation key."""
    return indicators.latest_observations(load(spark, data_dir, "observations"))


def describe_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics per indicator and sex."""
    observations = load(spark, data_dir, "observations")
    return profile.describe_groups(
        observations, ["IndicatorCode", "Dim1"], "NumericValue"
    )


def approx_describe_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each indicator's quartiles in one pass, with at most 0.1% rank error."""
    observations = load(spark, data_dir, "observations")
    return profile.approximate_quartiles(
        observations, ["IndicatorCode"], "NumericValue"
    )


def approx_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct country and country-year counts, per indicator and overall."""
    return indicators.approximate_coverage(load(spark, data_dir, "observations"))


def indicator_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and z-scores for each indicator's country time series."""
    return indicators.build_cell_lag_features(
        materialize(_load_indicator_cells(spark, data_dir), "cells").frame
    )


def wide_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per country and year, with a column per indicator in ``PANEL_LABELS``."""
    input_paths = table_path(data_dir, "observations"), table_path(
        data_dir, "indicators"
    )
    return widen(
        spark, *input_paths, new_scratch_path(spark, "wide"), PANEL_LABELS
    ).frame


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations across countries and years."""
    return correlation.indicator_correlations(_load_indicator_cells(spark, data_dir))


def lagged_predictor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with diabetes at lags of zero to five years."""
    return correlation.screen_lagged_predictors(
        _load_indicator_cells(spark, data_dir, by=[STUDY.entity])
    )


def top_countries_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's top ten countries by mean value and by trend slope."""
    return indicators.get_top_entities(
        _load_indicator_cells(spark, data_dir, by=[STUDY.entity, "indicator_code"])
    )


def _load_indicator_cells(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    return indicators.aggregate_indicator_cells(
        load(spark, data_dir, "observations"), by=by
    )
