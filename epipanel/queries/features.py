"""Feature engineering queries for the clean panel: sorting, lags, gaps and z-scores."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.models import design
from epipanel.operators import lags, selection
from epipanel.operators.profile import count_non_missing
from epipanel.operators.scaling import rounded_parameters
from epipanel.plans import features
from epipanel.sources.dataset import load, table_path
from epipanel.sources.scratch import new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the core columns, three obesity lags and five z-scores."""
    output_path = new_scratch_path(spark, "features")
    features.build_features(spark, table_path(data_dir, "clean_panel"), output_path)
    return features.read_features(spark, output_path)


def core_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four core columns of the clean panel, dropping rows with a missing year."""
    return selection.select_core(load(spark, data_dir, "clean_panel"))


def sorted_core_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the core panel sorted by country and year, with row numbers."""
    clean_path = table_path(data_dir, "clean_panel")
    return features.sort_core(
        spark, clean_path, new_scratch_path(spark, "sorted")
    ).accepted.frame


def temporal_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core panel with obesity lagged by one, two and three rows."""
    return lags.add_feature_lags(core_panel(spark, data_dir))


def lag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-missing values in each lag column."""
    lagged_df = temporal_lags(spark, data_dir)
    return count_non_missing(
        lagged_df, selection.columns_with_prefix(lagged_df, STUDY.lag_prefix)
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged rows that have no missing values."""
    return selection.drop_incomplete(temporal_lags(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline's design matrix: four scaled predictors and the unscaled target."""
    return design.build_design_matrix(build_features(spark, data_dir))


def scaler_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation of each column that can be scaled."""
    clean_path = table_path(data_dir, "clean_panel")
    return rounded_parameters(
        features.fit_scaler(spark, clean_path, new_scratch_path(spark, "scaler"))
    )


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag obesity by one to three calendar years, flagging differences from the row-based lags."""
    return lags.calendar_lags(load(spark, data_dir, "clean_panel"))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing years within each country's time series."""
    return lags.find_gaps(load(spark, data_dir, "clean_panel"))


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each country's time series to yearly frequency and interpolate interior gaps."""
    return lags.fill_gaps(load(spark, data_dir, "clean_panel"))
