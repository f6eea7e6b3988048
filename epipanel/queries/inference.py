"""Inference and monitoring queries for saved models."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.models.design import build_training_rows
from epipanel.models.registry import compare_versions
from epipanel.operators.drift import compute_psi
from epipanel.plans.features import fit_scaler
from epipanel.plans.scoring import apply_saved_scaler, score
from epipanel.sources.dataset import load, table_path
from epipanel.sources.scratch import new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY


def scale_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the clean panel, then apply it to the scoring rows' predictors."""
    scaler_path = new_scratch_path(spark, "scaler")
    fit_scaler(spark, table_path(data_dir, "clean_panel"), scaler_path)
    return apply_saved_scaler(spark, table_path(data_dir, "scoring_rows"), scaler_path)


def score_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new rows with the latest registered model."""
    input_paths = table_path(data_dir, "scoring_rows"), table_path(
        data_dir, "model_versions"
    )
    return score(spark, *input_paths, new_scratch_path(spark, "predictions")).frame


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered models on the current panel and rank them by RMSE."""
    training_df = build_training_rows(load(spark, data_dir, "clean_panel"))
    return compare_versions(load(spark, data_dir, "model_versions"), training_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure obesity drift in the scoring rows as the PSI contribution per training decile."""
    training_df = load(spark, data_dir, "clean_panel")
    scoring_df = load(spark, data_dir, "scoring_rows")
    return compute_psi(training_df, scoring_df, STUDY.feature)
