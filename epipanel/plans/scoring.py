"""Inference jobs that apply saved scalers and models to new rows without refitting."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.models.registry import ModelVersion, prepare_scoring_inputs
from epipanel.operators.scaling import Scaler
from epipanel.plans.job import writes_to
from epipanel.sources.tables import WrittenTable, read_parquet, write_table
from epipanel.spec import DIABETES_OBESITY, PanelSpec


def apply_saved_scaler(
    spark: SparkSession,
    rows_path: str,
    scaler_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> DataFrame:
    """Return the scaled predictors for the latest row per entity and period."""
    scaler = Scaler.load(spark, scaler_path).only(spec.predictors)
    inputs = prepare_scoring_inputs(read_parquet(spark, rows_path), spec)
    return scaler.transform(inputs, keep_skipped=True).drop(*spec.predictors)


@writes_to("predictions_path")
def score(
    spark: SparkSession,
    rows_path: str,
    versions_path: str,
    predictions_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> WrittenTable:
    """Write predictions for the latest row per entity and period using the latest model version."""
    version = ModelVersion.newest(read_parquet(spark, versions_path), spec)
    inputs = prepare_scoring_inputs(read_parquet(spark, rows_path), spec)
    return write_table(version.score(inputs).drop(*spec.predictors), predictions_path)
