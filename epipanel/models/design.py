"""Training data preparation for the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row

from epipanel.errors import ModelError, ValidationError
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.scaling import scaled_name
from epipanel.operators.selection import drop_incomplete, series_rows
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# First period excluded from training in a time-based train/test split.
FIRST_HELD_OUT_PERIOD = 2015


def model_columns(spec: PanelSpec = DIABETES_OBESITY) -> list[str]:
    """Return the unscaled predictor column names, followed by the target."""
    return [*spec.predictors, spec.target]


def coefficient_columns(spec: PanelSpec = DIABETES_OBESITY) -> list[str]:
    """Return wide-format coefficient column names: ``coef_k`` for lag k, where 0 is unlagged."""
    return [f"coef_{lag}" for lag in (0, *spec.lags)]


def build_training_rows(
    panel_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY, keep: Sequence[str] = ()
) -> DataFrame:
    """Add feature lags and drop rows that are missing the target or any predictor.

    Lags are computed first, so a row without a target still supplies lag values to later rows.
    """
    lagged_df = add_feature_lags(series_rows(panel_df, spec, keep), spec)
    return drop_incomplete(lagged_df, model_columns(spec))


def build_design_matrix(
    features_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Select the scaled predictors and the unscaled target, dropping incomplete rows."""
    predictors = [scaled_name(name) for name in spec.predictors]
    if missing := [name for name in predictors if name not in features_df.columns]:
        raise ModelError(
            f"Cannot train without {', '.join(missing)}: constant or empty input"
        )
    return drop_incomplete(features_df.select(*predictors, spec.target))


def collect_period_aggregates(
    df: DataFrame, spec: PanelSpec, *aggregates: Column
) -> list[Row]:
    """Compute ``aggregates`` per period and collect them to the driver in period order.

    To bound the result, raises ``ValidationError`` above twice the study's number of periods.
    """
    first, last = spec.period_range
    max_periods = 2 * (last - first + 1)
    period_rows = (
        df.groupBy(spec.period)
        .agg(*aggregates)
        .orderBy(spec.period)
        .take(max_periods + 1)
    )
    if len(period_rows) > max_periods:
        raise ValidationError(
            f"{spec.period} has too many values for a study of {first} to {last}"
        )
    return period_rows
