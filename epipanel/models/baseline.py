"""Baseline model: least-squares regression of the target on the feature and its lags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from epipanel.models.design import build_design_matrix, model_columns
from epipanel.models.linear import FitMetrics, LinearModel, error_metrics, fit_linear
from epipanel.models.moments import compute_moments
from epipanel.sources.scratch import materialize
from epipanel.spec import DIABETES_OBESITY, PanelSpec


def fit_baseline(
    features_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> tuple[LinearModel, FitMetrics]:
    """Fit on a feature table's scaled predictors and compute in-sample metrics in one pass."""
    design_df = build_design_matrix(features_df, spec)
    moments = compute_moments(design_df, design_df.columns)
    model = fit_linear(moments, design_df.columns[:-1], spec.target)
    return model, model.evaluate(moments)


def with_fitted_values(
    rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Fit on the output of ``build_training_rows`` and add ``prediction`` and ``residual``.

    Scaling is skipped because it would not change the predictions. The input is materialized
    first so that its lags are computed only once.
    """
    rows = materialize(rows, "training").frame
    moments = compute_moments(rows, model_columns(spec))
    if moments.count:
        prediction = fit_linear(moments, spec.predictors, spec.target).prediction()
    else:
        prediction = lit(None).cast("double")
    return rows.withColumns(
        {"prediction": prediction, "residual": col(spec.target) - prediction}
    )


def summarise_errors_by_region(
    fitted_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Compute the row count, bias, MAE and RMSE for each region and decade."""
    period = col(spec.period)
    grouped = fitted_df.groupBy(
        spec.region, (period - pmod(period, 10)).alias("decade")
    )
    return grouped.agg(*error_metrics("prediction", spec.target)).drop("r2")
