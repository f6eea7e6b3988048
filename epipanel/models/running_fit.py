"""Fit the baseline and its scaler from incrementally updatable sufficient statistics."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from epipanel.functions.numeric import total
from epipanel.models.baseline import fit_baseline
from epipanel.models.design import model_columns
from epipanel.models.linear import FitMetrics, LinearModel, fit_linear
from epipanel.models.moments import Moments, is_well_conditioned, product_sums
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.scaling import ColumnStats, Scaler, scaled_name
from epipanel.operators.selection import select_core
from epipanel.sources.scratch import cached
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# A column's count, sum and sum of squares.
_SUMS_PER_SCALE = 3


@dataclass(frozen=True)
class ScaledBaseline:
    scaler: Scaler
    model: LinearModel
    fit: FitMetrics


def compute_baseline_sums(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> np.ndarray:
    """Compute the sufficient statistics for scaling each predictor, followed by those for the fit.

    Lags never cross entities, so the sums are additive across entities. To update some entities,
    subtract their old sums and add their new ones.
    """
    column_sets = [*[[name] for name in spec.predictors], model_columns(spec)]
    # Sum each column set over the rows that have no nulls in those columns.
    weights = {
        f"_complete_{i}": total(map(col, columns)).isNotNull().cast("double")
        for i, columns in enumerate(column_sets)
    }
    aggs = [product_sums(*args, with_ones=True) for args in zip(column_sets, weights)]
    sums = (
        _build_lagged_features(panel, spec)
        .withColumns(weights)
        .agg(concat(*aggs))
        .first()[0]
    )
    return np.array([value or 0.0 for value in sums])


def solve_baseline(
    sums: np.ndarray, panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> ScaledBaseline:
    """Fit the baseline for ``panel`` from the output of ``compute_baseline_sums``.

    The panel is read only as a fallback, when nearly collinear or constant columns make the sums
    ill-conditioned.
    """
    scaler_sums, products = np.split(sums, [_SUMS_PER_SCALE * len(spec.predictors)])
    if not is_well_conditioned(products):
        with cached(_build_lagged_features(panel, spec)) as lagged_df:
            scaler = Scaler.fit(lagged_df, spec.predictors)
            return ScaledBaseline(
                scaler, *fit_baseline(scaler.transform(lagged_df), spec)
            )

    scales = {}
    for name, column_sums in zip(
        spec.predictors, scaler_sums.reshape(-1, _SUMS_PER_SCALE)
    ):
        stats = Moments.from_products([name], column_sums)
        scales[name] = ColumnStats(stats.count, stats.mean.item(), stats.std.item())
    moments = Moments.from_products(model_columns(spec), products)
    unscaled = fit_linear(moments, spec.predictors, spec.target)
    slopes = unscaled.coefficients.items()
    model = replace(
        unscaled,
        intercept=unscaled.intercept
        + sum(slope * scales[name].mean for name, slope in slopes),
        coefficients={
            scaled_name(name): slope * scales[name].std for name, slope in slopes
        },
    )
    return ScaledBaseline(Scaler(scales), model, unscaled.evaluate(moments))


def _build_lagged_features(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    return add_feature_lags(select_core(panel, spec), spec).drop(*spec.keys)
