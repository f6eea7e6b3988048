"""Regressions that downweight observations with large residuals or high reported uncertainty."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from epipanel.errors import ModelError
from epipanel.models.algebra import RANK_TOLERANCE
from epipanel.models.design import model_columns
from epipanel.models.linear import (
    LinearModel,
    build_coefficient_table,
    fit_linear,
    build_null_terms,
)
from epipanel.models.moments import (
    Moments,
    linear_combination,
    compute_moments,
    product_sums,
    to_symmetric_matrix,
)
from epipanel.sources.scratch import cached
from epipanel.spec import DIABETES_OBESITY, PanelSpec

_MAX_PASSES = 300
_GRADIENT_TOLERANCE = 1e-9


class _LossSurface(NamedTuple):
    """The mean Huber loss, negative gradient and curvature at one set of coefficients."""

    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray


def fit_interval_weighted(
    rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Fit least squares, weighting each row by the inverse squared width of its target's interval.

    Rows with a missing, zero-width or reversed interval are excluded. If no rows remain, no model
    is fitted.
    """
    low, high = map(col, spec.target_feed.bounds)
    moments = compute_moments(
        rows.filter(high > low), model_columns(spec), weight=(high - low) ** -2
    )
    terms, rmse = {}, None
    if moments.count:
        model = fit_linear(moments, spec.predictors, spec.target)
        terms = model.terms
        rmse = model.evaluate(moments).rmse
    return build_coefficient_table(
        rows.sparkSession, terms, n_rows=moments.count, weighted_rmse=rmse
    )


def fit_huber(
    rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY, threshold: float = 1.0
) -> DataFrame:
    """Minimise the mean Huber loss: quadratic for residuals up to ``threshold``, linear beyond.

    MLlib's Huber regression estimates the threshold along with the coefficients. Here it is fixed,
    in the target's units.
    """
    with cached(rows.select(*model_columns(spec))) as rows:
        moments = compute_moments(rows, model_columns(spec))
        terms, loss = build_null_terms(spec.predictors), None
        if moments.count:
            model, loss = _minimise_huber(rows, moments, threshold)
            terms = model.terms
    return build_coefficient_table(
        rows.sparkSession, terms, n_rows=moments.count, loss=loss
    )


def _minimise_huber(
    rows: DataFrame, moments: Moments, threshold: float
) -> tuple[LinearModel, float]:
    """Minimise the Huber loss with damped Newton steps, starting from the least-squares fit.

    Each step runs one aggregation, and five steps are typical. A fully damped step is equivalent
    to reweighted least squares, which cannot increase the loss. The predictors are whitened
    first, which also removes collinear directions.
    """
    *predictors, target = moments.columns
    means = moments.mean[:-1]
    root = moments.root / np.sqrt(moments.count)
    _, singular_values, directions = np.linalg.svd(root[:, :-1])
    rank_mask = singular_values > RANK_TOLERANCE * singular_values[0]
    axes = directions[rank_mask] / singular_values[rank_mask, None]
    terms = [lit(1.0), *[linear_combination(predictors, means, axis) for axis in axes]]
    design_df = rows.select(
        *[term.alias(f"_{i}") for i, term in enumerate(terms)], target
    )

    params = np.append(moments.mean[-1], axes @ root[:, :-1].T @ root[:, -1])
    current = _evaluate_loss_surface(design_df, params, threshold)
    damping = 0.01
    for _ in range(_MAX_PASSES):
        if np.abs(current.descent).max() < _GRADIENT_TOLERANCE * threshold:
            betas = params[1:] @ axes
            coefficients = dict(zip(predictors, betas.tolist()))
            return (
                LinearModel(target, float(params[0] - means @ betas), coefficients),
                current.loss,
            )
        curvature = current.inlier_curvature + damping * current.outlier_curvature
        step = np.linalg.solve(curvature, current.descent)
        candidate = _evaluate_loss_surface(design_df, params + step, threshold)
        if candidate.loss <= current.loss * (1 + 1e-12) or damping == 1:
            params = params + step
            current = candidate
            damping = max(damping / 4, 1e-12)
        else:
            damping = min(damping * 8, 1)
    raise ModelError(f"The Huber fit did not converge in {_MAX_PASSES} passes")


def _evaluate_loss_surface(
    design_df: DataFrame, params: np.ndarray, threshold: float
) -> _LossSurface:
    *terms, target = design_df.columns
    fitted = linear_combination(terms, np.zeros_like(params), params)
    residuals_df = design_df.withColumn("residual", col(target) - fitted).selectExpr(
        "*",
        f"least(greatest(residual, -{threshold}D), {threshold}D) AS pull",
        "if(pull = residual, 1D, 0D) AS inlier",
        "if(pull = residual, 0D, pull / residual) AS outlier",
    )
    n_rows, loss, descent, inlier_sums, outlier_sums = residuals_df.agg(
        count("*"),
        expr("avg(pull * (residual - pull / 2))"),
        array(*[expr(f"avg(pull * {term})") for term in terms]),
        product_sums(terms, "inlier"),
        product_sums(terms, "outlier"),
    ).first()
    curvatures = (
        to_symmetric_matrix(inlier_sums) / n_rows,
        to_symmetric_matrix(outlier_sums) / n_rows,
    )
    return _LossSurface(loss, np.array(descent), *curvatures)
