"""Hyperparameter search over penalties and lag depths, reusing moments across all candidates."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from epipanel.errors import ModelError
from epipanel.functions.numeric import RANKING_DECIMALS
from epipanel.models.axes import Axes
from epipanel.models.design import (
    FIRST_HELD_OUT_PERIOD,
    coefficient_columns,
    model_columns,
)
from epipanel.models.linear import fit_linear, build_model_from_slopes, build_null_terms
from epipanel.models.moments import Moments, moment_summary, compute_moments
from epipanel.sources.scratch import cached
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec

RIDGE_PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
LASSO_PENALTIES = (0.01, 0.1, 1.0)

# A small ridge term keeps the lasso's equations solvable when predictors are exactly collinear.
_LASSO_JITTER = 1e-11
_LASSO_SLACK = 1e-9


def search_ridge(
    rows: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    penalties: Sequence[float] = RIDGE_PENALTIES,
    first_held_out: int = FIRST_HELD_OUT_PERIOD,
) -> DataFrame:
    """Fit one ridge model per penalty on the earlier periods and validate on the later ones.

    Predictors are z-scored using training statistics. ``best`` marks the lowest validation RMSE,
    with ties going to the larger penalty. The result is empty if either split is empty.
    """
    columns = model_columns(spec)
    split = when(col(spec.period) < first_held_out, "train").otherwise("valid")
    with cached(rows.select(spec.period, *columns)) as rows:
        axes = Axes.of(compute_moments(rows, columns))
        summaries = (
            axes.measure(rows).groupBy(split).agg(moment_summary(axes.names)).collect()
        )
    splits = {
        name: axes.restore(Moments.from_summary(axes.names, stats))
        for name, stats in summaries
    }

    results = []
    if len(splits) == 2:
        train = splits["train"].standardize(spec.predictors, by=splits["train"])
        valid = splits["valid"].standardize(spec.predictors, by=splits["train"])
        models = {
            p: fit_linear(train, spec.predictors, spec.target, ridge=p)
            for p in penalties
        }
        errors = {p: model.evaluate(valid).rmse for p, model in models.items()}
        best_penalty = min(
            penalties, key=lambda p: (round(errors[p], RANKING_DECIMALS), -p)
        )
        results = [
            (
                p,
                *model.terms.values(),
                model.evaluate(train).rmse,
                errors[p],
                p == best_penalty,
            )
            for p, model in models.items()
        ]
    fields = [
        "penalty",
        "intercept",
        *coefficient_columns(spec),
        "train_rmse",
        "valid_rmse",
    ]
    schema = ", ".join([*[f"{name} double" for name in fields], "best boolean"])
    return create_small_dataframe(rows.sparkSession, results, schema)


def search_lag_depth(rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Fit one model per lag depth, all on the same rows; ``best`` marks the lowest BIC.

    The result is empty if the target is constant or there are no more rows than the largest model
    has terms.
    """
    schema = "depth int, n_rows long, rmse double, r2 double, bic double, best boolean"
    moments = compute_moments(rows, model_columns(spec))
    n_rows = moments.count
    depths = range(len(spec.predictors))
    if n_rows <= len(spec.predictors) + 1 or not moments.std[-1]:
        return create_small_dataframe(rows.sparkSession, [], schema)

    models = (
        fit_linear(moments, spec.predictors[: depth + 1], spec.target)
        for depth in depths
    )
    # Adding a predictor cannot increase RMSE; the running minimum guards against rounding error.
    errors = list(accumulate((model.evaluate(moments).rmse for model in models), min))
    bic_scores = [
        (
            2 * n_rows * math.log(rmse) + (depth + 2) * math.log(n_rows)
            if rmse
            else -math.inf
        )
        for depth, rmse in enumerate(errors)
    ]
    best_depth = bic_scores.index(min(bic_scores))
    target_std = float(moments.std[-1])
    results = [
        (depth, n_rows, rmse, 1 - (rmse / target_std) ** 2, bic, depth == best_depth)
        for depth, rmse, bic in zip(depths, errors, bic_scores)
    ]
    return create_small_dataframe(rows.sparkSession, results, schema)


def lasso_path(
    rows: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    penalties: Sequence[float] = LASSO_PENALTIES,
) -> DataFrame:
    """Fit one lasso model per penalty on z-scored predictors.

    The minimised ``objective`` is half the mean squared error plus the penalty times the L1 norm
    of the coefficients.
    """
    schema = (
        "penalty double, term string, coefficient double, n_rows long, objective double"
    )
    moments = compute_moments(rows, model_columns(spec))
    results = []
    for penalty in penalties:
        terms, objective = build_null_terms(spec.predictors), None
        if moments.count:
            scaled = moments.standardize(spec.predictors, by=moments)
            covariance = scaled.scatter / scaled.count
            betas = _solve_lasso(covariance[:-1, :-1], covariance[:-1, -1], penalty)
            model = build_model_from_slopes(scaled, betas)
            terms = model.terms
            objective = model.evaluate(scaled).rmse ** 2 / 2 + penalty * float(
                np.abs(betas).sum()
            )
        results += [
            (penalty, *term, moments.count, objective) for term in terms.items()
        ]
    return create_small_dataframe(rows.sparkSession, results, schema)


def _solve_lasso(gram: np.ndarray, cross_cov: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the lasso with the active-set method of Osborne et al. (2000).

    It terminates after a few exact solves, whereas coordinate descent converges slowly on highly
    correlated predictors such as the lags of one series.
    """
    n_features = len(cross_cov)
    gram = gram + _LASSO_JITTER * np.eye(n_features)
    betas = np.zeros(n_features)
    signs = np.zeros(n_features)
    for _ in range(100 * n_features):
        active = np.flatnonzero(signs)
        candidate = np.zeros(n_features)
        rhs = cross_cov - penalty * signs
        candidate[active] = np.linalg.solve(gram[np.ix_(active, active)], rhs[active])
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            # Step to the first zero crossing and remove that coefficient from the active set.
            step_sizes = betas[sign_flips] / (betas - candidate)[sign_flips]
            betas = betas + step_sizes.min() * (candidate - betas)
            betas[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        betas = candidate
        neg_gradient = np.where(signs == 0, cross_cov - gram @ betas, 0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= penalty + _LASSO_SLACK:
            return betas
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    raise ModelError(f"The lasso did not converge at penalty {penalty}")
