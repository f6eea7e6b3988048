"""Linear models that are fitted and evaluated from ``Moments`` and applied as column expressions.

MLlib's ``LinearRegression`` picks an arbitrary solution when predictors are collinear, which is
common for lags of the same series. These models use the minimum-norm solution.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, sqrt

from epipanel.errors import ModelError
from epipanel.functions.aggregates import ZERO_RMSE_TOLERANCE, population_std, r_squared
from epipanel.functions.columns import column, quoted
from epipanel.models.algebra import solve_least_squares, residual_sum_of_squares
from epipanel.models.moments import Moments
from epipanel.sources.tables import create_small_dataframe

INTERCEPT = "intercept"


@dataclass(frozen=True)
class FitMetrics:
    """Regression evaluation metrics. ``bias`` is the mean of prediction minus target."""

    n_rows: int
    bias: float
    rmse: float
    r2: float


@dataclass(frozen=True)
class LinearModel:
    target: str
    intercept: float
    coefficients: Mapping[str, float]

    @property
    def terms(self) -> dict[str, float]:
        return {INTERCEPT: self.intercept, **self.coefficients}

    def to_sql(self) -> str:
        slope_terms = [
            f"{beta}D * {quoted(name)}" for name, beta in self.coefficients.items()
        ]
        return " + ".join([f"{self.intercept}D", *slope_terms])

    def prediction(self) -> Column:
        """Return the prediction expression, which is null if any predictor is null."""
        return expr(self.to_sql())

    def evaluate(self, moments: Moments) -> FitMetrics:
        """Compute fit metrics from ``moments`` without another pass over the data."""
        selected = moments.select([*self.coefficients, self.target])
        betas = np.array(list(self.coefficients.values()))
        bias = float(self.intercept + selected.mean[:-1] @ betas - selected.mean[-1])
        residual_var = (
            residual_sum_of_squares(selected.root[:, :-1], selected.root[:, -1], betas)
            / selected.weight
        )
        rmse = (
            math.sqrt(residual_var + bias**2)
            if residual_var or abs(bias) >= ZERO_RMSE_TOLERANCE
            else 0.0
        )
        target_std = float(selected.std[-1])
        r2 = (
            1 - (rmse / target_std) ** 2
            if target_std
            else float(rmse < ZERO_RMSE_TOLERANCE)
        )
        return FitMetrics(selected.count, bias, rmse, r2)


def fit_linear(
    moments: Moments, predictors: Sequence[str], target: str, ridge: float = 0.0
) -> LinearModel:
    """Minimise the mean squared error plus ``ridge`` times the sum of squared coefficients.

    The intercept is not penalised. Constant predictors get a coefficient of 0.
    """
    if not moments.count:
        raise ModelError("There are no complete rows to fit a model on")
    selected = moments.select([*predictors, target])
    root = selected.root
    if ridge:
        penalty = math.sqrt(ridge * selected.weight) * np.eye(
            len(predictors), len(predictors) + 1
        )
        root = np.vstack([root, penalty])
    betas, _ = solve_least_squares(root[:, :-1], root[:, -1])
    return build_model_from_slopes(selected, betas)


def build_model_from_slopes(moments: Moments, betas: np.ndarray) -> LinearModel:
    """Build a model with slopes ``betas`` and zero mean residual. The last column is the target."""
    *predictors, target = moments.columns
    intercept = float(moments.mean[-1] - moments.mean[:-1] @ betas)
    return LinearModel(target, intercept, dict(zip(predictors, (betas + 0.0).tolist())))


def error_metrics(prediction_col: str, target_col: str) -> list[Column]:
    """Return aggregate expressions for regression metrics. Both columns must be non-null."""
    error = column(prediction_col) - column(target_col)
    rmse = sqrt(avg(error * error))
    return [
        count("*").alias("n_rows"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        rmse.alias("rmse"),
        r_squared(rmse, population_std(target_col)).alias("r2"),
    ]


def build_null_terms(predictors: Sequence[str]) -> dict[str, None]:
    """Return a null intercept and null coefficients for a model with no training rows."""
    return dict.fromkeys([INTERCEPT, *predictors])


def build_coefficient_table(
    spark: SparkSession, terms: Mapping[str, float | None], **metrics: float | None
) -> DataFrame:
    """Build a table with one row per term and its coefficient, repeating ``metrics`` on each."""
    metric_fields = [
        f"{name} {'long' if isinstance(v, int) else 'double'}"
        for name, v in metrics.items()
    ]
    rows = [
        (term, coefficient, *metrics.values()) for term, coefficient in terms.items()
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(["term string, coefficient double", *metric_fields])
    )
