"""Statistical aggregates that are exact for constant input and null when undefined.

Merging partial means introduces floating-point error, so a constant column can have a nonzero
computed variance. Constant columns are therefore always detected by comparing min and max.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import coalesce, covar_pop, sqrt, try_divide, var_pop, when

from epipanel.functions.columns import format_sql_expr
from epipanel.functions.numeric import clip

# An RMSE below this is treated as floating-point error, so the predictions count as exact.
ZERO_RMSE_TOLERANCE = 1e-9


def mean(value_col: str, window: WindowSpec | None = None) -> Column:
    """Return the mean over the group or ``window``. The result is exact for constant input."""
    low, high, average = _build_aggregates(
        ["min({x})", "max({x})", "avg({x})"], window, x=value_col
    )
    return when(low < high, average).otherwise(low)


def population_std(value_col: str) -> Column:
    """Return the population standard deviation, which is exactly 0 for a constant group."""
    return format_sql_expr("if(min({x}) = max({x}), 0, stddev_pop({x}))", x=value_col)


def slope(
    value_col: str, period_col: str, min_points: int, window: WindowSpec | None = None
) -> Column:
    """Return the OLS slope of ``value_col`` on ``period_col``; null below ``min_points`` values."""
    templates = ["count({y})", "min({y})", "max({y})", "regr_slope({y}, {x})"]
    n, low, high, ols_slope = _build_aggregates(
        templates, window, y=value_col, x=period_col
    )
    return when(n >= min_points, when(low == high, 0).otherwise(ols_slope))


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    The two columns must be null in the same rows.
    """
    both_vary = format_sql_expr("min({x}) < max({x}) AND min({y}) < max({y})", x=x, y=y)
    return when(
        both_vary, correlation_from_comoments(covar_pop(x, y), var_pop(x), var_pop(y))
    )


def correlation_from_comoments(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute the correlation from three co-moments (centred sums of products)."""
    return clip(try_divide(xy, sqrt(xx) * sqrt(yy)), (-1.0, 1.0))


def weighted_comoment(x: str, y: str, weight_col: str) -> Column:
    """Return the weighted sum of products of ``x`` and ``y`` about their weighted means.

    Uses running covariances because raw sums of products suffer from catastrophic cancellation
    when the means are large.
    """
    centred_sql = (
        "covar_pop({w} * {x}, {y}) - sum({w} * {x}) / sum({w}) * covar_pop({w}, {y})"
    )
    return format_sql_expr(f"count(*) * ({centred_sql})", x=x, y=y, w=weight_col)


def r_squared(rmse: Column, target_std: Column) -> Column:
    """``1 - SSE / SST``. For a constant target it is 1 if the predictions are exact, else 0."""
    constant_target_score = (rmse < ZERO_RMSE_TOLERANCE).cast("double")
    return coalesce(1 - try_divide(rmse, target_std) ** 2, constant_target_score)


def _build_aggregates(
    templates: list[str], window: WindowSpec | None, **columns: str
) -> list[Column]:
    """Build an aggregate from each SQL template, applied over ``window`` if one is given."""
    aggregates = [format_sql_expr(template, **columns) for template in templates]
    return (
        [aggregate.over(window) for aggregate in aggregates] if window else aggregates
    )
