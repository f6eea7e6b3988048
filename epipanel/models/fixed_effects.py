"""Two-way fixed effects regression, with an intercept for each entity and each period.

By the Frisch-Waugh-Lovell theorem, both sets of effects can be projected out. The many entity
effects are removed by demeaning, and the few period effects by solving a small linear system.
This is exact for an unbalanced panel and takes one pass, whereas alternating demeaning would need
a shuffle per iteration. If the residual variation is close to rounding error, it is recomputed
directly from the rows.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bit_or,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
)

from epipanel.models.algebra import (
    retains_precision,
    solve_least_squares,
    residual_sum_of_squares,
    factorize_scatter,
    truncate_rounding_noise,
)
from epipanel.models.design import collect_period_aggregates, model_columns
from epipanel.models.linear import build_coefficient_table
from epipanel.models.moments import compute_moments, product_sums, to_symmetric_matrix
from epipanel.spec import DIABETES_OBESITY, PanelSpec

_WORD_BITS = 64


def fit_two_way_effects(
    rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Fit coefficients with entity and period fixed effects, using minimum norm if not unique."""
    first, last = spec.period_range
    periods = list(range(first, last + 1))
    period_sums = _collect_period_sums(rows, periods, spec)
    observed_periods = [row[spec.period] for row in period_sums]
    if not set(observed_periods) <= set(periods):
        # A second pass is needed only if the panel has periods outside the study range.
        periods, period_sums = observed_periods, _collect_period_sums(
            rows, observed_periods, spec
        )
    if not period_sums:
        null_terms = dict.fromkeys(spec.predictors)
        return build_coefficient_table(
            rows.sparkSession, null_terms, n_rows=0, n_countries=0, rmse=None
        )

    def stack_field(field: str) -> np.ndarray:
        return np.array([row[field] for row in period_sums])

    period_indices = np.searchsorted(periods, observed_periods)
    period_effects = _solve_period_effects(
        stack_field("overlap")[:, period_indices], stack_field("sums")
    )
    scatter = (
        to_symmetric_matrix(stack_field("products").sum(axis=0))
        - stack_field("sums").T @ period_effects
    )
    norms = np.sqrt(stack_field("squares").sum(axis=0))
    if retains_precision(scatter, norms):
        root = factorize_scatter(scatter, norms)
    else:
        residualized_df = _remove_fixed_effects(
            rows, observed_periods, period_effects, spec
        )
        root = compute_moments(residualized_df, model_columns(spec)).root

    design = truncate_rounding_noise(root[:, :-1], norms[:-1])
    target = root[:, -1]
    betas, _ = solve_least_squares(design, target)
    n_rows = int(stack_field("n_rows").sum())
    return build_coefficient_table(
        rows.sparkSession,
        dict(zip(spec.predictors, betas.tolist())),
        n_rows=n_rows,
        n_countries=int(stack_field("n_entering").sum()),
        rmse=math.sqrt(residual_sum_of_squares(design, target, betas) / n_rows),
    )


def _collect_period_sums(
    rows: DataFrame, periods: Sequence[int], spec: PanelSpec
) -> list[Row]:
    """Collect per-period sums and cross-products of the entity-demeaned columns, plus ``overlap``.

    A period's overlap with each of ``periods`` is the sum of 1 / (entity row count) over entities
    observed in both. Each row stores its entity's periods in a bitmask, which avoids the need for
    a self-join.
    """
    columns = model_columns(spec)
    period = col(spec.period)
    entity_window = Window.partitionBy(spec.entity)

    period_index = array_position(lit(list(periods)), period).cast("int") - 1
    bitmasks = {
        f"_word_{word}": bit_or(
            expr(f"if(_place div {_WORD_BITS} = {word}, shiftleft(1L, _place), 0)")
        ).over(entity_window)
        for word in range(math.ceil(len(periods) / _WORD_BITS))
    }
    deviations = {
        f"_{name}": col(name) - avg(name).over(entity_window) for name in columns
    }
    demeaned_df = rows.withColumn("_place", period_index).withColumns(
        {
            **bitmasks,
            **deviations,
            "_share": 1 / count("*").over(entity_window),
            "_enters": period == F.min(period).over(entity_window),
        }
    )
    bit_positions = (divmod(index, _WORD_BITS) for index in range(len(periods)))
    overlap_sql = ", ".join(
        f"sum(_share * getbit(_word_{word}, {bit}))" for word, bit in bit_positions
    )
    return collect_period_aggregates(
        demeaned_df,
        spec,
        count("*").alias("n_rows"),
        count_if("_enters").alias("n_entering"),
        expr(f"array({overlap_sql})").alias("overlap"),
        array(*map(F.sum, deviations)).alias("sums"),
        product_sums(list(deviations)).alias("products"),
        array(*[F.sum(col(name) * col(name)) for name in columns]).alias("squares"),
    )


def _remove_fixed_effects(
    rows: DataFrame, periods: Sequence[int], period_effects: np.ndarray, spec: PanelSpec
) -> DataFrame:
    """Subtract the period effects from the model columns, then demean within each entity."""
    columns = model_columns(spec)
    entity_window = Window.partitionBy(spec.entity)
    period_index = array_position(lit(list(periods)), col(spec.period)).cast("int") - 1
    effects = (
        get(lit(column_effects), period_index)
        for column_effects in period_effects.T.tolist()
    )
    adjusted_df = rows.withColumns(
        {name: col(name) - effect for name, effect in zip(columns, effects)}
    )
    return adjusted_df.withColumns(
        {name: col(name) - avg(name).over(entity_window) for name in columns}
    )


def _solve_period_effects(overlap: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Regress the demeaned columns on the demeaned period dummies.

    The dummies' Gram matrix is the Laplacian of a graph of periods connected by shared entities.
    """
    adjacency = overlap - np.diag(np.diag(overlap))
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    return np.linalg.pinv(laplacian, rcond=1e-13, hermitian=True) @ sums
