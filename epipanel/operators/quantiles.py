"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module first uses a
quantile sketch to find lower and upper bounds for each requested rank. Values outside the bounds
are only counted, so the final step sorts a limited number of candidates. Each pass reduces the
candidates by over 100x: one pass handles 70 million values per group, and three handle a trillion.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, split

from epipanel.operators.joins import LookupTable

MAX_CANDIDATES = 500_000
MAX_SKETCHES = 10_000

_TASKS_PER_CORE = 8
_STEPS = 1_000
# The sketch error is at most half a step, and the bounds extend two steps beyond the target rank.
_SKETCH_ACCURACY = 2 * _STEPS
_MARGIN = 2
_NARROWING = (2 * _MARGIN + 3) / _STEPS


def group_for_sketches(
    df: DataFrame, group_cols: Sequence[Column | str]
) -> GroupedData:
    """Coalesce ``df`` to limit the number of partial sketches, then group it.

    A single task merges all sketches of a group, so one sketch per input split of a very large
    table would overload it. The partition limit is ``MAX_SKETCHES`` or a few per core, whichever
    is larger, so the scan still uses every core on a large cluster.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(MAX_SKETCHES, _TASKS_PER_CORE * n_cores)).groupBy(
        *group_cols
    )


def continuous_quantile_position(quantile: float) -> str:
    """Return SQL for the position of a continuous quantile, which may fall between two values."""
    return f"{quantile}D * (n_values - 1)"


def discrete_quantile_position(numerator: int, denominator: int) -> str:
    """Return SQL for the position of a discrete quantile.

    This is the smallest value with at least the given fraction of values at or below it.
    """
    return f"(n_values * {numerator} - 1) div {denominator}"


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    positions: Mapping[str, str],
    extra_aggs: Sequence[Column] = (),
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return one row per group with ``n_values``, ``extra_aggs`` and the value at each position.

    ``value`` names a double column; nulls are ignored. Each of ``positions`` is a SQL expression
    over ``n_values`` giving a zero-based index into the sorted values. ``extra_aggs`` are aliased
    aggregates computed during the first pass.
    """
    sketches_df = group_for_sketches(df, group_cols).agg(
        count(value).alias("n_values"),
        *extra_aggs,
        _approximate_cut_points(col(value)).alias("_cuts"),
    )
    bound_cols = {}
    for name, position in positions.items():
        bound_cols |= _compute_bounds(
            name, position, "n_values", "_cuts", "double('-inf')", "double('inf')"
        )
    bounds_df = sketches_df.withColumns(bound_cols).drop("_cuts")
    bounds = LookupTable(bounds_df, group_cols, largest=F.max("n_values"))

    values = df.select(*group_cols, col(value).alias("_value"))
    n_candidates = (bounds.observed["largest"] or 0) * _NARROWING
    while n_candidates > max_candidates:
        bounds = _narrow_bounds(values, bounds, positions)
        n_candidates *= _NARROWING

    result_df = bounds.attach_to(_select_quantiles(values, bounds, positions))
    return result_df.select(
        *[name for name in bounds_df.columns if name not in bound_cols], *positions
    )


def _approximate_cut_points(value: Column) -> Column:
    fractions = lit(",".join(str(step / _STEPS) for step in range(_STEPS + 1)))
    return percentile_approx(
        value, split(fractions, ",").cast("array<double>"), _SKETCH_ACCURACY
    )


def _bound_column_names(name: str) -> tuple[str, str]:
    return f"_{name}_low", f"_{name}_high"


def _compute_bounds(
    name: str, position: str, size: str, cut_points: str, low: str, high: str
) -> dict[str, Column]:
    """Compute new bounds for ``position`` among the ``size`` values within the current bounds."""
    low_index = f"floor(try_divide(floor({position}), {size}) * {_STEPS}) - {_MARGIN}"
    high_index = (
        f"ceil(try_divide(ceil({position}) + 1, {size}) * {_STEPS}) + {_MARGIN}"
    )
    new_low = f"if({low_index} >= 0, get({cut_points}, int(least({low_index}, {_STEPS}))), {low})"
    new_high = f"if({high_index} <= {_STEPS}, get({cut_points}, int(greatest({high_index}, 0))), {high})"
    return dict(zip(_bound_column_names(name), [expr(new_low), expr(new_high)]))


def _narrow_bounds(
    values: DataFrame, bounds: LookupTable, positions: Mapping[str, str]
) -> LookupTable:
    """Tighten each pair of bounds using a sketch of the values strictly between them."""
    sketch_aggs, bound_cols = [], {}
    for name, position in positions.items():
        low, high = _bound_column_names(name)
        n_below = f"_{name}_below"
        size = f"_{name}_size"
        cut_points = f"_{name}_cuts"
        value_in_bounds = expr(f"if({low} < _value AND _value < {high}, _value, NULL)")
        sketch_aggs += [
            expr(f"count_if(_value <= {low})").alias(n_below),
            count(value_in_bounds).alias(size),
            _approximate_cut_points(value_in_bounds).alias(cut_points),
        ]
        bound_cols |= _compute_bounds(
            name, f"{position} - {n_below}", size, cut_points, low, high
        )
    sketches_df = group_for_sketches(bounds.attach_to(values), bounds.keys).agg(
        *sketch_aggs
    )
    narrowed_df = bounds.attach_to(sketches_df).withColumns(bound_cols)
    return LookupTable(narrowed_df.select(*bounds.table.columns), bounds.keys)


def _select_quantiles(
    values: DataFrame, bounds: LookupTable, positions: Mapping[str, str]
) -> DataFrame:
    """Select the values at ``positions`` using cumulative counts of the candidates."""
    # Clamp out-of-bounds values up to the next lower bound. This preserves the sort order, and
    # therefore the rank of every value within bounds.
    clamp_exprs = [
        f"if(_value <= {hi}, greatest(_value, {lo}), NULL)"
        for lo, hi in map(_bound_column_names, positions)
    ]
    candidate = expr(f"least({', '.join(clamp_exprs)}, double('inf'))")
    is_unclamped = (candidate == col("_value")).eqNullSafe(True)
    counts_df = (
        bounds.attach_to(values)
        .groupBy(
            *bounds.keys,
            "n_values",
            candidate.alias("_value"),
            is_unclamped.alias("_genuine"),
        )
        .count()
    )
    window = Window.partitionBy(*bounds.keys).orderBy("_value", "_genuine")
    grouped = counts_df.withColumn("_reach", F.sum("count").over(window)).groupBy(
        *bounds.keys
    )
    return grouped.agg(
        *[_value_at_position(pos).alias(name) for name, pos in positions.items()]
    )


def _value_at_position(position: str) -> Column:
    """Return the interpolated value at ``position``.

    If the position is outside the bounds, the query fails rather than returning an approximation.
    """

    def value_at_rank(rank: str) -> str:
        contains_rank = f"_genuine AND _reach - count <= {rank} AND {rank} < _reach"
        error_expr = "raise_error('A quantile lies outside its bracket')"
        return f"coalesce(min(if({contains_rank}, _value, NULL)), {error_expr})"

    lower = value_at_rank(f"floor({position})")
    upper = value_at_rank(f"ceil({position})")
    interpolated = (
        f"{lower} + ({upper} - {lower}) * first({position} - floor({position}))"
    )
    return expr(f"if(first(n_values) > 0, {interpolated}, NULL)")
