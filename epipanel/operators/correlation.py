"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    rint,
    struct,
    when,
    xxhash64,
)

from epipanel.functions.aggregates import (
    correlation_from_comoments,
    pearson,
    weighted_comoment,
)
from epipanel.functions.numeric import round_half_even
from epipanel.operators.selection import (
    cast_to_double,
    columns_with_prefix,
    numeric_columns,
)
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# Partial aggregates over a subset of (x, y) pairs, which merge into the overall correlation.
_PARTIAL_AGGREGATES = {
    "mean_x": "avg(x)",
    "mean_y": "avg(y)",
    "xx": "if(min(x) < max(x), var_pop(x) * count(*), 0)",
    "xy": "if(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y) * count(*), 0)",
    "yy": "if(min(y) < max(y), var_pop(y) * count(*), 0)",
    "min_x": "min(x)",
    "max_x": "max(x)",
    "min_y": "min(y)",
    "max_y": "max(y)",
}


def correlate_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n`` and ``r`` for each of ``pairs``, in one scan.

    Each pair is a group in one long-format aggregation, partially aggregated before the shuffle.
    A wide aggregation would have too many expressions for Spark's code generation.
    """
    spark = df.sparkSession
    if not pairs:
        return create_small_dataframe(
            spark, [], "column_a string, column_b string, n long, r double"
        )
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_ids = [names.index(a) * len(names) + names.index(b) for a, b in pairs]
    index_a = expr(f"int(pair div {len(names)})")
    index_b = col("pair") % len(names)
    long_df = (
        df.select(array(*[cast_to_double(df, name) for name in names]).alias("numbers"))
        .withColumn("pair", explode(lit(pair_ids)))
        .select(
            "pair",
            get("numbers", index_a).alias("x"),
            get("numbers", index_b).alias("y"),
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    # Add a null placeholder row per pair so pairs with no complete rows appear in the result.
    nulls_df = create_small_dataframe(
        spark, [(i, None, None) for i in pair_ids], long_df.schema
    )
    return (
        long_df.union(nulls_df)
        .groupBy("pair")
        .agg(count("x").alias("n"), pearson("x", "y").alias("r"))
        .select(get(lit(names), index_a), get(lit(names), index_b), "n", "r")
        .toDF("column_a", "column_b", "n", "r")
    )


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Correlate every ordered pair of numeric columns. Each pair is computed once and mirrored."""
    pairs = list(combinations_with_replacement(numeric_columns(df), 2))
    a, b = col("column_a"), col("column_b")
    ordered_pairs = array(
        struct(a, b), struct(b.alias("column_a"), a.alias("column_b"))
    )
    r = when(a == b, rint("r")).otherwise(col("r")).alias("r")
    return correlate_pairs(df, pairs).select(
        inline(array_distinct(ordered_pairs)), "n", r
    )


def lag_correlations(
    features: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Correlate the target with every column that has the lag prefix, rounding to 4 decimals."""
    pairs = [
        (name, spec.target) for name in columns_with_prefix(features, spec.lag_prefix)
    ]
    return correlate_pairs(features, pairs).select(
        col("column_a").alias("column_name"), round_half_even(col("r"), 4).alias("r")
    )


def indicator_correlations(
    observations: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Correlate every pair of indicators that share an entity and period.

    To avoid a quadratic self-join, each task pivots a batch of entity-periods into a matrix and
    emits one row of partial aggregates per pair of indicators.
    """
    fields = ", ".join(f"{name} double" for name in _PARTIAL_AGGREGATES)
    return (
        observations.select(*spec.keys, "indicator_code", "value")
        .toDF("entity", "period", "code", "value")
        .repartition("entity", "period")
        .sortWithinPartitions(xxhash64("entity", "period"), "entity", "period")
        .mapInArrow(
            _compute_pair_partials,
            f"indicator_a string, indicator_b string, n long, {fields}",
        )
        .groupBy("indicator_a", "indicator_b")
        .agg(F.sum("n").alias("n"), _pooled_correlation().alias("r"))
    )


def screen_lagged_predictors(
    observations: DataFrame, spec: PanelSpec = DIABETES_OBESITY, max_lag: int = 5
) -> DataFrame:
    """Correlate the target with every other indicator, lagged by 0 to ``max_lag`` periods.

    ``r_within`` excludes between-entity variation. Each observation is paired with its targets
    through a window partitioned by entity and aggregated in the same task, so the pairs are never
    shuffled.
    """
    is_target = col("indicator_code") == spec.target_feed.code
    window = Window.partitionBy(spec.entity).orderBy(spec.period)
    leads = [
        F.max("target").over(window.rangeBetween(lag, lag))
        for lag in range(max_lag + 1)
    ]
    pairs_df = (
        observations.withColumn("target", when(is_target, col("value")))
        .withColumns({"x": col("value"), "later": array(*leads)})
        .filter(~is_target)
        .select(
            spec.entity,
            "indicator_code",
            "x",
            posexplode("later").alias("lag_years", "y"),
        )
        .filter(col("y").isNotNull())
    )
    partials = [
        expr(aggregate).alias(name) for name, aggregate in _PARTIAL_AGGREGATES.items()
    ]
    r_within = correlation_from_comoments(F.sum("xy"), F.sum("xx"), F.sum("yy"))
    return (
        pairs_df.groupBy(spec.entity, "indicator_code", "lag_years")
        .agg(count("*").alias("n"), *partials)
        .groupBy("indicator_code", "lag_years")
        .agg(
            F.sum("n").alias("n"),
            _pooled_correlation().alias("r"),
            r_within.alias("r_within"),
        )
    )


def _pooled_correlation() -> Column:
    """Merge rows of ``_PARTIAL_AGGREGATES`` into the correlation of all underlying pairs."""
    xy, xx, yy = (
        F.sum(a + b) + weighted_comoment(f"mean_{a}", f"mean_{b}", "n")
        for a, b in ("xy", "xx", "yy")
    )
    both_vary = expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y)")
    return when(both_vary, correlation_from_comoments(xy, xx, yy))


def _compute_pair_partials(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, group_ids in _rebatch_by_entity_period(batches):
        codes = sorted(batch["code"].unique().to_pylist())
        matrix = np.full((len(codes), group_ids[-1] + 1), np.nan)
        matrix[pc.index_in(batch["code"], pa.array(codes)), group_ids] = batch["value"]
        for i, code in enumerate(codes):
            # Restrict to entity-periods that have this indicator to reduce work on sparse data.
            submatrix = matrix[i:, ~np.isnan(matrix[i])]
            offsets = 1 + np.flatnonzero(~np.isnan(submatrix[1:]).all(axis=1))
            if len(offsets):
                keys = {
                    "indicator_a": [code] * len(offsets),
                    "indicator_b": [codes[i + offset] for offset in offsets],
                }
                yield pa.record_batch(
                    keys | _compute_row_partials(submatrix[0], submatrix[offsets])
                )


def _rebatch_by_entity_period(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to entity-period boundaries and yield each with its rows' group IDs."""
    remainder = None
    for batch in batches:
        buffer = batch if remainder is None else pa.concat_batches([remainder, batch])
        changed = [
            pc.not_equal(buffer[key][1:], buffer[key][:-1])
            for key in ("entity", "period")
        ]
        group_ids = np.append(
            0, np.cumsum(pc.or_(*changed).to_numpy(zero_copy_only=False))
        )
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        remainder = buffer[last_group_start:]
        if last_group_start:
            yield buffer[:last_group_start], group_ids[:last_group_start]
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), dtype=int)


def _compute_row_partials(x: np.ndarray, ys: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``n`` and ``_PARTIAL_AGGREGATES`` for NaN-free ``x`` against each row of ``ys``."""
    is_valid = ~np.isnan(ys)
    xs = np.where(is_valid, x, np.nan)
    mean_x = np.nanmean(xs, axis=1)
    mean_y = np.nanmean(ys, axis=1)
    dx = np.where(is_valid, xs - mean_x[:, None], 0)
    dy = np.where(is_valid, ys - mean_y[:, None], 0)
    return {
        "n": is_valid.sum(axis=1),
        "mean_x": mean_x,
        "mean_y": mean_y,
        "xx": np.vecdot(dx, dx),
        "xy": np.vecdot(dx, dy),
        "yy": np.vecdot(dy, dy),
        "min_x": np.nanmin(xs, axis=1),
        "max_x": np.nanmax(xs, axis=1),
        "min_y": np.nanmin(ys, axis=1),
        "max_y": np.nanmax(ys, axis=1),
    }
