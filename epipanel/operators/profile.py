"""What a table looks like: its size, first rows, missing values and distributions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    stddev_samp,
)

from epipanel.functions.columns import column, quoted
from epipanel.functions.numeric import round_half_even
from epipanel.operators.ordering import nulls_last, top
from epipanel.operators.quantiles import (
    exact_quantiles,
    group_for_sketches,
    continuous_quantile_position,
)
from epipanel.operators.selection import cast_to_double, replace_nan_with_null
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def table_shape(frame: DataFrame) -> DataFrame:
    """Return the row and column counts. For Parquet, these come from footer metadata."""
    return frame.agg(
        count("*").alias("n_rows"), lit(len(frame.columns)).alias("n_columns")
    )


def preview(frame: DataFrame, order_by: Sequence[str], n_rows: int = 10) -> DataFrame:
    """Return the first rows by ``order_by``, nulls last, each with the full table's shape.

    The leading sort column alone gives an upper bound for those rows. Filtering on it lets
    predicate pushdown use Parquet statistics to skip nearly all of a wide table.
    """
    leading_col = column(order_by[0])
    first_values = (
        frame.select(leading_col).orderBy(leading_col.asc_nulls_last()).take(n_rows)
    )
    upper_bound = first_values[-1][0] if first_values else None
    candidates = (
        frame if upper_bound is None else frame.filter(leading_col <= upper_bound)
    )
    return top(candidates, nulls_last(*map(column, order_by)), n_rows, "row_no").select(
        "row_no",
        lit(frame.count()).cast("long").alias("n_rows"),
        lit(len(frame.columns)).alias("n_columns"),
        *map(quoted, frame.columns),
    )


def count_non_missing(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values that are neither null nor NaN in each of ``columns``, in one scan."""
    names = [quoted(name) for name in columns]
    count_exprs = [f"count({name}) AS {name}" for name in names]
    wide = replace_nan_with_null(frame).selectExpr(*count_exprs, "count(*) AS _rows")
    long = wide.unpivot("_rows", names, "column_name", "n_values")
    return long.select("column_name", "n_values", col("_rows").alias("n_rows"))


def missing_profile(frame: DataFrame) -> DataFrame:
    """The count and percentage of missing values in each column that has any."""
    return missing_profile_from_counts(count_non_missing(frame, frame.columns))


def missing_profile_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``missing_profile`` from the output of ``count_non_missing``."""
    n_missing = col("n_rows") - col("n_values")
    percent = round_half_even(100 * n_missing / col("n_rows"), 1)
    return counts.filter(n_missing > 0).select(
        "column_name", n_missing.alias("n_missing"), "n_rows", percent.alias("percent")
    )


def panel_coverage(panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Return the exact number of distinct entities, and the first and last period."""
    return panel.agg(
        count_distinct(spec.entity).alias("countries"),
        F.min(spec.period).alias("first_year"),
        F.max(spec.period).alias("last_year"),
    )


def describe_groups(
    frame: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group, to 2 decimals."""
    values = frame.select(*group_cols, cast_to_double(frame, value_col).alias("value"))
    aggregates = [
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    positions = {
        name: continuous_quantile_position(quantile)
        for name, quantile in QUARTILES.items()
    }
    stat_cols = ["mean", "std", "min_value", *QUARTILES, "max_value"]
    return exact_quantiles(values, group_cols, "value", positions, aggregates).select(
        *group_cols,
        "n_values",
        *[round_half_even(col(name), 2).alias(name) for name in stat_cols],
    )


def unpivot_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``value``.

    Each column also gets one null value, so that it forms a group even in an empty table.
    """
    numeric_values = frame.select(
        *[cast_to_double(frame, name).alias(name) for name in columns]
    )
    unpivoted = numeric_values.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    null_rows = [(name, None) for name in columns]
    return unpivoted.union(
        create_small_dataframe(
            frame.sparkSession, null_rows, "column_name string, value double"
        )
    )


def describe_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``describe_groups`` statistics, with one row for each of ``columns``."""
    return describe_groups(unpivot_columns(frame, columns), ["column_name"], "value")


def approximate_quartiles(
    frame: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact count, min and max, and quartiles within ``rank_error``, in one pass."""
    values = frame.select(
        *group_cols, cast_to_double(frame, value_col).alias("value")
    ).dropna(subset="value")
    # Use twice the required accuracy to allow for error from merging many partial sketches.
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(2 / rank_error)
    )
    return group_for_sketches(values, group_cols).agg(
        count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("max_value"),
    )
