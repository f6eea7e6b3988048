"""Lag features, gap detection and interpolation for each entity's time series.

These operators expect one row per entity and period, which validation ensures. A window partition
therefore holds no more rows than there are periods, however large the panel is.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    last,
    lead,
    sequence,
    struct,
    when,
)

from epipanel.functions.columns import quoted
from epipanel.functions.numeric import count_true
from epipanel.operators.selection import series_rows
from epipanel.spec import DIABETES_OBESITY, PanelSpec


def add_row_lags(
    frame: DataFrame,
    series_keys: Sequence[str],
    period_col: str,
    value_col: str,
    lags: Mapping[str, int],
) -> DataFrame:
    """Add row-based lags of ``value_col`` within each series, using a single shuffle.

    Offsets count rows, not periods, so after a gap a lag reaches further back. A row with a null
    in ``series_keys`` belongs to no series and gets null lags.
    """
    window = Window.partitionBy(*series_keys).orderBy(period_col)
    in_series = count_true(col(name).isNull() for name in series_keys) == 0
    return frame.withColumns(
        {
            name: when(in_series, F.lag(value_col, lag).over(window))
            for name, lag in lags.items()
        }
    )


def add_feature_lags(panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Add the row-based feature lags configured in ``spec``."""
    return add_row_lags(
        panel, [spec.entity], spec.period, spec.feature, spec.lag_columns
    )


def calendar_lags(panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Add period-based feature lags. ``differs`` flags any mismatch with the row-based lags."""
    window = _entity_window(spec)
    period = col(spec.period)

    def lag_by_periods(n_periods: int) -> Column:
        # Periods are distinct integers, so the matching row is at most n_periods rows back.
        candidates = [
            when(
                F.lag(period, offset).over(window) == period - n_periods,
                F.lag(spec.feature, offset).over(window),
            )
            for offset in range(1, n_periods + 1)
        ]
        return coalesce(*candidates)

    lags = {
        name: lag_by_periods(n_periods) for name, n_periods in spec.lag_columns.items()
    }
    n_mismatches = count_true(
        ~lags[name].eqNullSafe(F.lag(spec.feature, offset).over(window))
        for name, offset in spec.lag_columns.items()
    )
    rows = series_rows(panel, spec).drop(spec.target)
    return rows.withColumns({**lags, "differs": n_mismatches > 0})


def find_gaps(panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Return each run of missing periods between consecutive rows of an entity."""
    period = col(spec.period)
    previous_period = F.lag(period).over(_entity_window(spec))
    gaps = series_rows(panel, spec).select(
        spec.entity,
        (previous_period + 1).alias("gap_start"),
        (period - 1).alias("gap_end"),
        (period - previous_period - 1).alias("n_years"),
    )
    return gaps.filter(col("n_years") > 0)


def fill_gaps(panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Return a row for every period in each entity's range, linearly interpolating missing values.

    Each row is annotated with the surrounding non-null points, then exploded over the missing
    periods up to the next row. Values before the first non-null point or after the last stay null.
    """
    window = _entity_window(spec)
    period = col(spec.period)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measures_by_role = {"target": spec.target, "feature": spec.feature}

    points, neighbours = {}, {}
    for role, measure in measures_by_role.items():
        point = struct(period.alias("period"), col(measure).alias("value"))
        points[f"_{role}"] = when(col(measure).isNotNull(), point)
        neighbours[f"_{role}_before"] = last(f"_{role}", ignorenulls=True).over(
            running_window
        )
        neighbours[f"_{role}_after"] = _next_non_null(f"_{role}", spec)
    fill_end_period = coalesce(lead(period).over(window) - 1, period)

    dense_panel = (
        series_rows(panel, spec)
        .withColumns(points)
        .withColumns({**neighbours, "_own": period, "_last": fill_end_period})
        .withColumn(spec.period, explode(sequence("_own", "_last")))
    )

    values, flags = [], []
    for role, measure in measures_by_role.items():
        before = col(f"_{role}_before")
        after = col(f"_{role}_after")
        is_observed = before["period"].eqNullSafe(period)
        weight = (period - before["period"]) / (after["period"] - before["period"])
        interpolated = before["value"] + (after["value"] - before["value"]) * weight
        values.append(
            when(is_observed, before["value"]).otherwise(interpolated).alias(measure)
        )
        flags.append((~is_observed & interpolated.isNotNull()).alias(f"{role}_filled"))
    row_added = (period != col("_own")).alias("row_added")
    return dense_panel.select(*spec.keys, *values, row_added, *flags)


def _entity_window(spec: PanelSpec) -> WindowSpec:
    return Window.partitionBy(spec.entity).orderBy(spec.period)


def _next_non_null(name: str, spec: PanelSpec) -> Column:
    # Only the SQL form of lead can skip nulls.
    window = f"PARTITION BY {quoted(spec.entity)} ORDER BY {quoted(spec.period)}"
    return expr(f"lead({name}) IGNORE NULLS OVER ({window})")
