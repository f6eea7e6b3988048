"""Means and linear trends by entity, period and region. All means are unweighted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    grouping,
    lit,
    sequence,
    try_divide,
    when,
)

from epipanel.functions.aggregates import mean, slope
from epipanel.functions.numeric import clip, round_half_even
from epipanel.operators.ordering import ranking_sort_keys, top
from epipanel.operators.selection import select_core, series_rows
from epipanel.spec import DIABETES_OBESITY, PanelSpec


def compute_entity_trends(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Compute each entity's period range, mean target and least-squares slope of target on period.

    The slope is null for entities with fewer than ``spec.min_trend_points`` target values.
    """
    return series_rows(panel, spec).groupBy(spec.entity).agg(*trend_aggregates(spec))


def trend_aggregates(spec: PanelSpec = DIABETES_OBESITY) -> list[Column]:
    """Return the ``compute_entity_trends`` aggregates for reuse in other per-entity groupings."""
    return [
        count("*").alias("n_rows"),
        F.min(spec.period).alias("first_year"),
        F.max(spec.period).alias("last_year"),
        count(spec.target).alias("n_targets"),
        mean(spec.target).alias("mean_target"),
        slope(spec.target, spec.period, spec.min_trend_points).alias("slope"),
    ]


def top_k_by_mean(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, k: int = 10
) -> DataFrame:
    """Return the ``k`` entities with the highest mean target, rounding after ranking."""
    return rank_means(compute_entity_trends(panel, spec), spec, k)


def top_k_by_slope(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, k: int = 10
) -> DataFrame:
    """Return the ``k`` entities with the highest slope, even if negative, rounded after ranking."""
    return rank_slopes(compute_entity_trends(panel, spec), spec, k)


def rank_means(
    trends: DataFrame, spec: PanelSpec = DIABETES_OBESITY, k: int = 10
) -> DataFrame:
    """Compute ``top_k_by_mean`` from the output of ``compute_entity_trends``."""
    ranked_df = top(
        trends, ranking_sort_keys("mean_target", spec.entity), k, "mean_rank"
    )
    rounded_mean = round_half_even(col("mean_target"), 2).alias("mean_target")
    return ranked_df.select("mean_rank", spec.entity, rounded_mean)


def rank_slopes(
    trends: DataFrame, spec: PanelSpec = DIABETES_OBESITY, k: int = 10
) -> DataFrame:
    """Compute ``top_k_by_slope`` from the output of ``compute_entity_trends``."""
    with_slope_df = trends.filter(col("slope").isNotNull())
    return top(
        with_slope_df, ranking_sort_keys("slope", spec.entity), k, "slope_rank"
    ).select(
        "slope_rank",
        spec.entity,
        col("n_targets").alias("n_years"),
        round_half_even(col("slope"), 4).alias("slope"),
    )


def period_means(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, step: int = 5
) -> DataFrame:
    """Average both measures for each period divisible by ``step``, rounded to 2 decimals."""
    return (
        select_core(panel, spec)
        .filter(col(spec.period) % step == 0)
        .groupBy(spec.period)
        .agg(*[round_half_even(avg(name), 2).alias(name) for name in spec.measures])
    )


def regional_means(panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Compute the regional and global means of both measures per period.

    Rows are aggregated once by region, and the global means are rolled up from those sums. Each
    entity has one row per period, so the row count equals the distinct entity count.
    """
    sums_df = (
        select_core(panel, spec, keep=[spec.region])
        .groupBy(spec.region, spec.period)
        .agg(
            count(spec.entity).alias("n_countries"),
            *[F.sum(name).alias(f"sum_{name}") for name in spec.measures],
            *[count(name).alias(f"n_{name}") for name in spec.measures],
        )
    )
    means = {
        f"mean{feed.suffix}": try_divide(
            F.sum(f"sum_{feed.measure}"), F.sum(f"n_{feed.measure}")
        )
        for feed in spec.feeds
    }
    region_keys = [spec.region, spec.period]
    grouped = sums_df.groupingSets([region_keys, [spec.period]], *region_keys)
    return grouped.agg(
        when(grouping(spec.region) == 1, "world").otherwise("region").alias("level"),
        F.sum("n_countries").alias("n_countries"),
        *[round_half_even(value, 2).alias(name) for name, value in means.items()],
    ).select("level", spec.region, spec.period, "n_countries", *means)


def forecast_trends(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, horizon: int = 5
) -> DataFrame:
    """Extrapolate each entity's linear trend ``horizon`` periods past its last non-null target."""
    trends = (
        series_rows(panel, spec)
        .dropna(subset=spec.target)
        .groupBy(spec.entity)
        .agg(
            F.max(spec.period).alias("last"),
            avg(spec.period).alias("centre"),
            mean(spec.target).alias("level"),
            slope(spec.target, spec.period, spec.min_trend_points).alias("slope"),
        )
        .filter(col("slope").isNotNull())
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
    )
    period = col("last") + col("horizon")
    prediction = col("level") + col("slope") * (period - col("centre"))
    forecast = clip(prediction, spec.percent_range).alias("forecast")
    return trends.select(spec.entity, period.alias(spec.period), "horizon", forecast)
