"""The exploration report: seven summaries of a feature table in one long-format table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from epipanel.functions.columns import column
from epipanel.operators.correlation import lag_correlations
from epipanel.operators.profile import describe_columns, missing_profile_from_counts
from epipanel.operators.selection import replace_nan_with_null
from epipanel.operators.trends import (
    period_means,
    rank_means,
    rank_slopes,
    trend_aggregates,
)
from epipanel.sources.scratch import materialize
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec


def exploration_report(
    features: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Build the report with columns ``section``, ``item``, ``metric`` and ``value``.

    The sections are ``coverage``, ``missing``, ``describe``, ``correlation``, ``top_mean``,
    ``trend`` and ``rising``. Four of them share one aggregation by entity, the only shuffle that
    grows with the panel. The others each scan the columns they need, so pass a materialized table.
    """
    trends, coverage, counts = _summarise_entities(features, spec)
    describe_labels = {"n_values": "count", "min_value": "min", "max_value": "max"}
    sections = [
        _unpivot_summary("coverage", coverage),
        _unpivot_summary(
            "missing",
            missing_profile_from_counts(counts).drop("n_rows"),
            {"n_missing": "count"},
        ),
        _unpivot_summary(
            "describe", describe_columns(features, spec.measures), describe_labels
        ),
        _unpivot_summary("correlation", lag_correlations(features, spec)),
        _unpivot_summary(
            "top_mean",
            rank_means(trends, spec).select(spec.entity, "mean_rank", "mean_target"),
            {"mean_rank": "rank", "mean_target": "mean"},
        ),
        _unpivot_summary("trend", period_means(features, spec)),
        _unpivot_summary(
            "rising",
            rank_slopes(trends, spec).select(spec.entity, "slope_rank", "slope"),
            {"slope_rank": "rank"},
        ),
    ]
    return reduce(DataFrame.union, sections)


def _summarise_entities(
    features: DataFrame, spec: PanelSpec
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-entity trends, plus coverage and value counts observed during materialization."""
    aliases = {f"n_values_{i}": name for i, name in enumerate(features.columns)}
    n_values = [count(column(name)).alias(alias) for alias, name in aliases.items()]
    coverage_aggs = {
        "countries": count(spec.entity),
        "first_year": F.min("first_year"),
        "last_year": F.max("last_year"),
    }
    entity_df = (
        replace_nan_with_null(features)
        .groupBy(spec.entity)
        .agg(*trend_aggregates(spec), *n_values)
    )
    totals = {alias: F.sum(alias) for alias in aliases}
    materialized = materialize(
        entity_df, "entities", size=F.sum("n_rows"), **coverage_aggs, **totals
    )

    spark = features.sparkSession
    metrics = materialized.observed
    schema = ", ".join(["item string", *(f"{name} long" for name in coverage_aggs)])
    counts = [
        (name, metrics[alias], metrics["size"]) for alias, name in aliases.items()
    ]
    return (
        materialized.frame.dropna(subset=spec.entity),
        create_small_dataframe(
            spark, [("all", *(metrics[name] for name in coverage_aggs))], schema
        ),
        create_small_dataframe(
            spark, counts, "column_name string, n_values long, n_rows long"
        ),
    )


def _unpivot_summary(
    section: str, summary: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot a summary whose first column identifies the item and whose others are metrics."""
    metrics = [(labels or {}).get(metric, metric) for metric in summary.columns[1:]]
    metric_columns: list[Column] = [col(metric).cast("double") for metric in metrics]
    wide_df = summary.toDF("item", *metrics).select(
        lit(section).alias("section"), col("item").cast("string"), *metric_columns
    )
    return wide_df.unpivot(["section", "item"], metrics, "metric", "value")
