"""Streaming aggregations with Spark-managed state. Each micro-batch upserts only changed groups."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from epipanel.functions.aggregates import mean, population_std
from epipanel.functions.numeric import count_true
from epipanel.operators.ingest import filter_population
from epipanel.operators.quality import range_violation_conditions
from epipanel.operators.selection import replace_nan_with_null
from epipanel.sources.filesystem import join_path
from epipanel.sources.keyed_table import KeyedTable
from epipanel.spec import DIABETES_OBESITY, PanelSpec
from epipanel.streaming.runtime import (
    StreamJob,
    deduplicate_stream,
    start_foreach_batch,
)

LATE_AFTER = timedelta(hours=24)


def count_update_faults(
    updates: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Count the distinct updates that are incomplete, out of range or late, by publication date.

    Updates without a publication timestamp are counted on the date they were received.
    """
    violations = range_violation_conditions(spec)
    flags = {
        "n_missing": count_true(col(name).isNull() for name in spec.core) > 0,
        "n_bad_percent": violations["target_range"] | violations["feature_range"],
        "n_bad_year": violations["year_range"],
        "n_late": col("received_at") - col("published_at") > lit(LATE_AFTER),
    }
    flagged_df = replace_nan_with_null(updates).select(
        "update_id",
        coalesce("published_at", "received_at").cast("date").alias("day"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    counts_df = (
        deduplicate_stream(flagged_df, "update_id")
        .groupBy("day")
        .agg(
            count("*").alias("n_updates"),
            *[count_if(name).alias(name) for name in flags],
        )
    )
    return _start_aggregate_upsert(counts_df, ["day"], folder, interval)


def watch_duplicate_keys(
    observations: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Report each (indicator, entity, period) key that occurs more than once.

    ``only_repeats`` distinguishes redeliveries of one record from distinct records sharing a key.
    """
    key_renames = {
        "IndicatorCode": "indicator_code",
        "SpatialDim": spec.entity,
        "TimeDim": spec.period,
    }
    duplicates_df = (
        filter_population(observations, spec)
        .withColumnsRenamed(key_renames)
        .groupBy(*key_renames.values())
        .agg(
            count("*").alias("n_rows"),
            F.min("Id").alias("min_id"),
            F.max("Id").alias("max_id"),
        )
        .filter(col("n_rows") > 1)
        .withColumn("only_repeats", col("min_id") == col("max_id"))
    )
    return _start_aggregate_upsert(
        duplicates_df, list(key_renames.values()), folder, interval
    )


def track_period_statistics(
    observations: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Track the count, mean and population stddev of distinct records per indicator and period."""
    keys = ["indicator_code", spec.period]
    values_df = (
        filter_population(observations, spec)
        .select("Id", "IndicatorCode", "TimeDim", "NumericValue")
        .toDF("Id", *keys, "value")
        .dropna()
    )
    stats_df = (
        deduplicate_stream(values_df, "Id")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            mean("value").alias("mean"),
            population_std("value").alias("std"),
        )
    )
    return _start_aggregate_upsert(stats_df, keys, folder, interval)


def _start_aggregate_upsert(
    agg_df: DataFrame, keys: Sequence[str], folder: str, interval: str | None
) -> StreamJob:
    table = KeyedTable(
        agg_df.sparkSession, join_path(folder, "current"), keys, agg_df.schema
    )
    query = start_foreach_batch(
        agg_df, folder, lambda batch_df, _: table.upsert(batch_df), interval, "update"
    )
    return StreamJob(query, table.read)
