"""Queries that run each streaming job until it has processed its entire input table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.dataset import load, stream_schemas, table_path
from epipanel.sources.scratch import new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY
from epipanel.streaming import feeds, monitors, revisions, scoring
from epipanel.streaming.runtime import StreamJob, read_stream


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows of every complete fetch that passed validation."""
    return _run_stream(spark, data_dir, feeds.ingest_stream, "feed_documents")


def stream_join_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deduplicated diabetes and obesity records."""
    return _run_stream(spark, data_dir, feeds.join_stream, "observations")


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of incomplete, out-of-range and late updates."""
    return _run_stream(spark, data_dir, monitors.count_update_faults, "panel_updates")


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (country, year) keys for each indicator."""
    return _run_stream(spark, data_dir, monitors.watch_duplicate_keys, "observations")


def stream_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's yearly mean and standard deviation."""
    return _run_stream(
        spark, data_dir, monitors.track_period_statistics, "observations"
    )


def stream_upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored panel after upserting all updates."""
    panel = _run_stream(
        spark, data_dir, revisions.upsert_stream, "panel_updates", "clean_panel"
    )
    return panel.select(*STUDY.core, "update_id")


def stream_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current diabetes mean and slope for each updated country."""
    return _run_stream(
        spark, data_dir, revisions.trend_stream, "panel_updates", "clean_panel"
    )


def stream_refit_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model refitted on the panel after all updates."""
    model = _run_stream(
        spark, data_dir, revisions.refit_stream, "panel_updates", "clean_panel"
    )
    return model.drop("mean", "std")


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each country and year submitted for scoring."""
    predictions = _run_stream(
        spark, data_dir, scoring.score_stream, "scoring_rows", "model_versions"
    )
    return predictions.drop(STUDY.feature)


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamJob],
    streamed: str,
    *static: str
) -> DataFrame:
    stream_df = read_stream(
        spark, table_path(data_dir, streamed), stream_schemas(STUDY)[streamed]
    )
    static_dfs = [load(spark, data_dir, name) for name in static]
    return start(stream_df, *static_dfs, new_scratch_path(spark, "stream")).finish()
