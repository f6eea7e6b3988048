"""Queries that apply and audit the clean panel's update log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from epipanel.operators import revisions
from epipanel.plans import maintenance
from epipanel.sources.dataset import load, table_path
from epipanel.sources.scratch import new_scratch_path


def upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates into the stored panel and return each row with its merge action."""
    merged_df = maintenance.upsert(
        spark, *_inputs(data_dir), new_scratch_path(spark, "panel")
    )
    return merged_df.drop("published_at")


def refresh_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag feature rows added or changed by the updates."""
    return maintenance.refresh_lags(
        spark, *_inputs(data_dir), new_scratch_path(spark, "lags")
    )


def panel_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each panel row with its validity interval (SCD Type 2)."""
    output_path = new_scratch_path(spark, "history")
    return maintenance.write_history(spark, *_inputs(data_dir), output_path).frame


def rejected_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid updates excluded from the merge, with their rejection reasons."""
    return revisions.invalid_updates(load(spark, data_dir, "panel_updates"))


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and magnitude of revisions per year and measure."""
    panel = load(spark, data_dir, "clean_panel")
    updates = load(spark, data_dir, "panel_updates")
    return revisions.summarise_revisions(panel, updates)


def panel_at_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the panel as of the latest model's registration time."""
    versions = load(spark, data_dir, "model_versions")
    registered_at = versions.agg(
        max_by("registered_at", "model_version").cast("string")
    ).first()[0]
    panel = load(spark, data_dir, "clean_panel")
    updates = load(spark, data_dir, "panel_updates")
    return revisions.panel_as_of(
        panel, updates, lit(registered_at).cast("timestamp_ntz")
    )


def _inputs(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "clean_panel"), table_path(data_dir, "panel_updates")
