"""Incremental maintenance of stored tables, applying revisions without a full rebuild."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epipanel.operators.lags import add_feature_lags
from epipanel.operators.revisions import (
    PRECEDENCE,
    effective_updates,
    invalid_updates,
    compute_lag_changes,
    filter_by_entities,
    build_version_history,
    latest_valid_updates,
)
from epipanel.operators.selection import core_columns, series_rows
from epipanel.plans.job import writes_to
from epipanel.sources.filesystem import sibling_path
from epipanel.sources.keyed_table import KeyedTable
from epipanel.sources.tables import (
    WrittenTable,
    read_parquet,
    write_quarantine,
    write_table,
)
from epipanel.spec import DIABETES_OBESITY, PanelSpec


class StoredPanel:
    """A keyed table of the panel's core columns that tracks the last update applied to each row.

    Each row stores that update's precedence, so an older update never overwrites a newer one.
    Merges are therefore idempotent and order-independent.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: PanelSpec = DIABETES_OBESITY
    ):
        self.spec = spec
        self.table = KeyedTable(spark, path, spec.keys, bucket_by=spec.entity)

    def start_from(self, panel: DataFrame) -> "StoredPanel":
        """Initialize the table from ``panel`` if it does not already exist."""
        if not self.table.exists():
            self.table.replace(_with_lowest_precedence(core_columns(panel, self.spec)))
        return self

    def read(self) -> DataFrame:
        return self.table.read()

    def series_of(self, entities: DataFrame, as_of: float = math.inf) -> DataFrame:
        """Return the rows for ``entities`` at table version ``as_of`` (the latest by default)."""
        return filter_by_entities(self.table.read(entities, as_of), entities, self.spec)

    def merge(self, updates: DataFrame, rejected_path: str) -> DataFrame:
        """Quarantine invalid updates, upsert the rest and return written rows with ``action``."""
        write_quarantine(
            invalid_updates(updates, self.spec), rejected_path, "invalid updates"
        )
        existing_df = self.table.read(covering=updates)
        latest_updates = latest_valid_updates(updates, self.spec)
        return self.table.upsert(
            effective_updates(existing_df, latest_updates, self.spec)
        )


@writes_to("panel_path")
def upsert(
    spark: SparkSession,
    clean_path: str,
    updates_path: str,
    panel_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> DataFrame:
    """Upsert updates into the stored panel, initialized from the clean table, and return the panel.

    ``action`` indicates whether this merge ``updated``, ``inserted`` or ``kept`` each row. In the
    result, the precedence columns are populated only for rows that this merge wrote.
    """
    panel = StoredPanel(spark, panel_path, spec).start_from(
        read_parquet(spark, clean_path)
    )
    existing_df = panel.read()
    upserted_df = panel.merge(
        read_parquet(spark, updates_path), sibling_path(panel_path, "rejected")
    )
    unchanged_df = _with_lowest_precedence(
        existing_df.join(upserted_df, spec.keys, "left_anti")
    )
    return unchanged_df.withColumn("action", lit("kept")).unionByName(upserted_df)


@writes_to("lags_path")
def refresh_lags(
    spark: SparkSession,
    clean_path: str,
    updates_path: str,
    lags_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> DataFrame:
    """Apply updates to the stored lag table, and return the rows that changed.

    The table is initialized with the lags of the clean table. Each row stores its update's
    precedence, so updates may arrive in batches, out of order or more than once, and the table
    still matches a full rebuild.
    """
    table = KeyedTable(spark, lags_path, spec.keys, bucket_by=spec.entity)
    if not table.exists():
        clean_df = series_rows(read_parquet(spark, clean_path), spec)
        table.replace(_with_lowest_precedence(add_feature_lags(clean_df, spec)))
    updates = read_parquet(spark, updates_path)
    existing_df = table.read(covering=updates)
    latest_updates = latest_valid_updates(updates, spec)
    upserted_df = table.upsert(compute_lag_changes(existing_df, latest_updates, spec))
    return upserted_df.dropna(subset="change").drop(*PRECEDENCE)


@writes_to("history_path")
def write_history(
    spark: SparkSession,
    clean_path: str,
    updates_path: str,
    history_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> WrittenTable:
    """Write the version history of every row for point-in-time reconstruction of the panel."""
    clean_df = read_parquet(spark, clean_path)
    updates = read_parquet(spark, updates_path)
    return write_table(build_version_history(clean_df, updates, spec), history_path)


def _with_lowest_precedence(rows: DataFrame) -> DataFrame:
    """Set the precedence columns to null so that any update supersedes ``rows``."""
    null_precedence = lit(None).cast("timestamp_ntz"), lit(None).cast("long")
    return rows.withColumns(dict(zip(PRECEDENCE, null_precedence)))
