"""Streaming upserts into the stored panel and incremental updates of its derived tables.

Replaying a batch is safe: the panel merge is idempotent, and derived tables are computed from
panel versions rather than directly from the updates.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from epipanel.errors import ModelError
from epipanel.models.running_fit import compute_baseline_sums, solve_baseline
from epipanel.operators.revisions import valid_updates
from epipanel.operators.scaling import scaled_name
from epipanel.operators.trends import compute_entity_trends
from epipanel.plans.maintenance import StoredPanel
from epipanel.sources.filesystem import join_path
from epipanel.sources.keyed_table import KeyedTable
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec
from epipanel.streaming.runtime import (
    StreamJob,
    get_batch_partition_path,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

_MODEL_SCHEMA = (
    "term string, coefficient double, mean double, std double, n_rows long, rmse double, r2 double,"
    " panel_version long, sums array<double>"
)


def upsert_stream(
    updates: DataFrame,
    initial: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
    after_merge: Callable[[StoredPanel, DataFrame], None] | None = None,
) -> StreamJob:
    """Merge ``updates`` into the ``panel`` table, which is initialized from ``initial``.

    Invalid updates are written to ``rejected``. ``after_merge`` is called with the panel and the
    micro-batch after each merge.
    """
    panel = StoredPanel(
        updates.sparkSession, join_path(folder, "panel"), spec
    ).start_from(initial)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.merge(
            batch_df, get_batch_partition_path(join_path(folder, "rejected"), batch_id)
        )
        if after_merge:
            after_merge(panel, batch_df)

    return StreamJob(
        start_foreach_batch(updates, folder, process_batch, interval), panel.read
    )


def trend_stream(
    updates: DataFrame,
    initial: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Merge ``updates`` into the panel and upsert each updated entity's trend into ``trends``."""

    def compute_trends(df: DataFrame) -> DataFrame:
        return compute_entity_trends(df, spec).select(
            spec.entity, "n_targets", "mean_target", "slope"
        )

    schema = compute_trends(initial).schema
    trends_table = KeyedTable(
        updates.sparkSession, join_path(folder, "trends"), [spec.entity], schema
    )

    def refresh_trends(panel: StoredPanel, batch_df: DataFrame) -> None:
        trends_table.upsert(
            compute_trends(panel.series_of(valid_updates(batch_df, spec)))
        )

    upsert_job = upsert_stream(updates, initial, folder, spec, interval, refresh_trends)
    return StreamJob(upsert_job.query, trends_table.read)


def refit_stream(
    updates: DataFrame,
    initial: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Merge ``updates`` into the panel and incrementally refit the baseline stored in ``model``.

    Each term's row includes its input's ``mean`` and ``std``, so the model and scaler are updated
    atomically. It also stores the sufficient statistics (``sums``) and the panel version they
    describe, so a batch reads only the entities it updates. If no model can be fitted on the
    current panel, the stream keeps running but reading the model raises ``ModelError``.
    """
    spark = updates.sparkSession
    model_table = KeyedTable(
        spark, join_path(folder, "model"), ["term"], StructType.fromDDL(_MODEL_SCHEMA)
    )

    def refit_model(panel: StoredPanel, batch_df: DataFrame) -> None:
        if last_fit := model_table.read().first():
            valid_df = valid_updates(batch_df, spec)
            old_df = panel.series_of(valid_df, last_fit.panel_version)
            new_df = panel.series_of(valid_df)
            sums = last_fit.sums + (
                compute_baseline_sums(new_df, spec)
                - compute_baseline_sums(old_df, spec)
            )
        else:
            sums = compute_baseline_sums(panel.read(), spec)
        try:
            model_rows = _build_model_rows(
                sums, panel.read(), panel.table.version(), spec
            )
        except ModelError as error:
            log.warning("The panel allows no model for now: %s", error)
            model_rows = []
        model_table.replace(create_small_dataframe(spark, model_rows, _MODEL_SCHEMA))

    upsert_job = upsert_stream(updates, initial, folder, spec, interval, refit_model)

    def read_model() -> DataFrame:
        model_df = model_table.read()
        if not model_table.exists():
            panel_df = upsert_job.read()
            model_rows = _build_model_rows(
                compute_baseline_sums(panel_df, spec), panel_df, None, spec
            )
            model_df = create_small_dataframe(spark, model_rows, _MODEL_SCHEMA)
        if model_df.isEmpty():
            raise ModelError("No model can be fitted on the current panel")
        return model_df.drop("panel_version", "sums")

    return StreamJob(upsert_job.query, read_model)


def _build_model_rows(
    sums: np.ndarray, panel_df: DataFrame, panel_version: int | None, spec: PanelSpec
) -> list[tuple]:
    baseline = solve_baseline(sums, panel_df, spec)
    scales = {
        scaled_name(name): (s.mean, s.std) for name, s in baseline.scaler.scales.items()
    }
    fit_metadata = (
        baseline.fit.n_rows,
        baseline.fit.rmse,
        baseline.fit.r2,
        panel_version,
        sums.tolist(),
    )
    return [
        (term, coefficient, *scales.get(term, (None, None)), *fit_metadata)
        for term, coefficient in baseline.model.terms.items()
    ]
