"""Jobs that derive the feature table and its reports from the clean table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epipanel.errors import DataError
from epipanel.operators.exploration import exploration_report
from epipanel.operators.indicators import build_wide_panel
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.ordering import add_global_row_number
from epipanel.operators.scaling import Scaler, scalable_columns, scaled_name
from epipanel.operators.selection import panel_order, select_core, undated_rows
from epipanel.plans.job import writes_to
from epipanel.sources.filesystem import sibling_path
from epipanel.sources.scratch import cached
from epipanel.sources.tables import (
    SplitTables,
    WrittenTable,
    read_parquet,
    write_quarantine,
    write_table,
)
from epipanel.spec import DIABETES_OBESITY, PanelSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureResult:
    features: WrittenTable
    undated: WrittenTable
    scaler: Scaler


def scaler_path(features_path: str) -> str:
    return sibling_path(features_path, "scaler")


@writes_to("features_path")
def build_features(
    spark: SparkSession,
    clean_path: str,
    features_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
    strict: bool = False,
) -> FeatureResult:
    """Write the core columns with their lags and z-scores, and save the scaler to a sibling path.

    Constant and all-null columns are not scaled. Rows with a null period are quarantined; if
    ``strict`` is set, they also raise ``DataError``.
    """
    clean = read_parquet(spark, clean_path)
    undated = _quarantine_undated_rows(clean, features_path, spec)
    if strict and undated.n_rows:
        raise DataError(
            f"{undated.n_rows} rows have no {spec.period}; see {undated.path}"
        )

    with cached(add_feature_lags(select_core(clean, spec), spec)) as lagged_df:
        scaler = Scaler.fit(lagged_df, scalable_columns(lagged_df, spec))
        features = write_table(scaler.transform(lagged_df), features_path)
    scaler.save(spark, scaler_path(features_path))

    for name in spec.lag_columns:
        log.info("%s has %d values", name, scaler.scales[name].n_values)
    for name in scaler.skipped:
        log.warning("%s does not vary, so it is not scaled", name)
    return FeatureResult(features, undated, scaler)


def read_features(
    spark: SparkSession, features_path: str, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Read a feature table with its full schema, filling omitted z-score columns with nulls."""
    df = read_parquet(spark, features_path)
    scaled_cols = [scaled_name(name) for name in scalable_columns(df, spec)]
    null_cols = {
        name: lit(None).cast("double") for name in scaled_cols if name not in df.columns
    }
    return df.withColumns(null_cols).select(*spec.core, *spec.lag_columns, *scaled_cols)


@writes_to("output_path")
def fit_scaler(
    spark: SparkSession,
    clean_path: str,
    output_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> DataFrame:
    """Fit and save the same scaler as ``build_features``, without writing the features."""
    lagged_df = add_feature_lags(
        select_core(read_parquet(spark, clean_path), spec), spec
    )
    return Scaler.fit(lagged_df, scalable_columns(lagged_df, spec)).save(
        spark, output_path
    )


@writes_to("report_path")
def explore(
    spark: SparkSession,
    features_path: str,
    report_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> WrittenTable:
    """Write the exploration report for a feature table."""
    features_df = read_features(spark, features_path, spec)
    return write_table(exploration_report(features_df, spec), report_path)


@writes_to("sorted_path")
def sort_core(
    spark: SparkSession,
    clean_path: str,
    sorted_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> SplitTables:
    """Write the core columns sorted by entity and period, with a global row number in ``row_no``.

    Reading the output files in name order preserves the global sort order.
    """
    clean = read_parquet(spark, clean_path)
    undated = _quarantine_undated_rows(clean, sorted_path, spec)
    numbered_df = add_global_row_number(
        select_core(clean, spec), panel_order(spec), "row_no"
    )
    return SplitTables(write_table(numbered_df, sorted_path), undated)


@writes_to("panel_path")
def widen(
    spark: SparkSession,
    observations_path: str,
    catalog_path: str,
    panel_path: str,
    labels: Sequence[str],
    spec: PanelSpec = DIABETES_OBESITY,
) -> WrittenTable:
    """Write a wide-format panel with one column per catalog label in ``labels``."""
    observations_df = read_parquet(spark, observations_path)
    catalog_df = read_parquet(spark, catalog_path)
    return write_table(
        build_wide_panel(observations_df, catalog_df, labels, spec), panel_path
    )


def _quarantine_undated_rows(
    clean: DataFrame, output_path: str, spec: PanelSpec
) -> WrittenTable:
    description = f"rows without a {spec.period}"
    return write_quarantine(
        undated_rows(clean, spec), sibling_path(output_path, "undated"), description
    )
