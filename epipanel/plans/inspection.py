"""Read-only jobs for inspecting a raw table before feature selection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from epipanel.models.collinearity import rank_by_vif
from epipanel.operators.correlation import correlation_matrix
from epipanel.operators.profile import preview
from epipanel.operators.selection import numeric_columns
from epipanel.sources.filesystem import exists
from epipanel.sources.tables import read_by_suffix
from epipanel.spec import DIABETES_OBESITY, PanelSpec

log = logging.getLogger(__name__)


def preview_table(
    spark: SparkSession, path: str, spec: PanelSpec = DIABETES_OBESITY, n_rows: int = 10
) -> DataFrame | None:
    """Return a table's shape and first rows, or warn and return ``None`` if it does not exist."""
    if not exists(spark, path):
        log.warning("There is no table at %s yet", path)
        return None
    df = read_by_suffix(spark, path)
    sort_columns = [
        name for name in [*spec.keys, *spec.record_ids] if name in df.columns
    ]
    return preview(df, sort_columns or df.columns[:1], n_rows)


def correlate_candidates(
    spark: SparkSession, raw_path: str, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Compute pairwise correlations of non-target numeric columns to find redundant features."""
    return correlation_matrix(_candidates(spark, raw_path, spec))


def measure_collinearity(
    spark: SparkSession, raw_path: str, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Rank numeric columns by variance inflation factor (VIF), with and without the record IDs.

    The target and the uncertainty bounds are excluded.
    """
    candidates = _candidates(spark, raw_path, spec)
    feature_sets = {
        "with_ids": numeric_columns(candidates, exclude=spec.bounds),
        "without_ids": numeric_columns(
            candidates, exclude=[*spec.bounds, *spec.record_ids]
        ),
    }
    return rank_by_vif(candidates, feature_sets)


def _candidates(spark: SparkSession, raw_path: str, spec: PanelSpec) -> DataFrame:
    return read_by_suffix(spark, raw_path).drop(spec.target, "fetch_id")
