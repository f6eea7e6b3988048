"""Panel revisions: update validation and deduplication, change detection and version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from epipanel.operators.joins import ROWS_PER_TASK, find_hot_keys
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.ordering import keep_latest, add_row_number_per_key
from epipanel.operators.quality import (
    range_violation_conditions,
    format_violation_reasons,
)
from epipanel.operators.selection import (
    core_columns,
    series_rows,
    replace_nan_with_null,
)
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# Updates for the same key are ordered by these columns, nulls first. The latest takes precedence.
PRECEDENCE = ("published_at", "update_id")


def update_rejection_reasons(spec: PanelSpec = DIABETES_OBESITY) -> Column:
    """Return an update's comma-separated rejection reasons, or null if it is valid."""
    return format_violation_reasons(
        {
            "missing_country": col(spec.entity).isNull(),
            "missing_year": col(spec.period).isNull(),
            **range_violation_conditions(spec),
        }
    )


def invalid_updates(
    updates: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return the rejected updates with their original values and a ``reasons`` column."""
    return updates.withColumn("reasons", update_rejection_reasons(spec)).filter(
        col("reasons").isNotNull()
    )


def valid_updates(updates: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Return the core and precedence columns of the updates that pass validation."""
    return replace_nan_with_null(
        updates.filter(update_rejection_reasons(spec).isNull()).select(
            *spec.core, *PRECEDENCE
        )
    )


def latest_valid_updates(
    updates: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return the latest valid update per key, regardless of duplicates or arrival order."""
    return keep_latest(valid_updates(updates, spec), spec.keys, struct(*PRECEDENCE))


def effective_updates(
    stored_df: DataFrame, latest_updates: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Drop updates with lower precedence than the stored row, and add the upsert ``action``.

    The action is ``updated`` if the key exists in ``stored_df`` and ``inserted`` otherwise.
    """
    # The semi-join lets Spark broadcast a small set of updates and avoid shuffling the table.
    existing_df = stored_df.join(latest_updates, spec.keys, "left_semi").select(
        *spec.keys, struct(*PRECEDENCE).alias("_incumbent")
    )
    is_new = col("_incumbent").isNull()
    return (
        latest_updates.join(existing_df, spec.keys, "left")
        .filter(is_new | (struct(*PRECEDENCE) >= col("_incumbent")))
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
        .drop("_incumbent")
    )


def panel_as_of(
    panel: DataFrame,
    updates: DataFrame,
    as_of: Column,
    spec: PanelSpec = DIABETES_OBESITY,
) -> DataFrame:
    """Return a snapshot of the core columns with the updates received by ``as_of`` applied."""
    latest_updates = latest_valid_updates(
        updates.filter(col("received_at") <= as_of), spec
    )
    unchanged_df = core_columns(panel, spec).join(
        latest_updates, spec.keys, "left_anti"
    )
    return unchanged_df.unionByName(
        latest_updates.drop("published_at"), allowMissingColumns=True
    )


def summarise_revisions(
    panel: DataFrame, updates: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Summarise the number and size of value changes per period and measure.

    Values that the updates add for the first time or set to null are counted separately.
    """
    revised = struct(*spec.measures).alias("revised")
    latest_updates = latest_valid_updates(updates, spec).select(*spec.keys, revised)
    value_pairs = [
        struct(col(name).alias("old"), col("revised")[name].alias("new")).alias(name)
        for name in spec.measures
    ]
    old = col("figure.old")
    new = col("figure.new")
    delta = when(new != old, new - old)
    return (
        series_rows(panel, spec)
        .join(latest_updates, spec.keys, "right")
        .unpivot(spec.period, value_pairs, "measure", "figure")
        .groupBy(spec.period, "measure")
        .agg(
            count_if(old.isNull() & new.isNotNull()).alias("n_supplied"),
            count_if(old.isNotNull() & new.isNull()).alias("n_withdrawn"),
            count(delta).alias("n_moved"),
            avg(delta).alias("mean_shift"),
            F.max(F.abs(delta)).alias("largest_shift"),
        )
    )


def filter_by_entities(
    df: DataFrame, entities_df: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Return the rows of ``df`` whose entity appears in ``entities_df``."""
    return df.join(entities_df.select(spec.entity).distinct(), spec.entity, "left_semi")


def compute_lag_changes(
    lagged_df: DataFrame, updates: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return the lag table rows inserted or changed by ``updates``, which has one row per key.

    This includes later periods whose lags depend on an updated or inserted value. Only affected
    entities are recomputed. An update is ignored if the stored row has higher ``PRECEDENCE``.
    ``change`` is ``new`` or ``changed``, or null if only the precedence columns changed.
    """
    value_cols = [*spec.measures, *spec.lag_columns]
    update_cols = [*spec.measures, *PRECEDENCE]
    existing_df = filter_by_entities(lagged_df, updates, spec).select(
        *spec.keys, struct(*value_cols, *PRECEDENCE).alias("_old")
    )
    incoming_df = updates.select(*spec.keys, struct(*update_cols).alias("_new"))
    old, new = col("_old"), col("_new")
    old_version, new_version = (
        struct(*(row[name] for name in PRECEDENCE)) for row in (old, new)
    )
    retained = when(
        new.isNull() | (old_version > new_version), old.dropFields(*spec.lag_columns)
    )
    merged_df = existing_df.join(incoming_df, spec.keys, "full").withColumns(
        {name: retained.otherwise(new)[name] for name in update_cols}
    )
    has_changed = struct(*value_cols) != old.dropFields(*PRECEDENCE)
    change_type = when(old.isNull(), "new").when(has_changed, "changed").alias("change")
    return (
        add_feature_lags(merged_df, spec)
        .filter(~struct(*value_cols, *PRECEDENCE).eqNullSafe(old))
        .select(*spec.keys, *value_cols, *PRECEDENCE, change_type)
    )


def build_version_history(
    panel: DataFrame,
    updates: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Build an SCD Type 2 history per key: the panel row, if any, then valid updates by precedence.

    Each version is valid from its publication until the next version is published. The original
    panel row has a null ``update_id`` and ``valid_from``.
    """
    valid_df = valid_updates(updates, spec)
    versions_df = series_rows(panel, spec).unionByName(
        valid_df.distinct(), allowMissingColumns=True
    )
    hot_keys = find_hot_keys(valid_df, spec.keys, rows_per_task)
    return add_row_number_per_key(versions_df, spec.keys, PRECEDENCE, hot_keys).select(
        *spec.core,
        col("position").alias("version_no"),
        "update_id",
        col("published_at").alias("valid_from"),
        col("successor.published_at").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
    )
