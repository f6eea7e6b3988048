"""Streaming model scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epipanel.models.registry import ModelVersion, prepare_scoring_inputs
from epipanel.operators.joins import join_null_safe
from epipanel.operators.revisions import filter_by_entities
from epipanel.sources.filesystem import join_path
from epipanel.sources.keyed_table import KeyedTable
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec
from epipanel.streaming.runtime import StreamJob, start_foreach_batch


def score_stream(
    new_rows: DataFrame,
    versions: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the latest prediction for each entity and period in ``predictions``.

    A late or redelivered period changes the lags of subsequent periods, so each batch rescores the
    full time series of its entities and upserts the changed rows. The table stores the feature
    column for this purpose. The job uses the latest model version at startup; if a previous run
    used a different version, the existing predictions are recomputed first.
    """
    spark = new_rows.sparkSession
    model_version = ModelVersion.newest(versions, spec)
    input_columns = [*spec.keys, "row_id", spec.feature]

    def score_rows(df: DataFrame) -> DataFrame:
        return model_version.score(prepare_scoring_inputs(df, spec)).drop(
            *spec.lag_columns
        )

    schema = score_rows(create_small_dataframe(spark, [], new_rows.schema)).schema
    table = KeyedTable(
        spark, join_path(folder, "predictions"), spec.keys, schema, spec.entity
    )
    stale_df = table.read().filter(col("model_version") != model_version.number)
    if not stale_df.isEmpty():
        table.replace(score_rows(table.read()))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = filter_by_entities(table.read(covering=batch_df), batch_df, spec)
        scored_df = score_rows(
            existing_df.select(*input_columns).union(batch_df.select(*input_columns))
        )
        table.upsert(
            join_null_safe(scored_df, existing_df, scored_df.columns, "left_anti")
        )

    return StreamJob(
        start_foreach_batch(new_rows, folder, process_batch, interval), table.read
    )
