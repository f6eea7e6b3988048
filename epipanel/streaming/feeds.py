"""Incremental joins of the target and feature feeds.

A matching record can arrive arbitrarily late, so state can never be evicted. Received records are
therefore kept in Parquet tables rather than in a stream-stream join's state store, which would
store them row by row and could not split a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from epipanel.operators.cleaning import PANEL_FIELDS, clean_panel
from epipanel.operators.ingest import (
    JoinFunction,
    join_fetches,
    join_observations,
    filter_population,
    parse_feeds,
)
from epipanel.operators.joins import join_null_safe, join_splitting_hot_keys, semi_join
from epipanel.operators.verdicts import validate_parsed_fetches, filter_passed_fetches
from epipanel.sources.dataset import spread
from epipanel.sources.filesystem import join_path
from epipanel.sources.keyed_table import KeyedTable
from epipanel.sources.scratch import cached
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec
from epipanel.streaming.runtime import BatchTable, StreamJob, start_foreach_batch

_MATCH_FIELDS = ("SpatialDim", "TimeDim", "ParentLocation")


def ingest_stream(
    documents: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Append each fetch's cleaned rows to ``clean`` once it is complete and passes validation.

    ``verdicts`` holds each fetch's current validation status, which is ``incomplete`` while
    documents are pending. Each document body is parsed once and stored in the ``documents`` table.
    """
    spark = documents.sparkSession

    def join_and_clean(parsed_df: DataFrame) -> DataFrame:
        # A validated fetch has no duplicate keys, so hot-key detection is unnecessary.
        clean_df = clean_panel(join_fetches(parsed_df, spec, join=join_null_safe), spec)
        return clean_df.select("fetch_id", *clean_df.drop("fetch_id").columns)

    empty_df = parse_feeds(
        create_small_dataframe(spark, [], documents.schema), spec, PANEL_FIELDS
    )
    documents_table = BatchTable(spark, join_path(folder, "documents"), empty_df.schema)
    clean_table = BatchTable(
        spark, join_path(folder, "clean"), join_and_clean(empty_df).schema
    )
    verdicts_table = KeyedTable(spark, join_path(folder, "verdicts"), ["fetch_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_feeds(spread(batch_df, "document_id"), spec, PANEL_FIELDS)
        written = documents_table.append(
            parsed_df, batch_id, low=F.min("fetch_id"), high=F.max("fetch_id")
        )
        # Fetch IDs increase over time, so predicate pushdown skips nearly all previous batches.
        in_range = col("fetch_id").between(
            written.observed["low"], written.observed["high"]
        )
        history_df = documents_table.before(batch_id).filter(in_range)
        fetches_df = written.frame.unionByName(
            history_df.join(written.frame, "fetch_id", "left_semi")
        )
        verdicts_df = verdicts_table.upsert(validate_parsed_fetches(fetches_df, spec))
        clean_table.append(
            join_and_clean(filter_passed_fetches(fetches_df, verdicts_df)), batch_id
        )

    filtered_df = documents.filter(col("indicator_code").isin(spec.feed_codes))
    return StreamJob(
        start_foreach_batch(filtered_df, folder, process_batch, interval),
        clean_table.read,
    )


def join_stream(
    observations: DataFrame,
    folder: str,
    spec: PanelSpec = DIABETES_OBESITY,
    interval: str | None = None,
) -> StreamJob:
    """Join target and feature records, appending each match to ``pairs`` once both sides arrive.

    Redelivered records are ignored. ``records`` stores the deduplicated records, each with the ID
    of the batch in which it first appeared.
    """
    spark = observations.sparkSession
    is_target = col("IndicatorCode") == spec.target_feed.code
    filtered_df = filter_population(observations, spec).filter(
        col("IndicatorCode").isin(spec.feed_codes)
    )
    filtered_df = filtered_df.select(
        "Id", "IndicatorCode", *_MATCH_FIELDS, "Dim1", "NumericValue"
    )

    def join_records(
        records_df: DataFrame, join_fn: JoinFunction = join_splitting_hot_keys
    ) -> DataFrame:
        joined_df = join_observations(
            records_df.select(*filtered_df.columns), spec, join_fn
        )
        return joined_df.select(
            *spec.record_ids, *spec.keys, spec.region, *spec.measures
        )

    records_table = KeyedTable(
        spark, join_path(folder, "records"), ["Id"], bucket_by=_MATCH_FIELDS
    )
    pairs_table = BatchTable(
        spark,
        join_path(folder, "pairs"),
        join_records(filtered_df, join_null_safe).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.distinct().withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        if batch_id == 0:
            pairs_table.append(
                join_records(records_table.upsert(incoming_df)), batch_id
            )
            return
        # Only previous records that share a join key with this batch can be matches or duplicates.
        history_df = records_table.read(covering=batch_df).filter(
            col("batch_id") < batch_id
        )
        with cached(semi_join(history_df, batch_df, _MATCH_FIELDS)) as old_df:
            new_df = records_table.upsert(incoming_df.join(old_df, "Id", "left_anti"))
            new_target_pairs_df = join_records(
                new_df.unionByName(old_df.filter(~is_target))
            )
            old_target_pairs_df = join_records(
                old_df.filter(is_target).unionByName(new_df.filter(~is_target))
            )
            pairs_table.append(
                new_target_pairs_df.unionByName(old_target_pairs_df), batch_id
            )

    return StreamJob(
        start_foreach_batch(filtered_df, folder, process_batch, interval),
        pairs_table.read,
    )
