"""Jobs that write the clean table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from epipanel.operators.cleaning import (
    clean_panel,
    has_both_region_codes,
    region_codes_disagree,
)
from epipanel.operators.ordering import keep_latest
from epipanel.operators.verdicts import filter_passed_fetches
from epipanel.plans.job import writes_to
from epipanel.sources.tables import WrittenTable, read_parquet, write_table
from epipanel.spec import DIABETES_OBESITY, PanelSpec

log = logging.getLogger(__name__)


@writes_to("clean_path")
def clean(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> WrittenTable:
    """Write all raw rows with metadata columns dropped and measures cast to numeric."""
    raw_df = read_parquet(spark, raw_path)
    return _write_clean(raw_df, lambda df: df, clean_path, spec)


@writes_to("clean_path")
def clean_passed_fetches(
    spark: SparkSession,
    raw_path: str,
    verdicts_path: str,
    clean_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> WrittenTable:
    """Clean and write the fetches that passed validation, keeping the latest fetch per key."""
    raw_df = filter_passed_fetches(
        read_parquet(spark, raw_path), read_parquet(spark, verdicts_path)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_latest(df, spec.keys, col("fetch_id")).drop("fetch_id")

    return _write_clean(raw_df, deduplicate, clean_path, spec)


def _write_clean(
    raw_df: DataFrame,
    filter_rows: Callable[[DataFrame], DataFrame],
    path: str,
    spec: PanelSpec,
) -> WrittenTable:
    """Clean, filter and write the rows, logging how many have mismatched or null region codes."""
    is_mismatch = (
        region_codes_disagree(spec)
        if has_both_region_codes(raw_df, spec)
        else lit(False)
    )
    observation = Observation()
    observed_df = raw_df.observe(observation, count_if(is_mismatch).alias("n_doubtful"))
    table = write_table(filter_rows(clean_panel(observed_df, spec)), path)
    if table.n_rows and (n_mismatched := observation.get["n_doubtful"]):
        log.warning("%d rows have region codes that differ or are null", n_mismatched)
    return table
