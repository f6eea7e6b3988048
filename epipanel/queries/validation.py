"""Data quality queries for the raw table, its rows, and each fetch and file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epipanel.operators import quality, verdicts
from epipanel.operators.ingest import parse_feeds
from epipanel.operators.selection import replace_nan_with_null
from epipanel.plans import validation
from epipanel.sources.csv_exports import read_exports
from epipanel.sources.dataset import load, table_path
from epipanel.sources.feeds import read_documents
from epipanel.sources.scratch import new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY


def validate_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw table against every rule; ``stops_run`` marks the first fatal failure."""
    try:
        report = validation.validate(spark, table_path(data_dir, "raw_panel"))
    except quality.ValidationFailedError as error:
        report = error.report
    return report.to_frame(spark)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw table has the four core columns."""
    return _check_rule(spark, data_dir, "required")


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing values in the raw table's core columns, which only warrant a warning."""
    return _check_rule(spark, data_dir, "missing")


def check_percent_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw measure values outside the 0-100 percentage range."""
    return _check_rule(spark, data_dir, "percent_range")


def check_period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows whose year is outside the study's range."""
    return _check_rule(spark, data_dir, "year_range")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a duplicate (country, year) key."""
    return _check_rule(spark, data_dir, "unique_key")


def validate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each fetch."""
    documents = read_documents(spark, table_path(data_dir, "feed_documents"))
    return verdicts.validate_parsed_fetches(
        parse_feeds(documents, fields=verdicts.VALIDATION_FIELDS)
    )


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each CSV file."""
    return verdicts.validate_export_files(
        read_exports(spark, table_path(data_dir, "csv_exports"))
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a duplicate (country, year) key, along with each key's row count."""
    raw_df = load(spark, data_dir, "raw_panel").select(*STUDY.core, *STUDY.record_ids)
    return quality.find_duplicate_rows(replace_nan_with_null(raw_df), STUDY.keys)


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with an ``accepted`` flag and any quarantine reasons."""
    raw_path = table_path(data_dir, "raw_panel")
    split = validation.quarantine(spark, raw_path, new_scratch_path(spark, "accepted"))
    df = split.accepted.frame.unionByName(split.refused.frame, allowMissingColumns=True)
    is_accepted = col("reasons").isNull().alias("accepted")
    return replace_nan_with_null(
        df.select(*STUDY.record_ids, *STUDY.core, is_accepted, "reasons")
    )


def _check_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return quality.check_panel(
        load(spark, data_dir, "raw_panel"), rules=[rule]
    ).to_frame(spark)
