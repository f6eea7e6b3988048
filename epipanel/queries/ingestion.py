"""Ingestion queries for feed documents, CSV exports and the observations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epipanel.operators import ingest
from epipanel.plans import ingestion
from epipanel.sources.dataset import load, table_path
from epipanel.sources.feeds import read_documents
from epipanel.sources.scratch import new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table by joining the feed records of each complete fetch."""
    documents_path = table_path(data_dir, "feed_documents")
    return ingestion.ingest(
        spark, documents_path, new_scratch_path(spark, "raw")
    ).raw.frame


def scan_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed, numbered records from all valid feed documents."""
    documents_path = table_path(data_dir, "feed_documents")
    records_table = ingestion.extract_records(
        spark, documents_path, new_scratch_path(spark, "records")
    )
    return records_table.frame.filter(col("status") == "ok").drop("status")


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both feeds are present, parseable and non-empty in each fetch."""
    documents = read_documents(spark, table_path(data_dir, "feed_documents"))
    return ingest.check_feed_completeness(
        ingest.parse_feeds(documents, fields=["Dim1"])
    )


def coerce_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows from all accepted CSV files, coercing malformed numbers to null."""
    exports_path = table_path(data_dir, "csv_exports")
    return ingestion.load_exports(
        spark, exports_path, new_scratch_path(spark, "exports")
    ).accepted.frame


def both_sexes_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to records for both sexes combined."""
    return ingest.filter_population(load(spark, data_dir, "observations"))


def diabetes_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diabetes records with country, year and value columns renamed to the panel schema."""
    observations = load(spark, data_dir, "observations")
    diabetes_df = observations.filter(col("IndicatorCode") == STUDY.target_feed.code)
    return ingest.standardize_keys(diabetes_df, STUDY.target)


def join_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join diabetes and obesity observations, keeping all metadata columns."""
    return ingest.join_observations(load(spark, data_dir, "observations"))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that are unmatched or cause fan-out in the diabetes-obesity join."""
    return ingest.audit_join_keys(load(spark, data_dir, "observations"))
