"""Queries for the full cleaning job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators import cleaning
from epipanel.plans.cleaning import clean
from epipanel.sources.dataset import load, table_path
from epipanel.sources.scratch import new_scratch_path
from epipanel.spec import DIABETES_OBESITY as STUDY


def clean_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten-column clean table, preserving every raw row."""
    return clean(
        spark, table_path(data_dir, "raw_panel"), new_scratch_path(spark, "clean")
    ).frame


def raw_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table without its metadata columns."""
    return cleaning.drop_metadata(load(spark, data_dir, "raw_panel"))


def raw_with_one_region_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with a single region code column, taken from the diabetes feed."""
    return cleaning.keep_one_region_code(load(spark, data_dir, "raw_panel"))


def numeric_display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's display text as a number, returning null if it is not purely numeric."""
    display_values = load(spark, data_dir, "observations").select("Id", "Value")
    return cleaning.coerce_numbers(display_values, ["Value"])


def numeric_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's year from its text label."""
    labels = load(spark, data_dir, "observations").select("Id", "TimeDimensionValue")
    return cleaning.coerce_period(labels.toDF("Id", STUDY.period))


def region_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region code pairs that do not match between the two feeds."""
    return cleaning.find_region_code_mismatches(load(spark, data_dir, "raw_panel"))
