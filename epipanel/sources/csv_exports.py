"""Read many small CSV files, each with its own header, as rows of file name and content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    explode_outer,
    get,
    when,
    xxhash64,
)

from epipanel.functions.text import csv_fields, split_csv_records
from epipanel.sources.dataset import spread
from epipanel.sources.tables import read_parquet, require_path


def read_exports(spark: SparkSession, path: str, layout: str = "table") -> DataFrame:
    """Read the exports at ``path``, stored as a Parquet ``table`` or a directory of ``files``."""
    if layout == "files":
        return read_export_files(spark, path)
    if layout == "table":
        return spread(read_parquet(spark, path), "file_id")
    raise ValueError(f"Unknown export layout {layout!r}; use 'table' or 'files'")


def read_export_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the files in ``directory`` as ``file_id``, ``file_name`` and ``content``.

    Spark skips zero-byte files, so they produce no rows.
    """
    require_path(spark, directory)
    files_df = spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("content"),
    )


def parse_export_cells(exports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` as strings from every data row, using each file's header to locate them.

    Missing, empty and ``NA`` cells become null. Every file produces at least one row; ``is_row`` is
    false if the file has no data rows or cannot be parsed. ``refusal`` holds the rejection reason:
    ``unsupported_format`` if the file name does not end in ``.csv``, ``missing_column`` if the
    header lacks one of ``columns``, and null otherwise.
    """
    is_csv = col("file_name").endswith(".csv")
    positions = array(*[array_position("header", name).cast("int") for name in columns])
    rejection_reason = when(~is_csv, "unsupported_format").when(
        col("header").isNull() | array_contains("places", 0), "missing_column"
    )
    files_df = (
        exports.withColumn("lines", split_csv_records(when(is_csv, col("content"))))
        .withColumn("header", csv_fields(get("lines", 0)))
        .withColumn("places", positions)
        .withColumn("refusal", rejection_reason)
    )

    data_lines = when(col("refusal").isNull(), F.slice("lines", 2, array_size("lines")))
    lines_df = files_df.select(
        "file_id", "refusal", "places", explode_outer(data_lines).alias("line")
    )
    return lines_df.withColumn("fields", csv_fields(col("line"))).select(
        "file_id",
        "refusal",
        col("line").isNotNull().alias("is_row"),
        *[
            _cell_at(col("places")[index]).alias(name)
            for index, name in enumerate(columns)
        ],
    )


def _cell_at(position: Column) -> Column:
    value = get("fields", position - 1)
    return when(~value.isin("", "NA"), value)
