"""Helpers for reading and writing whole tables."""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.errors import DataError
from epipanel.session import default_settings
from epipanel.sources import filesystem
from epipanel.sources.csv_table import NULL_VALUES, read_csv

log = logging.getLogger(__name__)

# Non-partition entries that Spark creates in a table directory: data files, success markers,
# their checksums, and staging directories left by an interrupted write.
_TABLE_ENTRY_PATTERN = re.compile(
    r"\.?(part-.*\.parquet|_SUCCESS)(\.crc)?|_temporary|\.spark-staging-.*"
)
_PARTITION_DIR_PATTERN = re.compile(r"\w+=.*")
# Concurrent writers let a task skip sorting by partition when it writes only a few partitions.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class WrittenTable:
    """A table in storage, with the metrics observed during its write."""

    path: str
    frame: DataFrame
    n_rows: int
    observed: dict[str, Any]

    @property
    def n_columns(self) -> int:
        return len(self.frame.columns)


@dataclass(frozen=True)
class SplitTables:
    """The output of a job that splits its input into accepted and rejected rows."""

    accepted: WrittenTable
    refused: WrittenTable


def require_path(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")


def require_committed_table(spark: SparkSession, path: str) -> None:
    """Raise if the table is missing, or if its write was started but never committed."""
    require_path(spark, path)
    if filesystem.is_file(spark, path):
        return
    write_started = filesystem.exists(spark, filesystem.join_path(path, "_temporary"))
    if write_started and not filesystem.is_committed(spark, path):
        raise DataError(f"The table at {path} is only half written")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet file or directory at ``path``, raising if it is partially written."""
    require_committed_table(spark, path)
    return spark.read.parquet(path)


def read_by_suffix(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    missing: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Read the ``.parquet`` or ``.csv`` table at ``path``, raising for any other suffix.

    ``infer_types`` and ``missing`` are passed to ``read_csv``.
    """
    require_committed_table(spark, path)
    normalized_path = path.rstrip("/")
    if normalized_path.endswith(".parquet"):
        return spark.read.parquet(path)
    if normalized_path.endswith(".csv"):
        return read_csv(spark, path, infer_types, missing)
    raise DataError(f"{path} is neither a .parquet nor a .csv table")


def require_no_path_overlap(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise if ``output_path`` equals, contains or is nested under any of ``input_paths``."""
    _require_no_path_overlap(
        spark,
        output_path,
        (filesystem.qualify_path(spark, path) for path in input_paths),
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **aggregates: Column
) -> WrittenTable:
    """Write ``df`` as Parquet, overwriting any existing table and creating directories as needed.

    To prevent data loss from a mistyped path, raise if ``path`` contains anything other than a
    table written by Spark, or if ``df`` reads from it. The row count and ``aggregates`` are
    collected as observed metrics during the write.
    """
    if filesystem.exists(df.sparkSession, path):
        if unexpected_entry := next(
            _find_non_table_entries(df.sparkSession, path), None
        ):
            raise DataError(f"Will not replace {path}: no job wrote {unexpected_entry}")
        _require_no_path_overlap(df.sparkSession, path, df.inputFiles())

    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed_df = df.observe(observation, count("*").alias("n_rows"), *metric_exprs)
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with default_settings(
        df.sparkSession, _CONCURRENT_WRITERS_CONF if partition_by else {}
    ):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    metrics = dict(observation.get)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    table = WrittenTable(path, written_df, metrics.pop("n_rows"), metrics)
    log.info("Wrote %d rows and %d columns to %s", table.n_rows, table.n_columns, path)
    return table


def write_quarantine(df: DataFrame, path: str, description: str) -> WrittenTable:
    """Write rejected rows for later inspection, logging a warning if there are any."""
    table = write_table(df, path)
    if table.n_rows:
        log.warning("Set %d %s aside in %s", table.n_rows, description, path)
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as coefficients, for single-file output.

    Passing the rows as Arrow creates a local relation, which Spark reads without Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    df = spark.createDataFrame(
        pa.table(columns, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1) if len(rows) > 1 else df


def _find_non_table_entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the paths at or under ``path`` that are not part of a table written by Spark."""
    if filesystem.is_file(spark, path):
        yield path
        return
    for name in filesystem.list_names(spark, path):
        if _PARTITION_DIR_PATTERN.fullmatch(name):
            yield from _find_non_table_entries(spark, filesystem.join_path(path, name))
        elif not _TABLE_ENTRY_PATTERN.fullmatch(name):
            yield filesystem.join_path(path, name)


def _require_no_path_overlap(
    spark: SparkSession, output_path: str, qualified_inputs: Iterable[str]
) -> None:
    def normalize(qualified_path: str) -> PurePosixPath:
        return PurePosixPath("/".join(urlsplit(qualified_path)[:3]))

    destination = normalize(filesystem.qualify_path(spark, output_path))
    for input_path in qualified_inputs:
        if normalize(input_path).is_relative_to(
            destination
        ) or destination.is_relative_to(normalize(input_path)):
            raise DataError(
                f"Will not write {output_path}: it overlaps the input {input_path}"
            )
