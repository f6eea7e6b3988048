"""Shared streaming utilities: the file source, query startup and an idempotent sink."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from epipanel.session import default_settings, is_local
from epipanel.sources import filesystem
from epipanel.sources.scratch import releasing_scratch
from epipanel.sources.tables import (
    WrittenTable,
    require_path,
    create_small_dataframe,
    write_table,
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Data can be arbitrarily late, so state is never evicted and must be kept off the JVM heap.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output, raising its error if it fails."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream."""
    require_path(spark, path)
    if filesystem.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file path to a glob.
        parent_dir, separator, filename = re.sub(
            r"([\\{}\[\]*?,])", r"\\\1", path
        ).rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints in ``folder``.

    With a trigger ``interval``, such as "1 minute", the query runs until stopped. Otherwise it
    processes the available data and terminates. Each batch's scratch tables are deleted after it
    is processed.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", filesystem.join_path(folder, "checkpoint"))
        .foreachBatch(process_and_clean_up)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    settings = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and local mode needs at most one per core.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session configuration at startup.
    with default_settings(spark, settings):
        return writer.start()


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on the integer column ``id_column``, however late duplicates arrive.

    Streaming deduplication has no map-side step. Deduplicating each Arrow batch first avoids the
    skew of shuffling a burst of duplicates of one record to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(id_column).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table with one partition per micro-batch.

    A replayed batch overwrites its own partition, which gives appends exactly-once semantics.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(
        self, df: DataFrame, batch_id: int, **aggregates: Column
    ) -> WrittenTable:
        """Write ``df`` to the partition for ``batch_id``."""
        return write_table(
            df, get_batch_partition_path(self.path, batch_id), **aggregates
        )

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``."""
        if batch_id == 0:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.filter(col("batch") < batch_id).drop("batch")

    def read(self) -> DataFrame:
        """Read all committed batches. They run serially, so only the last can be uncommitted."""
        names = filesystem.list_names(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        last_batch_id = max(batch_ids, default=0)
        is_committed = filesystem.is_committed(
            self.spark, get_batch_partition_path(self.path, last_batch_id)
        )
        return self.before(last_batch_id + 1 if is_committed else last_batch_id)


def get_batch_partition_path(table_path: str, batch_id: int) -> str:
    return filesystem.join_path(table_path, f"batch={batch_id}")
