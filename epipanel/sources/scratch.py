"""Materialization, checkpointing and caching of intermediate results, tolerant of executor loss.

All durable data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from epipanel.session import default_settings, is_local
from epipanel.sources.filesystem import join_path, remove
from epipanel.sources.tables import WrittenTable, write_table

# Let AQE coalesce cached plans, which otherwise keep every shuffle partition, however small.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Scratch paths created in the current thread's innermost ``releasing_scratch`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_locations")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epipanel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = join_path(
        get_checkpoint_dir(spark), "epipanel", f"{label}-{uuid.uuid4().hex}"
    )
    _scratch_paths.get([]).append(path)
    return path


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that were created inside the block.

    Data that needs to outlive the block must be written to a path allocated outside it.
    """
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            remove(spark, path)


def materialize(frame: DataFrame, label: str, **aggregates: Column) -> WrittenTable:
    """Write ``frame`` to a scratch table so that plans can reuse it without recomputing it."""
    return write_table(frame, new_scratch_path(frame.sparkSession, label), **aggregates)


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with releasing_scratch(spark):
        return write_table(compute(), path).frame


def pin_partitions(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that its partitioning and row order are stable across actions."""
    checkpoint_dir = get_checkpoint_dir(frame.sparkSession)
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    checkpointed_df = frame.checkpoint()
    _scratch_paths.get([]).append(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` and unpersist it on exit. Lost cache blocks are recomputed from lineage."""
    with default_settings(frame.sparkSession, _ADAPTIVE_CACHE_CONF):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
