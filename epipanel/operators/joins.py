"""Null-safe equi-joins that handle data skew by salting hot keys."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from epipanel.functions.columns import column, get_unique_column_name
from epipanel.functions.numeric import total
from epipanel.sources.scratch import materialize
from epipanel.sources.tables import create_small_dataframe

# A key is hot if it alone produces more rows than this.
ROWS_PER_TASK = 100_000
# The hashes of this many keys fit in a broadcast. Any further key accounts for under 1/250,000 of
# the work (400 MB of 100 TB) and is processed unsplit, like a non-hot key.
MAX_HOT_KEYS = 250_000
MAX_SLICES = 20_000
# High-cardinality keys are counted in this many hash buckets rather than individually.
KEY_BUCKETS = 4096
BROADCAST_BYTES = 32 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left key columns, in place."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_splitting_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a null-safe ``inner`` or ``left`` join, salting hot keys to spread them across tasks.

    Adaptive query execution sees only a join's input, so it misses a key whose few thousand rows
    per side fan out into millions. Here a narrow aggregation counts rows per key first, and each
    hot key gets a 2D salt grid. Left records are assigned a grid row and right records a grid
    column, then replicated along the other axis, so every pair matches in exactly one cell.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be split, not {how!r}")
    salt_grids = [
        (
            hash_value,
            *_salt_grid_shape(
                n_left, n_right, rows_per_task, split_right=how == "inner"
            ),
        )
        for hash_value, n_left, n_right in _find_hot_join_keys(
            left, right, keys, rows_per_task
        )
    ]
    if not salt_grids:
        return join_null_safe(left, right, keys, how)

    left = _salt_and_replicate(
        left, keys, salt_grids, pick=("_row", "_height"), repeat=("_column", "_width")
    )
    right = _salt_and_replicate(
        right, keys, salt_grids, pick=("_column", "_width"), repeat=("_row", "_height")
    )
    return join_null_safe(left, right, [*keys, "_row", "_column"], how).drop(
        "_row", "_column"
    )


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> dict[int, int]:
    """Map the ``key_hash`` of each hot key in ``frame`` to the number of tasks it needs."""
    key_counts = frame.groupBy(key_hash(keys)).count()
    hot_keys = _collect_hot_keys(key_counts, col("count"), rows_per_task)
    return {
        hash_value: _required_task_count(n_rows, rows_per_task)
        for hash_value, n_rows in hot_keys
    }


def in_hot_bucket(
    frame: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> Column:
    """Return a predicate for rows whose hash bucket contains a hot key of ``frame``.

    Unlike ``find_hot_keys``, this shuffles very little even if most keys are unique. Such keys
    spread evenly across buckets, so a hot key shows as its bucket's excess over the smallest one.
    """
    bucket = pmod(key_hash(keys), lit(KEY_BUCKETS))
    sizes = dict(frame.groupBy(bucket).count().collect())
    min_size = min(sizes.get(bucket_id, 0) for bucket_id in range(KEY_BUCKETS))
    return bucket.isin(
        [
            bucket_id
            for bucket_id, size in sizes.items()
            if size - min_size > rows_per_task
        ]
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A collision only causes a non-hot key to be treated as hot."""
    return xxhash64(*map(column, keys))


def split_hot_key_rows(
    frame: DataFrame, keys: Sequence[str], hot_hashes: Iterable[int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``frame`` into (non-hot, hot) rows by whether ``key_hash`` is in ``hot_hashes``."""
    hot_keys = broadcast(
        create_small_dataframe(frame.sparkSession, zip(hot_hashes), "_hash long")
    )
    is_hot = key_hash(keys) == hot_keys["_hash"]
    return frame.join(hot_keys, is_hot, "left_anti"), frame.join(
        hot_keys, is_hot, "left_semi"
    )


def gather_by(frame: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, exceeding the session's shuffle partitions if ``n_rows`` needs it."""
    shuffle_partitions = int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return frame.repartition(
        max(shuffle_partitions, _required_task_count(n_rows, ROWS_PER_TASK)), *keys
    )


class LookupTable:
    """A table with one row per key, such as group statistics, to be joined to a larger table.

    It is materialized once and its size is estimated. If small, it is broadcast to avoid shuffling
    the larger table; otherwise it is joined with hot keys salted.
    """

    def __init__(
        self,
        frame: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
        **aggregates: Column,
    ):
        n_bytes = F.sum(
            _estimate_size_bytes(struct(*map(column, frame.columns)), frame.schema)
        )
        materialized = materialize(frame, "lookup", n_bytes=n_bytes, **aggregates)
        self.keys = list(keys)
        self.table = materialized.frame
        self.observed = materialized.observed
        self.is_small = (materialized.observed["n_bytes"] or 0) <= broadcast_bytes

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Left join the lookup onto ``rows``. Its columns are null for unmatched keys."""
        if self.is_small:
            return join_null_safe(rows, broadcast(self.table), self.keys, "left")
        return join_splitting_hot_keys(rows, self.table, self.keys, "left")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` occur in ``right``, using a ``LookupTable``."""
    flag_col = get_unique_column_name(left, "is_wanted")
    flagged_keys = right.select(*keys).distinct().withColumn(flag_col, lit(True))
    return (
        LookupTable(flagged_keys, keys)
        .attach_to(left)
        .filter(col(flag_col))
        .drop(flag_col)
    )


def _find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
):
    def select_key_hashes(side: DataFrame, is_left: bool) -> DataFrame:
        return side.select(key_hash(keys).alias("hash"), lit(is_left).alias("is_left"))

    key_counts = (
        select_key_hashes(left, True)
        .union(select_key_hashes(right, False))
        .groupBy("hash")
        .agg(
            greatest(count_if("is_left"), lit(1)).alias("n_left"),
            greatest(count_if(~col("is_left")), lit(1)).alias("n_right"),
        )
    )
    return _collect_hot_keys(
        key_counts, col("n_left").cast("double") * col("n_right"), rows_per_task
    )


def _collect_hot_keys(key_counts: DataFrame, row_count: Column, rows_per_task: int):
    return (
        key_counts.filter(row_count > rows_per_task)
        .orderBy(row_count.desc())
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _required_task_count(n_rows: int, rows_per_task: int) -> int:
    return min(math.ceil(n_rows / rows_per_task), MAX_SLICES)


def _salt_grid_shape(
    n_left: int, n_right: int, rows_per_task: int, split_right: bool
) -> tuple[int, int]:
    """Return the salt grid's height and width, proportional to each side to minimize replication."""
    n_tasks = _required_task_count(n_left * n_right, rows_per_task)
    width = round(math.sqrt(n_tasks * n_right / n_left)) if split_right else 1
    width = min(max(width, 1), n_tasks)
    return math.ceil(n_tasks / width), width


def _salt_and_replicate(
    side: DataFrame,
    keys: Sequence[str],
    salt_grids: Sequence[tuple[int, int, int]],
    pick: tuple[str, str],
    repeat: tuple[str, str],
) -> DataFrame:
    """Salt each hot row on the ``pick`` axis and replicate it along the ``repeat`` axis.

    All other rows go straight to the shuffle with a salt of 0 on both axes.
    """
    (salt_col, n_salts_col), (replica_col, n_replicas_col) = pick, repeat
    grid_shapes = create_small_dataframe(
        side.sparkSession, salt_grids, "_hash long, _height int, _width int"
    )
    is_hot = key_hash(keys) == col("_hash")
    # Assign salts round-robin to spread even identical rows. As in Spark's own round-robin
    # shuffle, rows are sorted by content first so that a retried task assigns the same salts.
    row_index = monotonically_increasing_id() + spark_partition_id()
    salted_rows = (
        side.join(broadcast(grid_shapes), is_hot)
        .sortWithinPartitions(xxhash64(*map(column, side.columns)))
        .withColumn(salt_col, pmod(row_index, col(n_salts_col)).cast("int"))
        .withColumn(replica_col, explode(sequence(lit(0), col(n_replicas_col) - 1)))
        .drop(*grid_shapes.columns)
    )
    non_hot_rows = side.join(broadcast(grid_shapes), is_hot, "left_anti")
    return non_hot_rows.withColumns(
        {salt_col: lit(0), replica_col: lit(0)}
    ).unionByName(salted_rows)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a broadcast hash table, erring on the high side."""
    if isinstance(data_type, StructType):
        return 32 + total(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return 16 + 2 * coalesce(octet_length(value), lit(0)).cast("long")
    return lit(16)
