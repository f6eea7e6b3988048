"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Growing from n to m shards moves a fraction 1 - n/m of the keys, all into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from epipanel.functions.columns import column, get_unique_column_name
from epipanel.llm.batches import columns_except
from epipanel.operators.joins import LookupTable
from epipanel.operators.ordering import add_global_row_number
from epipanel.sources.tables import WrittenTable, write_table

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Each key takes about ln(n_shards) iterations."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active):
        states = states * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shards = (shards[active] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active = active[in_range]
        states = states[in_range]
        shards[active] = next_shards[in_range]
    return shards


def compute_shard_id(
    docs: DataFrame, n_shards: int, key_column: str = "doc_id"
) -> Column:
    """Return a column with the shard id of each row of ``docs``, from 0 to ``n_shards`` - 1.

    Integer keys are used directly, so other systems can compute the same shard. Other key types are
    first hashed with ``xxhash64``. Equal keys share a shard, and null keys go to shard 0.
    """
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"There cannot be {n_shards} shards")

    def hash_keys(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), n_shards))

    key = column(key_column)
    if not isinstance(docs.select(key).schema[0].dataType, IntegralType):
        key = when(key.isNotNull(), xxhash64(key))
    return arrow_udf(hash_keys, "int")(key.cast("long"))


def assign_shards(
    docs: DataFrame, n_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based row number by key within the shard.

    Null keys sort first, and rows with equal keys get consecutive slots. Other columns do not
    affect the assignment, and empty input gives empty output. Existing ``shard`` and ``slot``
    columns are replaced. Numbering is distributed across tasks, even within one shard or key.
    """
    sort_column = get_unique_column_name(docs, "origin")
    offset_column = get_unique_column_name(docs, "first_slot")
    sharded = docs.select(
        *columns_except(docs, ["shard", "slot"]),
        compute_shard_id(docs, n_shards, key_column).alias("shard"),
        struct(column(key_column), spark_partition_id()).alias(sort_column),
    )
    numbered = add_global_row_number(sharded, [col("shard"), col(sort_column)], "slot")
    shard_offsets = LookupTable(
        numbered.groupBy("shard").agg(F.min("slot").alias(offset_column)), ["shard"]
    )
    slot = (col("slot") - col(offset_column)).alias("slot")
    return shard_offsets.attach_to(numbered).select(
        *columns_except(sharded, [sort_column]), slot
    )


def find_rows_to_reshard(
    docs: DataFrame, n_shards: int, new_n_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_counts = {"shard": n_shards, "new_shard": new_n_shards}
    sharded = docs.withColumns(
        {
            name: compute_shard_id(docs, n, key_column)
            for name, n in shard_counts.items()
        }
    )
    return sharded.filter("shard != new_shard")


def write_shards(
    docs: DataFrame, path: str, n_shards: int, key_column: str = "doc_id"
) -> WrittenTable:
    """Write ``docs`` as Parquet partitioned by ``shard``, splitting large shards across files."""
    sharded = docs.withColumn("shard", compute_shard_id(docs, n_shards, key_column))
    return write_table(sharded.hint("rebalance", "shard"), path, partition_by=["shard"])
