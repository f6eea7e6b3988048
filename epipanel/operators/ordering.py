"""Top-k, deduplication and row numbering without moving a whole table or hot key to one task."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    rank,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from epipanel.functions.columns import column, quoted
from epipanel.functions.numeric import RANKING_DECIMALS, round_half_even
from epipanel.operators.joins import (
    MAX_SLICES,
    LookupTable,
    key_hash,
    split_hot_key_rows,
)
from epipanel.sources.scratch import pin_partitions

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def nulls_last(*values: Column) -> list[Column]:
    """Build ascending sort keys that put each value's nulls last."""
    return [key for value in values for key in (value.isNull(), value)]


def ranking_sort_keys(score_col: str, tie_breaker: str) -> list[Column]:
    """Build sort keys that rank by rounded score descending, nulls last, then ``tie_breaker``."""
    negated_score = -round_half_even(col(score_col), RANKING_DECIMALS)
    return [coalesce(negated_score, lit(math.inf)), col(tie_breaker)]


def top(
    frame: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order_by`` order, ranked from 1.

    Each task emits only its local top ``k`` rows, and only the final ``k`` are ranked.
    """
    entry = struct(struct(*order_by), struct(*map(quoted, frame.columns)).alias("row"))
    top_rows = (
        frame.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("best"))
    )
    return top_rows.select(posexplode("best")).select(
        (col("pos") + 1).alias(rank_col), "col.row.*"
    )


def top_k_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark limits groups to ``k`` rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return frame.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def keep_latest(
    frame: DataFrame, keys: Sequence[str], order_by: Column, count_as: str | None = None
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, optionally with the key's row count.

    Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    Null keys are treated as equal.
    """
    non_key_cols = [quoted(name) for name in frame.columns if name not in keys]
    # Spark uses sort-based aggregation for structs. A leading hash avoids most key comparisons.
    grouped = frame.withColumn("_order", order_by).groupBy(key_hash(keys), *keys)
    row = max_by(struct(*non_key_cols), "_order").alias("_row")
    latest = grouped.agg(row, count("*").alias("_n"))
    count_cols = [col("_n").alias(count_as)] if count_as else []
    return latest.select(
        *[x if x in keys else f"_row.{quoted(x)}" for x in frame.columns], *count_cols
    )


def distinct_within_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct rows, laid out so that ``keep_latest`` need not shuffle or sort them again.

    All rows of a key meet in one task, so hot keys must be set aside first.
    """
    partition_keys = [key_hash(keys), *keys]
    non_key_cols = [quoted(name) for name in frame.columns if name not in keys]
    window = Window.partitionBy(*partition_keys).orderBy(*non_key_cols)
    # Normalize -0.0 to 0.0, as ``distinct`` does.
    normalized_floats = {
        name: column(name) + 0
        for name, dtype in frame.dtypes
        if dtype in ("float", "double")
    }
    return (
        frame.withColumns(normalized_floats)
        .repartition(*keys)
        .sortWithinPartitions(*partition_keys, *non_key_cols)
        .withColumn("_is_copy", F.row_number().over(window) > rank().over(window))
        .filter(~col("_is_copy"))
        .drop("_is_copy")
    )


def add_global_row_number(
    frame: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort ``frame`` by ``order_by`` and add a zero-based global row number.

    Each range partition is numbered independently, offset by the row count of earlier partitions.
    """
    sorted_rows = pin_partitions(frame.orderBy(*order_by))
    sizes = dict(sorted_rows.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")
    local_index = monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return sorted_rows.select(
        (get(offset_array, spark_partition_id()) + local_index).alias(output_col), "*"
    )


def add_row_number_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Add each row's one-based ``position`` within its key, and its ``successor``.

    Rows are sorted by ``order_by`` ascending, nulls first. ``successor`` is a struct of the next
    row's ``order_by`` columns, null for a key's last row. Non-hot keys use a single window. The
    ``hot_keys`` from ``joins.find_hot_keys`` are range partitioned, numbered per partition and
    then adjusted across partition boundaries.
    """
    if not hot_keys:
        return _add_position_and_successor(frame, keys, order_by)

    non_hot_rows, hot_rows = split_hot_key_rows(frame, keys, hot_keys)
    n_partitions = min(sum(hot_keys.values()), MAX_SLICES)
    partitioned = hot_rows.repartitionByRange(n_partitions, *keys, *order_by)
    partitioned = pin_partitions(partitioned).withColumn("_range", spark_partition_id())
    range_keys = [*keys, "_range"]

    range_window = Window.partitionBy(*keys).orderBy("_range")
    boundaries = (
        partitioned.groupBy(*range_keys)
        .agg(count("*").alias("size"), F.min(struct(*order_by)).alias("head"))
        .select(
            *range_keys,
            (F.sum("size").over(range_window) - col("size")).alias("_before"),
            lead("head").over(range_window).alias("_next_head"),
        )
    )
    numbered_hot_rows = (
        LookupTable(boundaries, range_keys)
        .attach_to(_add_position_and_successor(partitioned, range_keys, order_by))
        .withColumn("position", col("position") + col("_before"))
        .withColumn("successor", coalesce("successor", "_next_head"))
        .drop("_range", "_before", "_next_head")
    )
    return _add_position_and_successor(non_hot_rows, keys, order_by).unionByName(
        numbered_hot_rows
    )


def _add_position_and_successor(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return frame.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "successor": lead(struct(*order_by)).over(window),
        }
    )
