"""Tests for skew-handling operators, with thresholds lowered so small inputs have hot keys."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from epipanel.operators import joins, ordering, quantiles
from epipanel.operators.quantiles import (
    exact_quantiles,
    continuous_quantile_position,
    discrete_quantile_position,
)
from epipanel.sources.tables import create_small_dataframe
from tests.samples import write_parquet_file
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_keyed_rows(counts):
    return [(key, i) for key, count in counts.items() for i in range(count)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_returns_each_pair_once(spark, how):
    left = make_keyed_rows(
        {"both": 40, None: 30, "left": 60, "right": 1, "alone": 50, "cold": 2}
    )
    left += [("both", 0)] * 5
    right = make_keyed_rows(
        {"both": 25, None: 3, "left": 1, "right": 70, "other": 50, "cold": 2}
    )
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    if how == "left":
        expected += [(key, a, None) for key, a in left if key == "alone"]

    left_df = create_small_dataframe(spark, left, "key string, a int")
    right_df = create_small_dataframe(spark, right, "key string, b int")
    joined_df = joins.join_splitting_hot_keys(
        left_df, right_df, ["key"], how, rows_per_task=20
    )
    assert joined_df.columns == ["key", "a", "b"]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(
    "values", [range(300), [0] * 300], ids=["distinct rows", "copies"]
)
def test_skew_join_distributes_hot_key_from_single_file_across_partitions(
    spark, tmp_path, values
):
    path = write_parquet_file(
        tmp_path / "rows.parquet", [("hot", n) for n in values], "key string, value int"
    )
    df = spark.read.parquet(path)
    left_df = df.toDF("key", "a")
    right_df = df.toDF("key", "b")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.join_splitting_hot_keys(
            left_df, right_df, ["key"], rows_per_task=500
        )
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 90_000 and max(sizes) < 90_000 / 4


def test_skew_join_sorts_only_hot_rows_before_shuffle(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "rows.parquet",
        make_keyed_rows({"hot": 50, "cold": 2}),
        "key string, value int",
    )
    df = spark.read.parquet(path)
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.join_splitting_hot_keys(
            df, df.toDF("key", "b"), ["key"], "inner", 500
        )
        join_sides = get_executed_plan(joined_df).split("Union")[1:]
    branches = [side.partition("FileScan") for side in join_sides]
    assert [("Sort" in cold, "Sort" in hot) for cold, _, hot in branches] == [
        (False, True)
    ] * 2


def test_skew_join_splits_thousands_of_hot_keys(spark):
    df = spark.range(15_000).selectExpr("id % 5000 AS key", "id AS a")
    assert Counter(joins.find_hot_keys(df, ["key"], rows_per_task=2).values()) == {
        2: 5_000
    }
    joined_df = joins.join_splitting_hot_keys(
        df, df.toDF("key", "b"), ["key"], rows_per_task=2
    )
    expected = [
        (a % 5_000, a, b)
        for a in range(15_000)
        for b in range(a % 5_000, 15_000, 5_000)
    ]
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected)


def test_hot_bucket_detection_uses_excess_rows_not_table_size(spark):
    df = spark.range(2_000_000).selectExpr("if(id < 1000, NULL, id) AS key")
    hot_df = df.filter(joins.in_hot_bucket(df, ["key"], rows_per_task=300))
    assert hot_df.filter("key IS NULL").count() == 1000 and hot_df.count() < 2000


def test_gather_by_scales_partitions_with_row_count(spark):
    df = spark.range(10)
    row_counts = [10, 20 * joins.ROWS_PER_TASK]
    assert [
        joins.gather_by(df, ["id"], n).rdd.getNumPartitions() for n in row_counts
    ] == [8, 20]


def test_lookup_size_includes_binary_and_nested_values(spark):
    lookup_df = spark.range(1).selectExpr(
        "id", "struct(binary(repeat('x', 1000)) AS blob) AS nested"
    )
    assert not joins.LookupTable(lookup_df, ["id"], broadcast_bytes=1000).is_small


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = create_small_dataframe(
        spark, make_keyed_rows({"a": 3, None: 2, "unknown": 1}), "key string, n int"
    )
    lookup_df = create_small_dataframe(
        spark, [("a", "x" * 1000), (None, "y")], "key string, note string"
    )
    small = joins.LookupTable(lookup_df, ["key"])
    large = joins.LookupTable(lookup_df, ["key"], broadcast_bytes=1000)
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert "BroadcastHashJoin" in get_executed_plan(small.attach_to(df))
        assert "Broadcast" not in get_executed_plan(large.attach_to(df))
    assert collect_sorted_rows(small.attach_to(df)) == collect_sorted_rows(
        large.attach_to(df)
    )
    assert Counter(row.note for row in large.attach_to(df).collect()) == {
        "x" * 1000: 3,
        "y": 2,
        None: 1,
    }


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(0).sample(range(5000), 5000)
    df = create_small_dataframe(
        spark, [(value,) for value in values], "value long"
    ).repartition(3)
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        numbered_df = ordering.add_global_row_number(df, [desc("value")], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (n, 4999 - n) for n in range(5000)
    ]


def test_row_number_per_key_handles_split_hot_keys(spark):
    rng = random.Random(0)
    rows = make_keyed_rows({"hot": 300, "warm": 45, "cold": 3, None: 60})
    rows = [(key, rng.choice([None, 1, 1, 1, 2]), row_id) for key, row_id in rows]
    df = create_small_dataframe(spark, rows, "key string, day int, id int").repartition(
        3
    )
    hot_keys = joins.find_hot_keys(df, ["key"], rows_per_task=20)
    assert sorted(hot_keys.values()) == [3, 3, 15]

    expected = []
    for key in {row[0] for row in rows}:
        ordered = sorted(
            (row[1:] for row in rows if row[0] == key), key=lambda t: (t[0] or 0, t[1])
        )
        expected += [
            (key, *current, row_number, successor and successor[1])
            for row_number, (current, successor) in enumerate(
                zip(ordered, [*ordered[1:], None]), start=1
            )
        ]
    numbered_df = ordering.add_row_number_per_key(df, ["key"], ["day", "id"], hot_keys)
    assert_same_rows(numbered_df.withColumn("successor", col("successor.id")), expected)


@pytest.mark.parametrize(
    "max_candidates", [500_000, 1], ids=["one pass", "three passes"]
)
def test_quantiles_are_exact(spark, max_candidates):
    rng = np.random.default_rng(0)
    groups = {
        "skewed": rng.lognormal(0, 6, 40_000),
        "tied": rng.integers(0, 4, 9_000).astype(float),
        "two halves": np.repeat([-1.0, 1e9], 3_000),
        "spike": np.append(np.zeros(7_000), rng.normal(size=7_001)),
        "single": np.array([3.5]),
        None: np.arange(10.0),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_dataframe(
        spark, [*rows, ("void", None)], "name string, value double"
    ).repartition(5)
    probabilities = [0.0, 0.25, 0.5, 0.7499, 1.0]
    deciles = [3, 7]
    positions = {
        f"q{i}": continuous_quantile_position(p) for i, p in enumerate(probabilities)
    }
    positions |= {f"d{k}": discrete_quantile_position(k, 10) for k in deciles}

    expected = [("void", 0, *[None] * len(positions))]
    for name, values in groups.items():
        discrete_quantiles = [
            np.sort(values)[-(-k * len(values) // 10) - 1] for k in deciles
        ]
        expected.append(
            (
                name,
                len(values),
                *np.quantile(values, probabilities),
                *discrete_quantiles,
            )
        )
    actual_df = exact_quantiles(
        df, ["name"], "value", positions, max_candidates=max_candidates
    )
    assert_same_rows(actual_df, expected, tolerance=1e-11)


def test_quantile_outside_bracket_raises_instead_of_approximating(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SKETCH_ACCURACY", 3)
    df = spark.range(100_000).selectExpr(
        "id div 100000 AS name", "double(hash(id)) AS value"
    )
    with pytest.raises(Exception, match="outside its bracket"):
        exact_quantiles(
            df, ["name"], "value", {"median": continuous_quantile_position(0.5)}
        ).collect()
