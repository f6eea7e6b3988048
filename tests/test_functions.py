import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, transform, unix_micros

from epipanel.functions import aggregates, numeric, text
from epipanel.sources.tables import create_small_dataframe


def apply(spark, column_fn, values, dtype="string"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid_cases = {" 1.5 ": 1.5, "1e1": 10, "+.5": 0.5, "-2.": -2, "2.168E+01": 21.68}
    invalid_inputs = [
        "",
        "x",
        "NaN",
        "inf",
        "1.5d",
        "12,5",
        "0x10",
        "1e",
        ".",
        "٣",
        None,
    ]
    invalid_inputs += ["1 2", "1\n", "\t1"]
    assert apply(spark, numeric.parse_number, valid_cases) == list(valid_cases.values())
    assert set(apply(spark, numeric.parse_number, invalid_inputs)) == {None}


def test_integers_parse_without_precision_loss(spark):
    valid_cases = {
        "2000": 2000,
        " 2000.0 ": 2000,
        "2e3": 2000,
        "-0.0": 0,
        "0e99": 0,
        "+7": 7,
    }
    valid_cases |= {str(n): n for n in (2**53 + 1, 2**63 - 1, -(2**63))}
    fractional_or_overflow = [
        "2000.5",
        "2000.0000000000000001",
        "1e-30",
        str(2**63),
        "1e999",
    ]
    assert apply(spark, numeric.parse_whole_number, valid_cases) == list(
        valid_cases.values()
    )
    assert all(apply(spark, numeric.is_fractional, fractional_or_overflow))
    assert not any(
        apply(spark, numeric.is_fractional, [*valid_cases, "2019/20", "", None])
    )


def test_rounding_matches_numpy(spark):
    values = [0.125, 1.015, -0.001, *(np.arange(2000) / 200 + 0.005).tolist()]
    rounded = apply(
        spark, lambda value: numeric.round_half_even(value, 2), values, "double"
    )
    assert rounded == np.round(values, 2).tolist()
    assert rounded[:2] == [0.12, 1.01] and str(rounded[2]) == "0.0"


def test_parse_iso_timestamp_requires_utc_offset(spark):
    def to_epoch_seconds(value):
        return unix_micros(text.parse_iso_timestamp(value)) / 1e6

    valid_inputs = [
        "1970-01-01T00:00:01Z",
        "1970-01-01T01:00:00.250+01:00",
        "1970-01-01T00:00:00-05:00",
    ]
    invalid_inputs = [
        "1970-01-01T00:00:00",
        "1970-01-01",
        "2025-13-01T00:00:00Z",
        "unknown",
        "now",
        None,
    ]
    assert apply(spark, to_epoch_seconds, valid_inputs) == [1, 0.25, 18000]
    assert set(apply(spark, to_epoch_seconds, invalid_inputs)) == {None}


def split_csv(content):
    return transform(text.split_csv_records(content), text.csv_fields)


def test_csv_round_trip(spark):
    rng = random.Random(1)

    def make_random_field():
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", " ", "a", "é", "\\", "$1"], k=3)
        )

    tables, csv_strings = [], []
    for _ in range(200):
        table = [
            [rng.choice(["", make_random_field()]) for _ in range(3)] for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        tables.append(table)
        csv_strings.append(buffer.getvalue())
    assert apply(spark, split_csv, csv_strings) == tables


def test_csv_handles_blank_lines_unescaped_quotes_and_long_fields(spark):
    long_field = '"' + 'x""' * 50_000 + '"'
    parsed = apply(
        spark, split_csv, ['\na,b\r\n\r\n  \n,\n5" pipe,c\nd', long_field, "", None]
    )
    assert parsed == [
        [["a", "b"], ["", ""], ['5" pipe', "c"], ["d"]],
        [['x"' * 50_000]],
        [],
        None,
    ]


def test_constant_column_aggregates_are_exact_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=7).selectExpr(
        "id", "double(id) AS y", "0.1D AS x"
    )
    row = df.agg(
        aggregates.mean("x"),
        aggregates.population_std("x"),
        aggregates.slope("x", "id", 5),
        aggregates.pearson("x", "y"),
    ).first()
    assert tuple(row) == (0.1, 0.0, 0.0, None)


def test_weighted_comoment_is_numerically_stable_with_large_means(spark):
    rng = np.random.default_rng(0)
    x, y = 1e7 + rng.normal(size=(2, 50))
    weights = rng.integers(1, 100, 50)
    df = create_small_dataframe(spark, zip(x, y, weights), "x double, y double, w long")
    expected = np.cov(x, y, fweights=weights, ddof=0)[0, 1] * weights.sum()
    actual = df.agg(aggregates.weighted_comoment("x", "y", "w")).first()[0]
    assert actual == pytest.approx(expected, rel=1e-6)
