"""Test helpers for comparing results and running the queries' reference SQL."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

NAN = float("nan")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [_sort_key(v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-8,
    rounding_step: float = 0.0,
) -> None:
    """Assert that rows match in any order, including duplicates, with floats within ``tolerance``.

    For rounded values, summation order can change which way a tie rounds. Up to one row in fifty
    may therefore differ by ``rounding_step``.
    """
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    assert len(actual) == len(expected)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _are_rows_close(a, b, tolerance)
    ]
    failures = [
        (a, b)
        for a, b in mismatches
        if not _are_rows_close(a, b, tolerance, rounding_step)
    ]
    assert failures[:3] == []
    assert len(mismatches) <= math.ceil(len(actual) / 50), mismatches[:3]


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: Path, **tolerances: float
) -> None:
    """Assert that ``df`` matches the column names, types and rows of ``sql`` run in DuckDB."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_same_rows(df, result.fetchall(), **tolerances)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_for_comparison(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error cannot reorder them."""
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        rows, key=lambda row: [_sort_key(row[col_idx]) for col_idx in column_order]
    )


def _sort_key(value) -> tuple:
    if value is None or value != value:
        return (0 if value is None else 2, 0)
    return (1, round(value, 7) if isinstance(value, float) else value)


def _are_rows_close(
    left: tuple, right: tuple, tolerance: float, extra_abs_tol: float = 0.0
) -> bool:
    def are_values_close(a, b) -> bool:
        if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
            return a == b
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance + extra_abs_tol
        )

    return len(left) == len(right) and all(map(are_values_close, left, right))
