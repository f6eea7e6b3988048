import numpy as np
import pyarrow.parquet as pq
import pytest

from epipanel import DIABETES_OBESITY as STUDY
from epipanel.errors import DataError
from epipanel.operators import lags
from epipanel.operators.scaling import Scaler, rounded_parameters
from epipanel.plans import features
from tests.samples import (
    CORE_SCHEMA,
    SAMPLE_PANEL,
    PANEL_SCHEMA,
    core,
    write_parquet_file,
    make_random_panel,
)
from tests.support import NAN, assert_same_rows, collect_sorted_rows, session_settings

NULL_COUNTRY_ROWS = [(None, 2000, 1.0, 1.0), (None, 2001, 1.0, 2.0)]


def test_row_lags_span_year_gaps_but_not_entities(spark):
    lagged_df = lags.add_feature_lags(
        core(spark, SAMPLE_PANEL[::-1] + NULL_COUNTRY_ROWS)
    )
    lags_by_key = {(row[0], row[1]): row[4:] for row in collect_sorted_rows(lagged_df)}
    assert lags_by_key["BBB", 2000] == (None, None, None)
    assert lags_by_key["BBB", 2003] == (29.0, 30.0, None)
    assert lags_by_key["CCC", 2003] == (21.0, 20.0, None)
    assert lags_by_key[None, 2001] == (None, None, None)


def test_calendar_lags_differ_only_after_a_gap(spark):
    lagged_df = lags.calendar_lags(core(spark, SAMPLE_PANEL + NULL_COUNTRY_ROWS))
    assert lagged_df.count() == len(SAMPLE_PANEL)
    assert collect_sorted_rows(lagged_df.where("differs").drop("differs")) == [
        ("BBB", 2003, 31.0, None, 29.0, 30.0),
        ("BBB", 2004, 27.0, 31.0, None, 29.0),
        ("BBB", 2005, 28.0, 27.0, 31.0, None),
    ]


MISSING_VALUE_ROWS = [
    ("A", 2000, None, 1.0),
    ("A", 2001, 2.0, NAN),
    ("A", 2004, 8.0, 5.0),
    ("A", 2006, 9.0, None),
]


def test_finds_gaps_between_observed_years(spark):
    gaps_df = lags.find_gaps(
        core(spark, [*MISSING_VALUE_ROWS, ("B", 1990, 1.0, 1.0), *NULL_COUNTRY_ROWS])
    )
    assert collect_sorted_rows(gaps_df) == [("A", 2002, 2003, 2), ("A", 2005, 2005, 1)]


def test_fill_gaps_interpolates_only_interior_gaps_and_is_idempotent(spark):
    filled_df = lags.fill_gaps(core(spark, MISSING_VALUE_ROWS + NULL_COUNTRY_ROWS))
    expected = [
        ("A", 2000, None, 1.0, False, False, False),
        ("A", 2001, 2.0, 2.0, False, False, True),
        ("A", 2002, 4.0, 3.0, True, True, True),
        ("A", 2003, 6.0, 4.0, True, True, True),
        ("A", 2004, 8.0, 5.0, False, False, False),
        ("A", 2005, 8.5, None, True, True, False),
        ("A", 2006, 9.0, None, False, False, False),
    ]
    assert_same_rows(filled_df, expected)
    assert_same_rows(
        lags.fill_gaps(filled_df).select(*STUDY.core), [row[:4] for row in expected]
    )


def test_build_features_standardizes_columns_and_saves_scaler(spark, tmp_path):
    clean_path = write_parquet_file(
        tmp_path / "clean.parquet",
        [*SAMPLE_PANEL, ("AAA", None, 99.0, 99.0)],
        CORE_SCHEMA,
    )
    output_path = str(tmp_path / "features.parquet")
    result = features.build_features(spark, clean_path, output_path)
    assert (
        result.features.n_rows,
        result.features.n_columns,
        result.undated.n_rows,
    ) == (24, 12, 1)

    scaled_pdf = result.features.frame.toPandas().filter(like="_scaled")
    assert np.allclose(scaled_pdf.mean(), 0) and np.allclose(scaled_pdf.std(ddof=0), 1)
    assert Scaler.load(spark, features.scaler_path(output_path)) == result.scaler
    assert Scaler.behind(spark.read.parquet(output_path)) == result.scaler
    assert collect_sorted_rows(
        rounded_parameters(spark.read.parquet(features.scaler_path(output_path)))
    ) == [
        ("feature_obesity", 23, 25.695652, 9.835317),
        ("obesity_lag_1y", 19, 24.684211, 9.771347),
        ("obesity_lag_2y", 15, 23.466667, 9.386989),
        ("obesity_lag_3y", 11, 22.181818, 9.252205),
        ("target_diabetes", 22, 11.559091, 5.930327),
    ]
    with pytest.raises(DataError, match="1 rows have no year"):
        features.build_features(spark, clean_path, output_path, strict=True)


def test_constant_and_all_null_columns_are_not_scaled(spark, tmp_path):
    rows = [("A", 2000, 0.1, 1.0), ("A", 2001, 0.1, 2.0), ("A", 2002, 0.1, 4.0)]
    output_path = str(tmp_path / "features")
    clean_path = write_parquet_file(tmp_path / "clean.parquet", rows, CORE_SCHEMA)
    result = features.build_features(spark, clean_path, output_path)
    assert result.scaler.skipped == [
        "target_diabetes",
        "obesity_lag_2y",
        "obesity_lag_3y",
    ]
    assert result.features.frame.columns[7:] == [
        "feature_obesity_scaled",
        "obesity_lag_1y_scaled",
    ]

    full_schema_df = features.read_features(spark, output_path)
    assert len(full_schema_df.columns) == 12
    assert (
        collect_sorted_rows(full_schema_df, "target_diabetes_scaled") == [(None,)] * 3
    )


def test_output_is_globally_sorted_across_files(spark, tmp_path):
    rows = [*make_random_panel(), ("é", 2000, *[None] * 5), ("a", 2000, *[None] * 5)]
    clean_path = write_parquet_file(tmp_path / "clean.parquet", rows, PANEL_SCHEMA)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tables = features.sort_core(spark, clean_path, str(tmp_path / "sorted"))

    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    written_rows = [
        tuple(row.values())[:3]
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    expected_keys = sorted(
        (row[:2] for row in rows if row[1]), key=lambda key: (key[0] is None, key)
    )
    assert len(files) > 1 and tables.refused.n_rows == 1
    assert written_rows == [
        (row_idx, *key) for row_idx, key in enumerate(expected_keys)
    ]
