from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from epipanel.operators import correlation, indicators
from epipanel.sources.tables import create_small_dataframe
from tests.samples import DIABETES, OBESITY, observations, record
from tests.support import (
    NAN,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)

CATALOG_SCHEMA = "indicator_code string, label string, unit string"
CELL_SCHEMA = "indicator_code string, country_code string, year long, value double"
SERIES_KEYS = ["country_code", "indicator_code"]


def test_latest_observations_rank_by_timestamp_then_highest_id(spark):
    records = [
        record("A", 2000, 1.0, Id=1, Date="2025-01-01T23:00:00-05:00"),
        record("A", 2000, 2.0, Id=2, Date="2025-01-02T03:59:59.999Z"),
        record("A", 2000, 3.0, Id=3, Date="unknown"),
        record(None, None, 4.0, Id=4, Date="2025-01-01T01:00:00+01:00"),
        record(None, None, None, Id=5, Date="2025-01-01T00:00:00.000Z"),
    ]
    latest_df = indicators.latest_observations(observations(spark, records * 2))
    assert collect_sorted_rows(latest_df, "Id", "NumericValue", "n_versions") == [
        (1, 1.0, 3),
        (5, None, 2),
    ]


@pytest.mark.parametrize(
    "rows_per_task", [100, 4, 0], ids=["ordinary", "one hot", "all hot"]
)
def test_edge_cases_deduplicate_identically_for_regular_and_hot_keys(
    spark, rows_per_task
):
    # Synthetic edge cases: blank keys, unparseable dates, and conflicting records with the same ID.
    records = [
        record("A", 2000, 1.0, Id=1, Date="2025-01-01T00:00:00Z"),
        record("A", 2000, 2.0, Id=1, Date="2025-01-02T00:00:00Z"),
        record("A", 2000, NAN, Id=2, Date=""),
        record("A", 2000, 3.0, Id=3, Dim2="", Low=-0.0),
        record("A", 2000, 4.0, Id=4, Dim3=""),
        record(None, None, 5.0, Id=5, Dim1=None, Date="soon"),
        record(None, None, None, Id=6, Dim1=None),
    ]
    observations_df = observations(spark, records * 2).repartition(3)
    latest_df = indicators.latest_observations(observations_df, rows_per_task)
    actual = collect_sorted_rows(latest_df, "Id", "NumericValue", "n_versions")
    assert actual == [(1, 2.0, 3), (3, 3.0, 1), (4, 4.0, 1), (6, None, 2)]
    assert str(latest_df.where("Id = 3").first().Low) == "0.0"
    assert (
        collect_sorted_rows(
            indicators.latest_observations(observations_df.limit(0), rows_per_task)
        )
        == []
    )


def test_hot_key_is_reduced_before_repartitioning(spark, monkeypatch):
    captured_rows = []
    original_distinct = indicators.distinct_within_keys

    def spy_distinct(df, keys):
        captured_rows.extend(collect_sorted_rows(df, "SpatialDim"))
        return original_distinct(df, keys)

    monkeypatch.setattr(indicators, "distinct_within_keys", spy_distinct)
    records = [record("HOT", 2000, 1.0)] * 50 + [record("COLD", 2000, 2.0)] * 2
    latest_df = indicators.latest_observations(
        observations(spark, records), rows_per_task=20
    )
    assert collect_sorted_rows(latest_df, "SpatialDim", "Id", "n_versions") == [
        ("COLD", 51, 2),
        ("HOT", 49, 50),
    ]
    assert captured_rows == [("COLD",)] * 2


def test_quality_report_includes_uncataloged_and_empty_indicators(spark):
    records = [
        record("A", 1900, 101.0),
        record("A", 1900, NAN),
        record(None, None, 1.0),
        record("A", 2000, 500.0, IndicatorCode="NEW"),
    ]
    catalog_rows = [(DIABETES, "diabetes", "percent"), ("SILENT", "silent", "percent")]
    catalog_df = create_small_dataframe(spark, catalog_rows, CATALOG_SCHEMA)
    assert collect_sorted_rows(
        indicators.assess_indicator_quality(observations(spark, records), catalog_df)
    ) == [
        (DIABETES, "diabetes", 3, 1, 1900, 1900, 1, 1, 2, 2),
        ("NEW", None, 1, 1, 2000, 2000, 0, 0, 0, 0),
        ("SILENT", "silent", 0, 0, None, None, 0, 0, 0, 0),
    ]


def test_constant_indicator_has_null_z_score_regardless_of_duplicates(spark):
    records = [record("A", 2000 + n, 0.1) for n in range(1, 8) for _ in range(n)]
    cells_df = indicators.aggregate_indicator_cells(observations(spark, records))
    features_df = indicators.build_cell_lag_features(cells_df)
    assert (
        collect_sorted_rows(features_df, "value", "value_scaled") == [(0.1, None)] * 7
    )


@pytest.mark.parametrize(
    "by", [(), SERIES_KEYS, ["country_code"]], ids=["plain", "series", "country"]
)
def test_edge_cases_aggregate_identically_for_every_partitioning(spark, by):
    # Synthetic edge cases: invalid records, a blank code, extreme years and a skewed series.
    invalid_records = [
        record(None, 2000, 1.0),
        record("A", None, 1.0),
        record("A", 2000, 1.0, Dim1=None),
    ]
    invalid_records += [record("A", 2000, None), record("A", 2002, NAN)]
    records = [record("A", 2000, 1.0, Id=-1)] * 2 + [record("A", 2000, 4.0)]
    records += [record("A", 2001, 0.1)] * 3 + [
        record("A", 2001, 7.0, IndicatorCode=OBESITY)
    ]
    records += [record("HOT", 2000 + n % 2, float(n)) for n in range(300)]
    single_record_cells = [("", -(2**63), 5.0), ("", 2**63 - 1, 5.0)]
    single_record_cells += [
        (code, year, 6.0) for code in ("a", "A ", "B") for year in range(1975, 2025)
    ]
    records += [record(*cell) for cell in single_record_cells]
    means = [
        ("A", 2000, 2.0),
        ("A", 2001, 0.1),
        ("HOT", 2000, 149.0),
        ("HOT", 2001, 150.0),
    ]
    expected = [
        (OBESITY, "A", 2001, 7.0),
        *[(DIABETES, *cell) for cell in means + single_record_cells],
    ]

    cells_df = indicators.aggregate_indicator_cells(
        observations(spark, records + invalid_records), by=by
    )
    assert ("Window" in get_executed_plan(cells_df)) == bool(by)
    assert collect_sorted_rows(cells_df) == sorted(expected)
    for input_records in (invalid_records, []):
        assert (
            collect_sorted_rows(
                indicators.aggregate_indicator_cells(
                    observations(spark, input_records), by=by
                )
            )
            == []
        )


def test_skewed_series_is_preaggregated_before_repartitioning(spark, monkeypatch):
    captured_rows = []
    original_gather_by = indicators.gather_by

    def spy_gather_by(df, *args):
        captured_rows.extend(collect_sorted_rows(df, "country_code"))
        return original_gather_by(df, *args)

    monkeypatch.setattr(indicators, "gather_by", spy_gather_by)
    records = [record("HOT", 2000, 1.0)] * 1000 + [
        record(f"C{n}", 2000, 1.0) for n in range(200)
    ]
    assert (
        indicators.aggregate_indicator_cells(
            observations(spark, records), by=SERIES_KEYS
        ).count()
        == 201
    )
    assert captured_rows.count(("HOT",)) == 1


def test_skips_repartition_when_most_cells_have_multiple_records(spark):
    observations_df = observations(
        spark, [record("A", 2000 + n % 5, 1.0) for n in range(15)]
    )
    assert "REPARTITION" not in get_executed_plan(
        indicators.aggregate_indicator_cells(observations_df, by=SERIES_KEYS)
    )


def test_wide_panel_uses_lowest_indicator_code_per_label(spark):
    records = [
        record("A", 2000, 1.0),
        record("A", 2000, 3.0),
        record("A", 2001, NAN),
        record("B", 2000, 9.0, IndicatorCode="Z"),
    ]
    catalog_rows = [
        (DIABETES, "first", "x"),
        ("Z", "first", "x"),
        (OBESITY, "second", "x"),
    ]
    catalog_df = create_small_dataframe(spark, catalog_rows, CATALOG_SCHEMA)
    wide_df = indicators.build_wide_panel(
        observations(spark, records), catalog_df, ["first", "second", "none"]
    )
    assert collect_sorted_rows(wide_df) == [("A", 2000, 2.0, None, None, 1)]


@pytest.fixture(scope="module")
def cells():
    """Generate sparse cells. FLAT is constant, LEVEL is constant per country, and RARE has one cell."""
    rng = np.random.default_rng(0)
    rows = [("RARE", "C0", 2003, 1.0)]
    for country in range(12):
        for year in range(2000, 2012):
            signal = rng.normal()
            values = {DIABETES: signal, "big": 1e6 + signal + rng.normal(), "FLAT": 0.1}
            values |= {"LEVEL": 0.1 * country, "é": rng.normal()}
            sampled_values = [item for item in values.items() if rng.random() < 0.8]
            rows += [
                (code, f"C{country}", year, value) for code, value in sampled_values
            ]
    return pd.DataFrame(rows, columns=["code", "country", "year", "value"])


def compute_correlation(x, y):
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 1e-12 and np.ptp(y) > 1e-12 else None


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_indicator_correlations_match_a_self_join(spark, cells, batch_size):
    wide_pdf = cells.pivot(index=["country", "year"], columns="code", values="value")
    complete_rows_by_pair = {
        pair: wide_pdf[list(pair)].dropna()
        for pair in combinations(sorted(wide_pdf), 2)
    }
    expected = [
        (*pair, len(rows), compute_correlation(*rows.values.T))
        for pair, rows in complete_rows_by_pair.items()
        if len(rows)
    ]
    cells_df = create_small_dataframe(spark, cells.itertuples(index=False), CELL_SCHEMA)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        assert_same_rows(correlation.indicator_correlations(cells_df), expected)


def test_predictor_screen_matches_a_join_per_lag(spark, cells):
    targets_pdf = cells[cells.code == DIABETES]
    expected = []
    for lag in range(6):
        lagged_pdf = cells[cells.code != DIABETES].assign(year=cells.year + lag)
        for code, pairs in lagged_pdf.merge(
            targets_pdf, on=["country", "year"]
        ).groupby("code_x"):
            paired_values = pairs[["value_x", "value_y"]]
            demeaned = paired_values - paired_values.groupby(pairs.country).transform(
                "mean"
            )
            correlations = compute_correlation(
                *paired_values.values.T
            ), compute_correlation(*demeaned.values.T)
            expected.append((code, lag, len(pairs), *correlations))
    cells_df = create_small_dataframe(spark, cells.itertuples(index=False), CELL_SCHEMA)
    assert_same_rows(correlation.screen_lagged_predictors(cells_df), expected)


def test_predictor_screen_is_unchanged_when_partitioned_by_country(spark, cells):
    # Synthetic edge cases: duplicates, revisions, a skewed target series and invalid records.
    rows = enumerate(cells.itertuples(index=False))
    records = [record(*cell, IndicatorCode=code, Id=-n) for n, (code, *cell) in rows]
    records += records[::7] + [record("C1", 2005, float(n)) for n in range(150)]
    records += [
        record("C2", 2004, 3.0),
        record(None, 2004, 1.0),
        record("C2", None, 1.0),
    ]
    records += [record("C3", 2004, NAN), record("C3", 2005, None)]
    observations_df = observations(spark, records)
    repartitioned_df = indicators.aggregate_indicator_cells(
        observations_df, by=["country_code"]
    )
    assert "REPARTITION" in get_executed_plan(repartitioned_df)
    assert_same_rows(
        correlation.screen_lagged_predictors(repartitioned_df),
        correlation.screen_lagged_predictors(
            indicators.aggregate_indicator_cells(observations_df)
        ),
    )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    observations_df = spark.range(120_000, numPartitions=1).selectExpr(
        "if(id < 100000, 'many', 'few') AS IndicatorCode",
        "string(id div 4) AS SpatialDim",
        "2000 + id % 4 AS TimeDim",
    )
    coverage = collect_sorted_rows(indicators.approximate_coverage(observations_df))
    row_counts = {None: 120_000, "few": 20_000, "many": 100_000}
    assert [row[1:5] for row in coverage] == [
        (code, n, 2000, 2003) for code, n in row_counts.items()
    ]
    for row, n_rows in zip(coverage, row_counts.values()):
        assert row[5:] == pytest.approx((n_rows / 4, n_rows), rel=0.03)

    coverage_with_duplicates = collect_sorted_rows(
        indicators.approximate_coverage(
            observations_df.union(observations_df).repartition(5)
        )
    )
    assert [row[5:] for row in coverage_with_duplicates] == [
        row[5:] for row in coverage
    ]
    empty_coverage_df = indicators.approximate_coverage(observations_df.limit(0))
    assert collect_sorted_rows(empty_coverage_df) == [
        ("all", None, 0, None, None, 0, 0)
    ]


def test_malformed_codes_are_counted_by_raw_value(spark):
    records = [record(code, 2000, 1.0) for code in ("AAA", "aaa", "aaa", "AAA ", None)]
    observations_df = observations(
        spark, [*records, record("aaa", 2000, 1.0, IndicatorCode=OBESITY)]
    )
    actual = collect_sorted_rows(
        indicators.find_malformed_entity_codes(observations_df)
    )
    assert actual == [("AAA ", "AAA", 1, 1), ("aaa", "AAA", 3, 2)]


def test_invalid_intervals_are_counted_by_violation_type(spark):
    valid = [(1.0, 1.0, 3.0), (1.0, None, 3.0)]
    incomplete = [(None, 2.0, 3.0), (1.0, 2.0, NAN)]
    invalid = [
        (3.0, 9.0, 1.0),
        (2.0, 2.0, 2.0),
        (2.0, 5.0, 2.0),
        (1.0, 0.0, 3.0),
        (1.0, 4.0, 3.0),
    ]
    intervals = valid + incomplete + invalid
    records = [
        record("A", 2000, value, Low=low, High=high) for low, value, high in intervals
    ]
    actual = collect_sorted_rows(
        indicators.summarise_invalid_intervals(observations(spark, records))
    )
    assert actual == [(DIABETES, 7, 1, 2, 3)]


def test_countries_are_ranked_per_indicator(spark):
    cells = [("X", "UP", year, year - 2000.0) for year in range(2000, 2005)]
    cells += [("X", "FLAT", year, 2.0) for year in range(2000, 2005)]
    cells += [("X", "SHORT", 2000, 9.0), ("Y", "UP", 2000, 1.0)]
    assert_same_rows(
        indicators.get_top_entities(
            create_small_dataframe(spark, cells, CELL_SCHEMA), k=2
        ),
        [
            ("X", "mean", 1, "SHORT", 9.0),
            ("X", "mean", 2, "FLAT", 2.0),
            ("X", "slope", 1, "UP", 1.0),
            ("X", "slope", 2, "FLAT", 0.0),
            ("Y", "mean", 1, "UP", 1.0),
        ],
    )
