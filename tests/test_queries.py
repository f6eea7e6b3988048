"""Test the results and physical plans of the built-in queries on the sample data."""

import importlib
import re
from pathlib import Path

import pandas as pd
import pytest

from epipanel.queries.catalog import QUERIES
from epipanel.sources.dataset import RECORD_SCHEMA
from tests.support import assert_matches_sql, get_executed_plan

# Rounding precision of each query that rounds its output.
ROUNDING_STEPS = {
    "describe_indicators": 0.01,
    "describe_measures": 0.01,
    "eda_report": 0.01,
    "five_yearly_means": 0.01,
    "highest_countries": 0.01,
    "regional_trends": 0.01,
}

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|\\bpercentile\\("
)


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_root, plans, name):
    data_dir = data_root / "sf0.01"
    result = QUERIES[name](spark, str(data_dir))
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, "".join([*plans, get_executed_plan(result)])
    )
    assert_matches_sql(
        result,
        get_reference_sql(name),
        data_dir,
        rounding_step=ROUNDING_STEPS.get(name, 0),
    )


def test_approximate_queries_stay_within_error_bounds(spark, data_root):
    data_dir = data_root / "sf0.01"
    observations = pd.read_parquet(data_dir / "observations.parquet")
    for row in QUERIES["approx_describe_indicators"](spark, str(data_dir)).collect():
        values = observations[
            observations.IndicatorCode == row.IndicatorCode
        ].NumericValue.dropna()
        assert row.n_values == len(values)
        for estimate, quantile in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1

    for row in QUERIES["approx_panel_coverage"](spark, str(data_dir)).collect():
        subset = observations[
            (observations.IndicatorCode == row.indicator_code) | (row.level == "all")
        ]
        keys = subset[["SpatialDim", "TimeDim"]].dropna()
        exact_counts = keys.SpatialDim.nunique(), len(keys.drop_duplicates())
        assert row.n_rows == len(keys) and row[-2:] == pytest.approx(
            exact_counts, rel=0.03
        )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == set(QUERIES)


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "temporal_lags",
        "calendar_lags",
        "fill_panel_gaps",
        "country_models",
        "fastest_rising_countries",
        "trend_forecast",
        "join_key_audit",
    ],
)
def test_one_scan_and_one_shuffle(plan, name):
    assert (plan(name).count("FileScan"), plan(name).count("Exchange")) == (1, 1)


def test_latest_observations_shuffles_and_sorts_once(plan):
    query_plan = plan("latest_observations")
    assert (query_plan.count("Exchange"), query_plan.count("Sort [")) == (1, 1)


def test_top_countries_shuffles_and_sorts_once_before_ranking(plan):
    scoring_plan = plan("top_countries_by_indicator").partition("Expand")[2]
    assert (scoring_plan.count("Exchange"), scoring_plan.count("Sort [")) == (1, 1)


def test_predictor_screen_shuffles_and_sorts_once_before_pairing_years(plan):
    pairing_plan = plan("lagged_predictor_screen").partition("Generate")[2]
    assert (pairing_plan.count("Exchange"), pairing_plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["top_countries_by_indicator", "lagged_predictor_screen"]
)
def test_empty_observations_table_yields_no_rows(run, name):
    assert run(QUERIES[name], [], RECORD_SCHEMA, "observations").isEmpty()


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    scan = plan("top_countries_by_indicator").partition("FileScan")[2]
    assert "EqualTo(Dim1,SEX_BTSX)" in scan and "Comments" not in scan


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search("WindowGroupLimit .* Partial", plan("top_countries_by_indicator"))
    assert "TakeOrderedAndProject" in plan("fastest_rising_countries")


def test_predicate_pushdown_does_not_duplicate_parsing(plan):
    # One from_json call for the typed parse and two for the fallback.
    assert plan("validate_fetches").count("from_json(") == 3
    plan_above_scan = plan("validate_csv_exports").partition("FileScan")[0]
    assert plan_above_scan.count("content#") == 1


def test_ingestion_parses_json_once_and_prunes_columns_for_key_counts(
    spark, data_root, plans
):
    QUERIES["ingest_feeds"](spark, str(data_root / "sf0.001"))
    assert sum("from_json(" in plan for plan in plans) == 1
    assert not any("InMemoryTableScan" in plan for plan in plans)
    (key_count_plan,) = [plan for plan in plans if "n_left" in plan]
    assert "SpatialDim" in key_count_plan
    assert not re.search("NumericValue|Comments|more fields", key_count_plan)
