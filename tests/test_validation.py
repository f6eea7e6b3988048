import random

import pytest

from epipanel.errors import ValidationError
from epipanel.operators import ingest, quality, verdicts
from epipanel.plans import validation
from epipanel.sources.tables import create_small_dataframe
from tests.samples import (
    CORE_SCHEMA,
    DIABETES,
    OBESITY,
    core,
    make_document,
    documents,
    make_fetch_documents,
    write_parquet_file,
    record,
)
from tests.support import NAN, collect_sorted_rows

VALIDATION_EDGE_CASE_ROWS = [
    ("AAA", 1975, 0.0, 100.0),
    ("AAA", 2024, NAN, None),
    ("AAA", 1974, -0.1, 100.1),
    ("AAA", 2025, 1.0, 1.0),
    ("aaa", 1975, 1.0, 1.0),
    (None, None, 1.0, 1.0),
    (None, None, 1.0, 101.0),
]


def test_report_counts_violations_per_rule(spark):
    report = quality.check_panel(core(spark, VALIDATION_EDGE_CASE_ROWS))
    assert (report.n_rows, report.n_columns) == (7, 4)
    assert [check.violations for check in report.checks] == [
        0,
        0,
        0,
        0,
        2,
        2,
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    blocking_df = report.to_frame(spark).filter("stops_run")
    assert collect_sorted_rows(blocking_df, "rule", "column_name") == [
        ("percent_range", "target_diabetes")
    ]
    with pytest.raises(
        ValidationError, match="percent_range failed for target_diabetes"
    ):
        report.enforce()


@pytest.mark.parametrize(
    "rows",
    [[], VALIDATION_EDGE_CASE_ROWS[:2] + VALIDATION_EDGE_CASE_ROWS[4:6]],
    ids=["empty", "missing values"],
)
def test_validation_accepts_empty_panel_and_missing_values(spark, rows):
    quality.check_panel(core(spark, rows)).enforce()


def test_missing_column_is_reported_as_first_failure(spark):
    report = quality.check_panel(
        core(spark, VALIDATION_EDGE_CASE_ROWS).withColumnRenamed("year", "Year")
    )
    assert len(report.checks) == 12
    skipped_rules = [check.rule for check in report.checks if check.passed is None]
    assert skipped_rules == ["missing", "year_range", "unique_key"]
    with pytest.raises(ValidationError, match="required failed for year"):
        report.enforce()


def test_csv_validation_uses_parsed_numeric_values(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text(
        "year,country_code,target_diabetes,feature_obesity\n2000,A,x,1\n2000.0,A,NA,2"
    )
    with pytest.raises(ValidationError, match="unique_key") as exc_info:
        validation.validate(spark, str(path))
    violations = [
        (c.rule, c.violations) for c in exc_info.value.report.checks if c.violations
    ]
    assert violations == [("missing", 2), ("unique_key", 2)]


def test_quarantine_preserves_all_rows_and_accepted_rows_pass_validation(
    spark, tmp_path
):
    raw_path = write_parquet_file(
        tmp_path / "raw.parquet", VALIDATION_EDGE_CASE_ROWS, CORE_SCHEMA
    )
    result = validation.quarantine(spark, raw_path, str(tmp_path / "accepted.parquet"))
    assert (result.accepted.n_rows, result.accepted.n_columns) == (3, 4)
    validation.validate(spark, result.accepted.path)
    assert collect_sorted_rows(result.refused.frame, "year", "reasons") == [
        (None, "duplicate_key"),
        (None, "feature_range,duplicate_key"),
        (1974, "target_range,feature_range,year_range"),
        (2025, "year_range"),
    ]


def test_duplicate_rows_include_first_occurrence_and_exact_duplicates(spark):
    df = core(
        spark,
        [
            *VALIDATION_EDGE_CASE_ROWS,
            VALIDATION_EDGE_CASE_ROWS[0],
            VALIDATION_EDGE_CASE_ROWS[0],
        ],
    )
    duplicates_df = quality.find_duplicate_rows(df, ["country_code", "year"])
    assert (
        collect_sorted_rows(duplicates_df, "year", "key_rows")
        == [(None, 2)] * 2 + [(1975, 3)] * 3
    )


def test_validation_reports_first_failure_per_fetch(spark):
    rows = [
        *make_fetch_documents(1, [("A", 2000, None, 1.0), (None, None, 1.0, 1.0)]),
        *make_fetch_documents(2, [("A", 1900, 101.0, 101.0)]),
        *make_fetch_documents(3, [("A", 1900, 1.0, -1.0)]),
        *make_fetch_documents(4, [("A", 1900, 1.0, 1.0)] * 2),
        *make_fetch_documents(5, [("A", 2000, 1.0, 1.0)] * 2),
        *make_fetch_documents(6, [("A", 2000, 1.0, 1.0)])[:1],
        make_document(7, DIABETES, [record("A", 1900, 101.0)]),
        make_document(7, OBESITY, [record("A", 1900, 101.0, Dim1="SEX_MLE")]),
    ]
    assert collect_sorted_rows(
        verdicts.validate_parsed_fetches(ingest.parse_feeds(documents(spark, rows)))
    ) == [
        (1, "passed", 2, 3, 0),
        (2, "target_range", 1, 0, 1),
        (3, "feature_range", 1, 0, 1),
        (4, "year_range", 4, 0, 4),
        (5, "duplicate_key", 4, 0, 4),
        (6, "incomplete", None, None, None),
        (7, "passed", 0, 0, 0),
    ]


def test_count_based_validation_matches_join_based_validation(spark):
    choice = random.Random(0).choice

    def make_random_record():
        return record(
            choice(["A", "A", None]),
            choice([2000, 2000, 2001, 1900, None]),
            choice([1.0] * 8 + [None, 101.0]),
            Dim1=choice(["SEX_BTSX"] * 4 + [None]),
            ParentLocation=choice(["North", None]),
        )

    rows = [
        make_document(
            fetch_id, code, [make_random_record() for _ in range(choice(range(12)))]
        )
        for fetch_id in range(300)
        for code in (DIABETES, choice([OBESITY] * 9 + ["OTHER"]))
    ]
    parsed_df = ingest.parse_feeds(documents(spark, rows))
    joined_df = ingest.join_fetches(parsed_df)
    completeness_df = ingest.check_feed_completeness(parsed_df)
    expected_df = verdicts.validate_joined_fetches(joined_df, completeness_df)
    actual = collect_sorted_rows(verdicts.validate_parsed_fetches(parsed_df))
    assert actual == collect_sorted_rows(expected_df)
    assert len({row[1] for row in actual}) == 6


def test_validation_reports_first_failure_per_csv_file(spark):
    header = "country_code,year,target_diabetes,feature_obesity\n"
    # Synthetic test data with intentionally malformed values.
    files = [
        (1, "a.csv", header + "A,2000,1.5d\nA,2000.5,NA,100\n"),
        (2, "b.csv", header),
        (3, "c.csv", header + "A,2000,1,1\nA,2e3,1,1\n,x,1,1\nNA,,1,1\nB,2000,1,1"),
        (4, "d.csv", header + "A,1900,1,1e999\n"),
        (5, "e.csv", None),
        (6, "f.csv", ""),
        (7, "g.csv.bak", header),
    ]
    exports_df = create_small_dataframe(
        spark, files, "file_id long, file_name string, content string"
    )
    assert collect_sorted_rows(verdicts.validate_export_files(exports_df)) == [
        (1, "passed", 2, 3, 0),
        (2, "passed", 0, 0, 0),
        (3, "duplicate_key", 5, 4, 4),
        (4, "feature_range", 1, 0, 1),
        (5, "missing_column", None, None, None),
        (6, "missing_column", None, None, None),
        (7, "unsupported_format", None, None, None),
    ]
