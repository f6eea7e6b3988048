"""Jobs that validate data for downstream stages without modifying their input."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from epipanel.operators.quality import (
    ValidationReport,
    check_panel,
    add_violation_reasons,
)
from epipanel.operators.verdicts import (
    PASSED,
    validate_export_files,
    validate_joined_fetches,
)
from epipanel.plans.ingestion import completeness_path
from epipanel.plans.job import writes_to
from epipanel.sources.csv_exports import read_exports
from epipanel.sources.filesystem import sibling_path
from epipanel.sources.tables import (
    SplitTables,
    WrittenTable,
    read_by_suffix,
    read_parquet,
    write_quarantine,
    write_table,
)
from epipanel.spec import DIABETES_OBESITY, PanelSpec

log = logging.getLogger(__name__)


def validate(
    spark: SparkSession, path: str, spec: PanelSpec = DIABETES_OBESITY
) -> ValidationReport:
    """Validate a ``.parquet`` or ``.csv`` table and return the report.

    Raises ``ValidationFailedError`` for the first fatal rule violated, stopping downstream stages.
    """
    report = check_panel(read_by_suffix(spark, path, infer_types=False), spec)
    log.info(
        "Checked %d rows and %d columns in %s", report.n_rows, report.n_columns, path
    )
    for check in report.checks:
        if check.violations:
            log.warning(
                "%s on %s: %d violations",
                check.rule,
                check.column_name,
                check.violations,
            )
    report.enforce()
    return report


@writes_to("verdicts_path")
def validate_each_fetch(
    spark: SparkSession,
    raw_path: str,
    verdicts_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> WrittenTable:
    """Write a validation result for each fetch ingested into the raw table."""
    completeness = read_parquet(spark, completeness_path(raw_path))
    results = validate_joined_fetches(read_parquet(spark, raw_path), completeness, spec)
    return _write_validation_results(results, verdicts_path, "fetches")


@writes_to("verdicts_path")
def validate_each_export(
    spark: SparkSession,
    exports_path: str,
    verdicts_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
    layout: str = "table",
) -> WrittenTable:
    """Write a validation result for each CSV file."""
    results = validate_export_files(read_exports(spark, exports_path, layout), spec)
    return _write_validation_results(results, verdicts_path, "files")


@writes_to("accepted_path")
def quarantine(
    spark: SparkSession,
    raw_path: str,
    accepted_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> SplitTables:
    """Quarantine rows that violate a fatal rule, with the reasons, and write the rest unchanged."""
    flagged_df = add_violation_reasons(read_parquet(spark, raw_path), spec)
    is_valid = col("reasons").isNull()
    return SplitTables(
        write_table(flagged_df.filter(is_valid).drop("reasons"), accepted_path),
        write_quarantine(
            flagged_df.filter(~is_valid),
            sibling_path(accepted_path, "quarantine"),
            "rows",
        ),
    )


def _write_validation_results(
    results: DataFrame, path: str, item_label: str
) -> WrittenTable:
    """Write ``results``, observing how many passed (``n_passed``) and their ``passed_rows``."""
    passed = col("verdict") == PASSED
    passed_rows = coalesce(F.sum(when(passed, col("n_rows"))), lit(0))
    table = write_table(
        results, path, n_passed=count_if(passed), passed_rows=passed_rows
    )
    if n_rejected := table.n_rows - table.observed["n_passed"]:
        log.warning(
            "Refused %d %s; the reasons are in %s", n_rejected, item_label, path
        )
    return table
