"""Table-level and row-level data quality checks for a panel."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, nullif, when
from pyspark.sql.types import IntegralType

from epipanel.errors import ValidationError
from epipanel.functions.numeric import nan_to_null, outside
from epipanel.operators.joins import LookupTable
from epipanel.operators.selection import cast_to_double, replace_nan_with_null
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec

RULES = ("required", "missing", "percent_range", "year_range", "unique_key")

_REPORT_SCHEMA = (
    "rule string, column_name string, severity string, violations long, passed boolean,"
    " stops_run boolean"
)


@dataclass(frozen=True)
class CheckResult:
    """The result of one rule on one column; ``violations`` is None if the column is absent."""

    rule: str
    column_name: str
    violations: int | None

    @property
    def severity(self) -> str:
        return "warning" if self.rule == "missing" else "fatal"

    @property
    def passed(self) -> bool | None:
        return None if self.violations is None else self.violations == 0


@dataclass(frozen=True)
class ValidationReport:
    n_rows: int
    n_columns: int
    checks: tuple[CheckResult, ...]

    @property
    def first_fatal(self) -> CheckResult | None:
        return next(
            (c for c in self.checks if c.severity == "fatal" and c.violations), None
        )

    def enforce(self) -> None:
        """Raise an error for the first failed fatal check, if any, to block the next stage."""
        if self.first_fatal:
            raise ValidationFailedError(self)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                c.rule,
                c.column_name,
                c.severity,
                c.violations,
                c.passed,
                c is self.first_fatal,
            )
            for c in self.checks
        ]
        return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


class ValidationFailedError(ValidationError):
    """Raised for the first failed fatal check. The full results are available in ``report``."""

    def __init__(self, report: ValidationReport):
        check = report.first_fatal
        super().__init__(
            f"Rule {check.rule} failed for {check.column_name} with {check.violations} violations"
        )
        self.report = report


def check_panel(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, rules: Collection[str] = RULES
) -> ValidationReport:
    """Count the violations of ``rules`` in one scan of the core columns.

    Core columns must exist, measures and periods must be in range, and each (entity, period) key
    must be unique. Missing values are only warnings. Strings are parsed as in the cleaning step,
    so unparseable values count as missing.
    """
    if unknown_rules := set(rules) - set(RULES):
        raise ValueError(f"Unknown rules: {', '.join(sorted(unknown_rules))}")
    core_df = _cast_core_columns(panel, spec)
    conditions = {
        **{("missing", name): col(name).isNull() for name in spec.core},
        **{
            ("percent_range", m): outside(col(m), spec.percent_range)
            for m in spec.measures
        },
        ("year_range", spec.period): outside(col(spec.period), spec.period_range),
    }
    counters = {
        f"{rule}:{name}": count_if(condition)
        for (rule, name), condition in conditions.items()
        if rule in rules and name in core_df.columns
    }
    check_keys = "unique_key" in rules and set(spec.keys) <= set(core_df.columns)
    counts = _evaluate_counters(core_df, counters, spec.keys if check_keys else [])

    checks = [
        *[
            CheckResult("required", name, int(name not in panel.columns))
            for name in spec.core
        ],
        *[
            CheckResult(rule, name, counts.get(f"{rule}:{name}"))
            for rule, name in conditions
        ],
        CheckResult("unique_key", ",".join(spec.keys), counts.get("repeated")),
    ]
    requested_checks = tuple(check for check in checks if check.rule in rules)
    return ValidationReport(counts["rows"], len(panel.columns), requested_checks)


def count_duplicate_key_rows(count_col: str) -> Column:
    """Aggregate per-key row counts into the total number of rows with a duplicate key."""
    return F.sum(when(col(count_col) > 1, col(count_col)).otherwise(0))


def add_duplicate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_rows``, the number of rows with the same key, or null if the key is unique.

    Uses an aggregation rather than a window, which would send all rows of a hot key to a single
    task.
    """
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    return LookupTable(counts_df.filter(col("key_rows") > 1), keys).attach_to(df)


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence. Nulls compare equal."""
    return add_duplicate_key_counts(df, keys).filter(col("key_rows").isNotNull())


def range_violation_conditions(spec: PanelSpec = DIABETES_OBESITY) -> dict[str, Column]:
    """Return the violation condition for each range rule. Missing values are not violations."""
    return {
        "target_range": outside(nan_to_null(spec.target), spec.percent_range),
        "feature_range": outside(nan_to_null(spec.feature), spec.percent_range),
        "year_range": outside(col(spec.period), spec.period_range),
    }


def format_violation_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the ``conditions`` a row matches, or null if none."""
    reasons = concat_ws(",", *[when(cond, name) for name, cond in conditions.items()])
    return nullif(reasons, lit(""))


def add_violation_reasons(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Add ``reasons``, listing the fatal rules each row violates, or null for a valid row."""
    conditions = {
        **range_violation_conditions(spec),
        "duplicate_key": col("key_rows").isNotNull(),
    }
    counted_df = add_duplicate_key_counts(panel, spec.keys)
    return counted_df.withColumn("reasons", format_violation_reasons(conditions)).drop(
        "key_rows"
    )


def _cast_core_columns(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    core_df = replace_nan_with_null(
        panel.select(*[name for name in spec.core if name in panel.columns])
    )
    columns_to_cast = [
        field.name
        for field in core_df.schema
        if field.name != spec.entity and not isinstance(field.dataType, IntegralType)
    ]
    return core_df.withColumns(
        {name: cast_to_double(core_df, name) for name in columns_to_cast}
    )


def _evaluate_counters(
    df: DataFrame, counters: Mapping[str, Column], keys: Sequence[str]
) -> dict[str, int]:
    """Evaluate ``counters`` plus the total (``rows``) and duplicate-key (``repeated``) counts."""
    counters = {"rows": F.count("*"), **counters}
    counts_df = df.groupBy(*keys).agg(
        *[count.alias(name) for name, count in counters.items()]
    )
    if keys:
        totals = [F.sum(name).alias(name) for name in counters]
        counts_df = counts_df.agg(
            *totals, count_duplicate_key_rows("rows").alias("repeated")
        )
    return {name: count or 0 for name, count in counts_df.first().asDict().items()}
