"""Data quality checks applied independently to each batch (a fetch or a file).

Rows are first counted per batch and key. The counts are partially aggregated before every shuffle,
so a very large batch or a hot key does not cause skew.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from epipanel.functions.numeric import (
    count_true,
    is_fractional,
    nan_to_null,
    outside,
    parse_number,
)
from epipanel.operators.ingest import standardize_keys
from epipanel.operators.joins import semi_join
from epipanel.operators.quality import (
    range_violation_conditions,
    count_duplicate_key_rows,
)
from epipanel.sources.csv_exports import parse_export_cells
from epipanel.sources.feeds import flatten_records
from epipanel.spec import DIABETES_OBESITY, Feed, PanelSpec

PASSED = "passed"

# The record fields needed to validate a fetch.
VALIDATION_FIELDS = ("SpatialDim", "TimeDim", "Dim1", "ParentLocation", "NumericValue")


def validate_export_files(
    exports: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Validate each CSV file in a single pass. A rejected file does not affect the others."""
    numeric_cols = {
        name: parse_number(col(name)) for name in [spec.period, *spec.measures]
    }
    parsed_df = parse_export_cells(exports, spec.core).withColumns(numeric_cols)
    counts_df = parsed_df.groupBy("file_id", "refusal", *spec.keys).agg(
        *_validation_aggregates(col("is_row"), spec)
    )
    return _build_validation_results(
        counts_df.groupBy("file_id", "refusal"), col("refusal"), spec
    )


def find_unloadable_exports(
    cells_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return the CSV files that cannot be loaded as typed rows, each with a ``reason``.

    ``cells_df`` is the output of ``parse_export_cells``.
    """
    has_fractional_year = bool_or(is_fractional(col(spec.period)))
    reason = coalesce("refusal", when(has_fractional_year, "fractional_year")).alias(
        "reason"
    )
    files_df = cells_df.groupBy("file_id", "refusal").agg(reason)
    return files_df.select("file_id", "reason").dropna()


def validate_joined_fetches(
    raw_df: DataFrame, completeness_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return one validation result per fetch in ``completeness_df``, based on its raw rows."""
    core_df = raw_df.select("fetch_id", *spec.core, lit(True).alias("is_row"))
    markers_df = completeness_df.select(
        "fetch_id", "fetch_complete", lit(False).alias("is_row")
    )
    counts_df = (
        core_df.unionByName(markers_df, allowMissingColumns=True)
        .groupBy("fetch_id", *spec.keys)
        .agg(
            *_validation_aggregates(col("is_row"), spec),
            bool_or("fetch_complete").alias("fetch_complete"),
        )
    )
    rejection_reason = when(~bool_or("fetch_complete"), "incomplete")
    return _build_validation_results(
        counts_df.groupBy("fetch_id"), rejection_reason, spec
    )


def validate_parsed_fetches(
    parsed_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Compute the ``validate_joined_fetches`` results directly from the ``parse_feeds`` output.

    Avoids the join by multiplying the two feeds' counts for each join key.
    """
    records_df = flatten_records(parsed_df, keep_empty=True)
    amount = col("amount")

    def aggregate_feed(feed: Feed) -> Column:
        matches_feed = col("indicator_code") == feed.code
        is_record = matches_feed & col("record_no").isNotNull()
        return struct(
            bool_or(matches_feed & (col("status") == "ok")).alias("arrived"),
            count_if(is_record).alias("rows"),
            count_if(is_record & amount.isNull()).alias("missing"),
            count_if(is_record & outside(amount, spec.percent_range)).alias("outside"),
        )

    feed_counts_df = (
        standardize_keys(records_df, "amount", spec)
        .groupBy("fetch_id", *spec.keys, spec.region)
        .agg(
            aggregate_feed(spec.target_feed).alias("target"),
            aggregate_feed(spec.feature_feed).alias("feature"),
        )
    )
    target = col("target")
    feature = col("feature")
    n_missing = (
        target["missing"] * feature["rows"] + feature["missing"] * target["rows"]
    )
    counts_df = feed_counts_df.groupBy("fetch_id", *spec.keys).agg(
        F.sum(target["rows"] * feature["rows"]).alias("key_rows"),
        F.sum(n_missing).alias("missing_measures"),
        F.sum(target["outside"] * feature["rows"]).alias("target_range"),
        F.sum(feature["outside"] * target["rows"]).alias("feature_range"),
        bool_or(target["arrived"]).alias("target_arrived"),
        bool_or(feature["arrived"]).alias("feature_arrived"),
    )
    is_complete = bool_or("target_arrived") & bool_or("feature_arrived")
    return _build_validation_results(
        counts_df.groupBy("fetch_id"), when(~is_complete, "incomplete"), spec
    )


def filter_passed_fetches(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` from fetches that passed validation."""
    return semi_join(df, results_df.filter(col("verdict") == PASSED), ["fetch_id"])


def _validation_aggregates(is_row: Column, spec: PanelSpec) -> list[Column]:
    conditions = range_violation_conditions(spec)
    n_missing = count_true(
        is_row & nan_to_null(name).isNull() for name in spec.measures
    )
    return [
        count_if(is_row).alias("key_rows"),
        F.sum(n_missing).alias("missing_measures"),
        count_if(conditions["target_range"]).alias("target_range"),
        count_if(conditions["feature_range"]).alias("feature_range"),
    ]


def _build_validation_results(
    batches: GroupedData, rejection_reason: Column, spec: PanelSpec
) -> DataFrame:
    """Aggregate per-key counts into one validation result per batch.

    ``verdict`` is ``rejection_reason`` if non-null, otherwise the first failed rule or ``passed``.
    """
    key_rows = col("key_rows")
    violations = {
        "target_range": F.sum("target_range"),
        "feature_range": F.sum("feature_range"),
        "year_range": F.sum(
            when(range_violation_conditions(spec)["year_range"], key_rows)
        ),
        "duplicate_key": count_duplicate_key_rows("key_rows"),
    }
    n_missing_keys = count_true(col(name).isNull() for name in spec.keys)
    status = coalesce(
        *[when(n > 0, rule) for rule, n in violations.items()], lit(PASSED)
    )
    metrics = {
        "n_rows": F.sum(key_rows),
        "n_missing": F.sum(col("missing_measures") + key_rows * n_missing_keys),
        "violations": coalesce(*[when(n > 0, n) for n in violations.values()], lit(0)),
    }
    return batches.agg(
        coalesce(rejection_reason, status).alias("verdict"),
        *[
            when(rejection_reason.isNull(), metric).alias(name)
            for name, metric in metrics.items()
        ],
    ).drop("refusal")
