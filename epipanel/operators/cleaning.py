"""Clean the raw panel by dropping metadata columns and casting types. All rows are preserved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit
from pyspark.sql.types import IntegralType

from epipanel.errors import DataError
from epipanel.functions.columns import column, quoted
from epipanel.functions.numeric import is_fractional, parse_whole_number
from epipanel.operators.selection import cast_to_double, require_columns
from epipanel.sources.feeds import ALL_FIELDS
from epipanel.spec import DIABETES_OBESITY, PanelSpec

REGION_CODE = "ParentLocationCode"

# The feed fields used to build the clean panel; all others are metadata.
PANEL_FIELDS = (
    "SpatialDim",
    "TimeDim",
    "Dim1",
    "ParentLocation",
    REGION_CODE,
    "NumericValue",
    "Low",
    "High",
)


def clean_panel(raw: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Drop the metadata, keep one region code, and cast the measures and period to numeric types.

    Known columns may be absent. Unknown columns are preserved and placed after the known ones.
    """
    cleaned_df = (
        raw.transform(drop_metadata, spec)
        .transform(keep_one_region_code, spec)
        .transform(coerce_numbers, [*spec.measures, *spec.bounds])
        .transform(coerce_period, spec)
    )
    known_columns = [*spec.keys, spec.region, REGION_CODE, *spec.measures, *spec.bounds]
    column_order = sorted(
        cleaned_df.columns, key=lambda name: [*known_columns, name].index(name)
    )
    return cleaned_df.select(*map(quoted, column_order))


def drop_metadata(raw: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Drop the population code and each feed's metadata columns."""
    data_fields = {REGION_CODE, "NumericValue", "Low", "High"}
    metadata = {
        name + feed.suffix
        for name in set(ALL_FIELDS) - data_fields
        for feed in spec.feeds
    }
    return raw.select(
        *[quoted(name) for name in raw.columns if name not in {"Dim1", *metadata}]
    )


def region_code_columns(spec: PanelSpec = DIABETES_OBESITY) -> list[str]:
    return [REGION_CODE + feed.suffix for feed in spec.feeds]


def has_both_region_codes(raw: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> bool:
    return set(region_code_columns(spec)) <= set(raw.columns)


def keep_one_region_code(
    raw: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """If both feeds have a region code column, keep the target feed's, including its nulls."""
    if not has_both_region_codes(raw, spec):
        return raw
    target_code_column, feature_code_column = region_code_columns(spec)
    return raw.drop(feature_code_column).withColumnRenamed(
        target_code_column, REGION_CODE
    )


def region_codes_disagree(spec: PanelSpec = DIABETES_OBESITY) -> Column:
    """Return a predicate that is true when the two region codes differ or either is null."""
    target_code, feature_code = map(col, region_code_columns(spec))
    return coalesce(target_code != feature_code, lit(True))


def find_region_code_mismatches(
    raw: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Count the rows and distinct entities for each mismatched pair of region codes."""
    codes = [
        col(REGION_CODE + feed.suffix).alias(f"code{feed.suffix}")
        for feed in spec.feeds
    ]
    return (
        raw.filter(region_codes_disagree(spec))
        .groupBy(*codes)
        .agg(
            count("*").alias("n_rows"), count_distinct(spec.entity).alias("n_countries")
        )
    )


def coerce_numbers(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to double, if present. NaN and unparseable values become null."""
    existing_columns = [name for name in names if name in frame.columns]
    return frame.withColumns(
        {name: cast_to_double(frame, name) for name in existing_columns}
    )


def coerce_period(frame: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Cast the period to an integer, converting unparseable values to null.

    Raises ``DataError`` on a fractional period. Columns that do not already have an integral type
    are validated eagerly, so the error is raised before anything is overwritten.
    """
    require_columns(frame, [spec.period])
    if isinstance(frame.schema[spec.period].dataType, IntegralType):
        return frame.withColumn(spec.period, column(spec.period).cast("long"))
    period_text = column(spec.period).cast("string")
    invalid_row = frame.filter(is_fractional(period_text)).select(period_text).first()
    if invalid_row:
        raise DataError(
            f"{spec.period} must be a whole number, but one row has {invalid_row[0]!r}"
        )
    return frame.withColumn(spec.period, parse_whole_number(period_text))
