"""Column selection and row filters. Column name matching is always exact and case-sensitive."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import DoubleType, FloatType, NumericType

from epipanel.errors import DataError
from epipanel.functions.columns import column
from epipanel.functions.numeric import nan_to_null, parse_number
from epipanel.spec import DIABETES_OBESITY, PanelSpec


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise DataError(f"The table lacks the columns {', '.join(missing_cols)}")


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [name for name in df.columns if name.startswith(prefix)]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, without scanning the data."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def cast_to_double(df: DataFrame, name: str) -> Column:
    """Cast a column of any type to double. NaN and unparseable values become null."""
    if isinstance(df.schema[name].dataType, NumericType):
        return nan_to_null(column(name).cast("double"))
    return parse_number(column(name).cast("string"))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in ``subset``, which defaults to all columns."""
    return df.dropna(subset=None if subset is None else list(subset))


def core_columns(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the entity, period, measure and ``keep`` columns, replacing NaN with null."""
    require_columns(panel, [*spec.core, *keep])
    period = col(spec.period).cast("long")
    return replace_nan_with_null(
        panel.select(spec.entity, period, *spec.measures, *keep)
    )


def select_core(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``core_columns`` for rows with a non-null period; ``undated_rows`` has the rest."""
    return core_columns(panel, spec, keep).filter(col(spec.period).isNotNull())


def undated_rows(panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Return the rows with a null period, which cannot be used in a time series."""
    return panel.filter(col(spec.period).isNull())


def series_rows(
    panel: DataFrame, spec: PanelSpec = DIABETES_OBESITY, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``core_columns`` for rows where both entity and period are non-null."""
    return select_core(panel, spec, keep).filter(col(spec.entity).isNotNull())


def panel_order(spec: PanelSpec = DIABETES_OBESITY) -> list[Column]:
    """Return ascending sort keys for entity, then period, with nulls last."""
    return [asc_nulls_last(name) for name in spec.keys]
