"""Z-score scaling, with parameters that are fitted once and can be saved for inference."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from epipanel.functions.aggregates import mean, population_std
from epipanel.functions.numeric import nan_to_null, round_half_even
from epipanel.operators.selection import columns_with_prefix, replace_nan_with_null
from epipanel.sources.tables import read_parquet, create_small_dataframe, write_table
from epipanel.spec import DIABETES_OBESITY, PanelSpec

_SUFFIX = "_scaled"
_METADATA = "z_score"
_SCHEMA = "column_name string, n_values long, mean double, std double, position int"


def scaled_name(name: str) -> str:
    return name + _SUFFIX


def scalable_columns(
    lagged_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> list[str]:
    """Return the names of both measures and the unscaled lag columns, matched by prefix."""
    lag_cols = columns_with_prefix(lagged_df, spec.lag_prefix)
    return [
        spec.feature,
        spec.target,
        *[name for name in lag_cols if not name.endswith(_SUFFIX)],
    ]


@dataclass(frozen=True)
class ColumnStats:
    """A column's non-null count, mean and population standard deviation."""

    n_values: int | None
    mean: float | None
    std: float | None

    @property
    def usable(self) -> bool:
        """Whether the column can be scaled. False for constant or all-null columns."""
        return bool(self.std)

    def apply(self, column_name: str) -> Column:
        if not self.usable:
            return lit(None).cast("double")
        return (nan_to_null(column_name) - self.mean) / self.std


@dataclass(frozen=True)
class Scaler:
    """Scales each column independently, using the statistics of its non-null values.

    By contrast, MLlib's ``StandardScaler`` requires complete vectors and uses the sample rather
    than the population standard deviation.
    """

    scales: Mapping[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit all ``columns`` in a single aggregation."""
        aggs = [
            struct(count(name), mean(name), population_std(name)) for name in columns
        ]
        stats_row = replace_nan_with_null(df.select(*columns)).agg(*aggs).first()
        return cls(
            {name: ColumnStats(*stats) for name, stats in zip(columns, stats_row)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        rows = sorted(read_parquet(spark, path).collect(), key=lambda row: row.position)
        return cls(
            {
                row.column_name: ColumnStats(row.n_values, row.mean, row.std)
                for row in rows
            }
        )

    @classmethod
    def behind(cls, scaled_df: DataFrame) -> "Scaler":
        """Reconstruct the scaler from the schema metadata written by ``transform``."""
        fields = [field for field in scaled_df.schema if _METADATA in field.metadata]
        return cls(
            {
                f.name.removesuffix(_SUFFIX): ColumnStats(**f.metadata[_METADATA])
                for f in fields
            }
        )

    @property
    def skipped(self) -> list[str]:
        return [name for name, stats in self.scales.items() if not stats.usable]

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the unrounded parameters, one row per column, and return the saved table."""
        rows = [
            (name, stats.n_values, stats.mean, stats.std, position)
            for position, (name, stats) in enumerate(self.scales.items())
        ]
        return write_table(create_small_dataframe(spark, rows, _SCHEMA), path).frame

    def only(self, columns: Sequence[str]) -> "Scaler":
        return Scaler({name: self.scales[name] for name in columns})

    def transform(self, df: DataFrame, keep_skipped: bool = False) -> DataFrame:
        """Add a ``_scaled`` column for each fitted column.

        Skipped columns get no output column, or an all-null one if ``keep_skipped`` is set. Each
        new column stores its scaling parameters as metadata, which is preserved in Parquet.
        """
        scaled_cols = {
            scaled_name(name): stats.apply(name).alias(
                name, metadata={_METADATA: asdict(stats)}
            )
            for name, stats in self.scales.items()
            if stats.usable or keep_skipped
        }
        return df.withColumns(scaled_cols)


def rounded_parameters(params_df: DataFrame, decimals: int = 6) -> DataFrame:
    """Round saved scaler parameters for display, excluding skipped columns."""
    rounded = [
        round_half_even(col(name), decimals).alias(name) for name in ("mean", "std")
    ]
    return params_df.filter(col("std") > 0).select("column_name", "n_values", *rounded)
