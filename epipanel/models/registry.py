"""Model version registry and scoring.

Each version is one row: ``model_version``, ``registered_at``, ``intercept`` and, for the feature
(k = 0) and each lag k, ``coef_k`` with the ``mean_k`` and ``std_k`` that scale its input.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    desc,
    lit,
    localtimestamp,
    max_by,
    sqrt,
)

from epipanel.errors import ModelError
from epipanel.functions.aggregates import r_squared
from epipanel.functions.numeric import (
    RANKING_DECIMALS,
    nan_to_null,
    round_half_even,
    total,
)
from epipanel.models.design import model_columns
from epipanel.models.linear import LinearModel
from epipanel.models.moments import compute_moments
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.ordering import top
from epipanel.operators.scaling import ColumnStats, Scaler, scaled_name
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec


@dataclass(frozen=True)
class ModelVersion:
    """A linear model on scaled predictors, together with the scaler that it was trained with."""

    number: int
    model: LinearModel
    scaler: Scaler

    @classmethod
    def newest(
        cls, versions: DataFrame, spec: PanelSpec = DIABETES_OBESITY
    ) -> "ModelVersion":
        row = versions.orderBy(desc("model_version")).first()
        if row is None:
            raise ModelError("No model version is registered")
        lags = _predictor_lags(spec).items()
        coefficients = {scaled_name(name): row[f"coef_{k}"] for name, k in lags}
        scales = {
            name: ColumnStats(None, row[f"mean_{k}"], row[f"std_{k}"])
            for name, k in lags
        }
        model = LinearModel(spec.target, row.intercept, coefficients)
        return cls(row.model_version, model, Scaler(scales))

    def to_frame(
        self, spark: SparkSession, spec: PanelSpec = DIABETES_OBESITY
    ) -> DataFrame:
        """Return this version's registry row, with the current UTC timestamp."""
        params = {"intercept": self.model.intercept}
        for name, k in _predictor_lags(spec).items():
            stats = self.scaler.scales[name]
            slope = self.model.coefficients[scaled_name(name)]
            params |= {
                f"coef_{k}": slope,
                f"mean_{k}": stats.mean,
                f"std_{k}": stats.std,
            }
        schema = ", ".join(
            ["model_version long", *[f"{name} double" for name in params]]
        )
        now = convert_timezone(None, lit("UTC"), localtimestamp()).alias(
            "registered_at"
        )
        version_df = create_small_dataframe(
            spark, [(self.number, *params.values())], schema
        )
        return version_df.select("model_version", now, *params)

    def score(self, lagged_df: DataFrame) -> DataFrame:
        """Add ``model_version`` and ``prediction``, which is null if any predictor is null."""
        return self.scaler.transform(lagged_df, keep_skipped=True).select(
            *lagged_df.columns,
            lit(self.number).cast("long").alias("model_version"),
            self.model.prediction().alias("prediction"),
        )


def prepare_scoring_inputs(
    new_rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Deduplicate by entity and period, keeping the highest ``row_id``, then add feature lags.

    Deduplication runs first so that the lag window sees one row per period.
    """
    deduplicated_df = (
        new_rows.dropna(subset=spec.keys)
        .groupBy(*spec.keys)
        .agg(
            F.max("row_id").alias("row_id"),
            nan_to_null(max_by(spec.feature, "row_id")).alias(spec.feature),
        )
    )
    return add_feature_lags(deduplicated_df, spec)


def compare_versions(
    versions: DataFrame, rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Rank versions by RMSE on the output of ``build_training_rows``, newest first on ties.

    A linear model's error metrics can be derived from the rows' moments, avoiding a cross join.
    """
    moments = compute_moments(rows, model_columns(spec))
    metrics = dict.fromkeys(["bias", "rmse", "r2"], lit(None).cast("double"))
    if moments.count:
        lags = _predictor_lags(spec).values()
        slopes = [col(f"coef_{k}") / col(f"std_{k}") for k in lags]

        def project_error(direction: np.ndarray) -> Column:
            *inputs, target = direction.tolist()
            return total(slope * value for slope, value in zip(slopes, inputs)) - target

        offset = col("intercept") - total(
            s * col(f"mean_{k}") for s, k in zip(slopes, lags)
        )
        bias = offset + project_error(moments.mean)
        variance = (
            total(project_error(row) ** 2 for row in moments.root) / moments.count
        )
        rmse = sqrt(variance + bias**2)
        metrics = {
            "bias": bias,
            "rmse": rmse,
            "r2": r_squared(rmse, lit(float(moments.std[-1]))),
        }

    eval_df = versions.select(
        "model_version",
        lit(moments.count).cast("long").alias("n_rows"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    order = [round_half_even(col("rmse"), RANKING_DECIMALS), -col("model_version")]
    return top(eval_df, order, versions.count(), "rmse_rank").select(
        *eval_df.columns, "rmse_rank"
    )


def _predictor_lags(spec: PanelSpec) -> dict[str, int]:
    return {spec.feature: 0, **spec.lag_columns}
