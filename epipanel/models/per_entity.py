"""Fit a separate regression for each entity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, count, flatten

from epipanel.models.algebra import RANK_TOLERANCE
from epipanel.models.design import coefficient_columns, model_columns
from epipanel.spec import DIABETES_OBESITY, PanelSpec


def fit_per_entity(
    rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY, min_rows: int = 10
) -> DataFrame:
    """Fit a minimum-norm least-squares model for each entity with at least ``min_rows`` rows.

    A short, smooth series and its lags are too collinear for the normal equations, so each
    entity's rows (at most one per period) are decomposed directly. Grouping reuses the lag window's
    partitioning, and equal-length series within a batch are solved in one NumPy call.
    """
    result_columns = ["intercept", *coefficient_columns(spec), "rmse", "r2"]

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["n_rows"].to_numpy()
            for length in np.unique(lengths):
                group = batch.filter(lengths == length)
                stacked_series = (
                    group["values"].flatten().to_numpy().reshape(len(group), length, -1)
                )
                result_arrays = [
                    group[spec.entity],
                    group["n_rows"],
                    *_fit_stacked_series(stacked_series),
                ]
                yield pa.record_batch(
                    result_arrays, names=[spec.entity, "n_rows", *result_columns]
                )

    series_df = rows.groupBy(spec.entity).agg(
        count("*").alias("n_rows"),
        flatten(collect_list(array(*model_columns(spec)))).alias("values"),
    )
    entity_field = f"{spec.entity} {rows.schema[spec.entity].dataType.simpleString()}"
    schema = ", ".join(
        [entity_field, "n_rows long", *[f"{name} double" for name in result_columns]]
    )
    return series_df.filter(col("n_rows") >= min_rows).mapInArrow(fit_batches, schema)


def _fit_stacked_series(stacked_series: np.ndarray) -> list[np.ndarray]:
    """Return intercepts, coefficients, RMSE and R-squared for equal-length series (target last)."""
    # Subtract the first row so that constant columns centre to exactly zero.
    shifted = stacked_series - stacked_series[:, :1]
    centred = shifted - shifted.mean(axis=1, keepdims=True)
    means = stacked_series[:, 0] - centred[:, 0]
    design = centred[:, :, :-1]
    target = centred[:, :, -1:]

    betas = np.linalg.pinv(design, rcond=RANK_TOLERANCE) @ target
    mse = ((target - design @ betas) ** 2).mean(axis=(1, 2))
    variance = (target**2).mean(axis=(1, 2))
    r2 = 1 - np.divide(mse, variance, out=np.zeros_like(variance), where=variance > 0)
    betas = np.where(design.any(axis=1), betas[:, :, 0], 0)
    intercepts = means[:, -1] - np.vecdot(means[:, :-1], betas)
    return [intercepts, *betas.T, np.sqrt(mse), r2]
