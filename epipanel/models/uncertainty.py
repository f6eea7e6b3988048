"""Standard errors for the baseline's coefficients, accounting for within-entity correlation."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from epipanel.models.algebra import solve_least_squares
from epipanel.models.axes import Axes
from epipanel.models.design import model_columns
from epipanel.models.linear import LinearModel, fit_linear, build_null_terms
from epipanel.models.moments import (
    Moments,
    compute_moments,
    product_sums,
    to_symmetric_matrix,
)
from epipanel.sources.scratch import cached
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# The increment, shifts and multipliers of the SplitMix64 generator (Steele et al., 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_DRAW_BITS = 16
_ENTITIES_PER_BLOCK = 64


def standard_errors(rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY) -> DataFrame:
    """Return each term's coefficient with its classical and entity-clustered standard errors.

    The clustered error is the sandwich estimate without a small-sample correction (Liang and
    Zeger, 1986). All three values are null if the predictors are collinear or there are no more
    rows than terms.
    """
    schema = (
        "term string, coefficient double, std_error double, cluster_std_error double"
    )
    n_terms = len(spec.predictors) + 1
    with cached(rows.select(spec.entity, *model_columns(spec))) as rows:
        moments = compute_moments(rows, model_columns(spec))
        _, rank = solve_least_squares(moments.root[:, :-1], moments.root[:, -1])
        if moments.count <= n_terms or rank < n_terms - 1:
            null_results = [
                (term, None, None, None) for term in build_null_terms(spec.predictors)
            ]
            return create_small_dataframe(rows.sparkSession, null_results, schema)
        model = fit_linear(moments, spec.predictors, spec.target)
        meat = _sum_entity_score_products(rows, model, moments, spec)

    # After centring, X'X is block diagonal: the row count and the predictors' scatter matrix.
    inverse_root = np.linalg.inv(np.linalg.qr(moments.root[:, :-1], mode="r"))
    bread = np.eye(n_terms) / moments.count
    bread[1:, 1:] = inverse_root @ inverse_root.T
    uncentre = np.eye(n_terms)
    uncentre[0, 1:] = -moments.mean[:-1]

    variance = (
        model.evaluate(moments).rmse ** 2 * moments.count / (moments.count - n_terms)
    )
    classical_se, clustered_se = (
        np.sqrt(np.diag(uncentre @ covariance @ uncentre.T).clip(0)).tolist()
        for covariance in (bread * variance, bread @ meat @ bread)
    )
    results = zip(model.terms, model.terms.values(), classical_se, clustered_se)
    return create_small_dataframe(rows.sparkSession, results, schema)


def bootstrap_errors(
    rows: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each term's coefficient and its standard error from an entity-level bootstrap.

    Uses the Poisson bootstrap: each entity's weight in a resample is drawn independently, seeded
    by a hash of its name. Tasks weight their own entities' sums once per resample, so no rows are
    copied and no coordination is needed. The draws are deterministic for a given input and seed.
    """
    schema = "term string, coefficient double, n_countries long, std_error double"
    columns = model_columns(spec)
    with cached(rows.select(spec.entity, *columns)) as rows:
        moments = compute_moments(rows, columns)
        if not moments.count:
            null_results = [
                (term, None, 0, None) for term in build_null_terms(spec.predictors)
            ]
            return create_small_dataframe(rows.sparkSession, null_results, schema)
        axes = Axes.of(moments)
        resamples = sorted(
            _bootstrap_product_sums(rows, axes, spec, n_resamples, seed).collect()
        )

    def fit_terms(sample: Moments) -> dict[str, float]:
        return fit_linear(sample, spec.predictors, spec.target).terms

    samples = [
        Moments.from_products(axes.names, row.sums) for row in resamples if row.sums[0]
    ]
    estimates = [list(fit_terms(axes.restore(sample)).values()) for sample in samples]
    std_errors = np.std(estimates, axis=0, ddof=1)
    results = [
        (term, coefficient, resamples[0].n_entities, std_error)
        for (term, coefficient), std_error in zip(
            fit_terms(moments).items(), std_errors.tolist()
        )
    ]
    return create_small_dataframe(rows.sparkSession, results, schema)


def _sum_entity_score_products(
    rows: DataFrame, model: LinearModel, moments: Moments, spec: PanelSpec
) -> np.ndarray:
    """Sum gg' over entities, where g sums an entity's centred rows times their residuals."""
    centred = {
        x: col(x) - mean for x, mean in zip(spec.predictors, moments.mean.tolist())
    }
    terms = {"_one": lit(1.0), **centred}
    scores_df = (
        rows.withColumn("_residual", col(spec.target) - model.prediction())
        .groupBy(spec.entity)
        .agg(
            *[
                F.sum(term * col("_residual")).alias(name)
                for name, term in terms.items()
            ]
        )
    )
    return to_symmetric_matrix(scores_df.agg(product_sums(list(terms))).first()[0])


def _bootstrap_product_sums(
    rows: DataFrame, axes: Axes, spec: PanelSpec, n_resamples: int, seed: int
) -> DataFrame:
    """Return one row per resample, with the ``product_sums`` of its coordinates along ``axes``."""
    columns = axes.names
    entity_sums_df = (
        axes.measure(rows)
        .groupBy(spec.entity)
        .agg(product_sums(columns, with_ones=True).alias("sums"))
        .select(xxhash64(spec.entity, lit(seed)).alias("stream"), "sums")
    )
    partials_df = entity_sums_df.mapInArrow(
        partial(_apply_bootstrap_weights, n_resamples=n_resamples),
        "resample long, n_entities long, sums array<double>",
    )
    sum_exprs = ", ".join(
        f"sum(sums[{i}])" for i in range(math.comb(len(columns) + 2, 2))
    )
    return partials_df.groupBy("resample").agg(
        F.sum("n_entities").alias("n_entities"),
        expr(f"array({sum_exprs})").alias("sums"),
    )


def _apply_bootstrap_weights(
    batches: Iterable[pa.RecordBatch], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    uniform_grid = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    weights = np.searchsorted(poisson_cdf, uniform_grid).astype(float)

    totals, n_entities = 0, 0
    for batch in batches:
        seeds = batch["stream"].to_numpy().view(np.uint64)
        sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
        for start in range(0, len(batch), _ENTITIES_PER_BLOCK):
            block = slice(start, start + _ENTITIES_PER_BLOCK)
            totals = (
                totals
                + weights[_draw_uniform_integers(seeds[block], n_resamples)]
                @ sums[block]
            )
        n_entities += len(batch)
    if n_entities:
        counts = np.full(n_resamples, n_entities)
        yield pa.record_batch(
            {
                "resample": np.arange(n_resamples),
                "n_entities": counts,
                "sums": list(totals),
            }
        )


def _draw_uniform_integers(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate the first ``count`` uniform integers for each seed, one column per seed."""
    state = (
        np.arange(1, count + 1, dtype=np.uint64)[:, None] * np.uint64(_INCREMENT)
        + seeds
    )
    for shift, multiplier in _SPLITMIX_STEPS:
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return (state >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
