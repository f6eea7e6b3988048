"""Jobs that train models and persist their artifacts and metrics."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from epipanel.functions.columns import column
from epipanel.models.baseline import fit_baseline
from epipanel.models.challenger import fit_challenger
from epipanel.models.design import (
    FIRST_HELD_OUT_PERIOD,
    model_columns,
    build_training_rows,
)
from epipanel.models.linear import (
    FitMetrics,
    LinearModel,
    build_coefficient_table,
    error_metrics,
    fit_linear,
)
from epipanel.models.moments import compute_moments
from epipanel.models.registry import ModelVersion
from epipanel.operators.scaling import Scaler
from epipanel.plans.job import writes_to
from epipanel.sources.filesystem import join_path, is_committed
from epipanel.sources.scratch import cached
from epipanel.sources.tables import (
    WrittenTable,
    read_parquet,
    create_small_dataframe,
    write_table,
)
from epipanel.spec import DIABETES_OBESITY, PanelSpec

log = logging.getLogger(__name__)

MODEL_TYPE = "LinearRegression"

_PREDICTION_COLUMNS = {"baseline": "baseline_prediction", "challenger": "prediction"}
_METRICS_SCHEMA = """
    model_type string, model_version long, features string, data_version string,
    n_rows long, rmse double, r2 double
"""


@dataclass(frozen=True)
class TrainingRun:
    run_id: str
    model: LinearModel
    fit: FitMetrics
    model_version: int | None
    data_version: str


@dataclass(frozen=True)
class ModelComparison:
    predictions: WrittenTable
    model_path: str | None = None
    metrics: WrittenTable | None = None


def versions_path(models_path: str) -> str:
    """Return the path of the model registry, which training appends to and scoring reads."""
    return join_path(models_path, "versions")


@writes_to("models_path")
def train(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
) -> TrainingRun:
    """Fit the baseline on a feature table and record the run in the tables under ``models_path``.

    ``coefficients`` and ``metrics`` are partitioned by ``run_id``, so previous runs are preserved.
    If every predictor column has scaling metadata, the model is also registered in ``versions``.
    Metrics are written last, so any run listed there is complete. They include ``data_version``,
    a content hash of the feature table that identifies runs trained on the same data.
    """
    features = read_parquet(spark, features_path)
    model, fit = fit_baseline(features, spec)
    run_id = _new_run_id()
    partition = f"run_id={run_id}"

    coefficients = build_coefficient_table(spark, model.terms)
    write_table(coefficients, join_path(models_path, "coefficients", partition))
    version, scaler = None, Scaler.behind(features)
    if set(spec.predictors) <= set(scaler.scales):
        version = _register_model(
            spark, model, scaler, versions_path(models_path), spec
        )
    data_version = _content_digest(features)
    record = (
        MODEL_TYPE,
        version,
        features_path,
        data_version,
        fit.n_rows,
        fit.rmse,
        fit.r2,
    )
    metrics = create_small_dataframe(spark, [record], _METRICS_SCHEMA)
    write_table(metrics, join_path(models_path, "metrics", partition))
    log.info(
        "Run %s: rmse %.4f and r2 %.4f on %d rows", run_id, fit.rmse, fit.r2, fit.n_rows
    )
    return TrainingRun(run_id, model, fit, version, data_version)


@writes_to("output_path")
def challenge(
    spark: SparkSession,
    clean_path: str,
    output_path: str,
    spec: PanelSpec = DIABETES_OBESITY,
    first_held_out: int = FIRST_HELD_OUT_PERIOD,
) -> ModelComparison:
    """Fit the baseline and the non-linear challenger, and evaluate both on a time-based holdout.

    Writes ``predictions``, the fitted ``model`` and both models' holdout ``metrics`` to a new
    folder under ``output_path``. Without training rows, only an empty predictions table is written.
    """
    run_path = join_path(output_path, _new_run_id())
    columns = [*spec.keys, spec.target, *_PREDICTION_COLUMNS.values()]
    is_holdout = col(spec.period) >= first_held_out

    with cached(
        build_training_rows(read_parquet(spark, clean_path), spec, [spec.region])
    ) as df:
        moments = compute_moments(df.filter(~is_holdout), model_columns(spec))
        if not moments.count:
            log.warning(
                "There are no complete rows before %d to train on", first_held_out
            )
            null_predictions = dict.fromkeys(
                _PREDICTION_COLUMNS.values(), lit(None).cast("double")
            )
            empty_df = df.withColumns(null_predictions).select(*columns).limit(0)
            return ModelComparison(
                write_table(empty_df, join_path(run_path, "predictions"))
            )
        baseline = fit_linear(moments, spec.predictors, spec.target)
        model = fit_challenger(df.filter(~is_holdout), baseline, spec)
        scored_df = model.transform(df.filter(is_holdout)).select(*columns)
        predictions = write_table(scored_df, join_path(run_path, "predictions"))
    model.save(join_path(run_path, "model"))
    metrics = _evaluate_candidate_models(
        predictions.frame, join_path(run_path, "metrics"), spec
    )
    return ModelComparison(predictions, join_path(run_path, "model"), metrics)


def _evaluate_candidate_models(
    predictions: DataFrame, path: str, spec: PanelSpec
) -> WrittenTable:
    prediction_columns = [
        col(name).alias(model) for model, name in _PREDICTION_COLUMNS.items()
    ]
    by_model = predictions.unpivot(
        spec.target, prediction_columns, "model", "guess"
    ).groupBy("model")
    metrics = write_table(by_model.agg(*error_metrics("guess", spec.target)), path)
    for row in metrics.frame.collect():
        log.info(
            "Held out, the %s has rmse %.4f and r2 %.4f", row.model, row.rmse, row.r2
        )
    return metrics


def _content_digest(df: DataFrame) -> str:
    """Hash the column names and rows of ``df``, independent of their order and file layout."""
    hash_inputs = [
        expr for name in sorted(df.columns) for expr in (lit(name), column(name))
    ]
    hash_sum = df.agg(F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))).first()[0]
    return f"{int(hash_sum) % 2**64:016x}"


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def _register_model(
    spark: SparkSession,
    model: LinearModel,
    scaler: Scaler,
    registry_path: str,
    spec: PanelSpec,
) -> int:
    latest_version = None
    if is_committed(spark, registry_path):
        latest_version = (
            spark.read.parquet(registry_path).agg(F.max("model_version")).first()[0]
        )
    version = ModelVersion((latest_version or 0) + 1, model, scaler)
    version.to_frame(spark, spec).write.mode("append").parquet(registry_path)
    return version.number
