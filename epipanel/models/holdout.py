"""Out-of-sample evaluation of the baseline model.

The data is whitened and then aggregated once per fold. Each training set is derived by adding or
subtracting fold moments, so the number of passes does not depend on the number of fits.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping

from epipanel.models.axes import Axes
from epipanel.models.design import collect_period_aggregates, model_columns
from epipanel.models.linear import FitMetrics, fit_linear
from epipanel.models.moments import Moments, moment_summary, compute_moments
from epipanel.sources.scratch import cached, materialize
from epipanel.sources.tables import create_small_dataframe
from epipanel.spec import DIABETES_OBESITY, PanelSpec

_FOLD_RESULT_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("n_train", "n_test")],
        *[(name, pa.float64()) for name in ("bias", "rmse", "r2")],
    ]
)


def backtest(
    rows: DataFrame, spec: PanelSpec = DIABETES_OBESITY, min_train: int = 30
) -> DataFrame:
    """Run an expanding-window backtest on each period with at least ``min_train`` earlier rows."""
    columns = model_columns(spec)
    with cached(rows.select(spec.period, *columns)) as rows:
        axes = Axes.of(compute_moments(rows, columns))
        period_summaries = collect_period_aggregates(
            axes.measure(rows), spec, moment_summary(axes.names)
        )

    train, results = Moments.empty(axes.names), []
    for period, summary in period_summaries:
        test = Moments.from_summary(axes.names, summary)
        if train.count >= min_train:
            metrics = _evaluate_fold(train, test, axes, spec)
            results.append(
                (period, train.count, test.count, metrics.bias, metrics.rmse)
            )
        train += test
    schema = f"{spec.period} long, n_train long, n_test long, bias double, rmse double"
    return create_small_dataframe(rows.sparkSession, results, schema)


def cross_validate(
    rows: DataFrame, fold_col: str, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Run leave-one-group-out cross-validation on ``fold_col``, treating null as its own fold.

    Only the grand total is collected to the driver. Folds are fitted on the executors, so this
    scales to one fold per entity.
    """
    columns = model_columns(spec)
    with cached(rows.select(fold_col, *columns)) as rows:
        axes = Axes.of(compute_moments(rows, columns))
        is_total = grouping(fold_col) == 1
        summary = moment_summary(axes.names)
        rollup_df = axes.measure(rows).rollup(fold_col).agg(is_total, summary)
        summaries_df = materialize(
            rollup_df.toDF(fold_col, "is_total", "summary"), "folds"
        ).frame
    grand_total = summaries_df.filter("is_total").first()
    total_moments = grand_total and Moments.from_summary(
        axes.names, grand_total.summary
    )

    def evaluate_holdout(summary: dict) -> dict:
        test = Moments.from_summary(axes.names, summary)
        train = total_moments - test
        row_counts = {"n_train": train.count, "n_test": test.count}
        if not train.count:
            return row_counts
        return row_counts | vars(_evaluate_fold(train, test, axes, spec))

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                evaluate_holdout(summary)
                for summary in batch.column("summary").to_pylist()
            ]
            result_batch = pa.RecordBatch.from_pylist(results, _FOLD_RESULT_SCHEMA)
            yield result_batch.add_column(0, fold_col, batch.column(fold_col))

    fold_type = rows.schema[fold_col].dataType.simpleString()
    schema = f"{fold_col} {fold_type}, n_train long, n_test long, bias double, rmse double, r2 double"
    return summaries_df.filter(~col("is_total")).mapInArrow(evaluate_batches, schema)


def _evaluate_fold(
    train: Moments, test: Moments, axes: Axes, spec: PanelSpec
) -> FitMetrics:
    model = fit_linear(axes.restore(train), spec.predictors, spec.target)
    return model.evaluate(axes.restore(test))
