"""DuckDB reference SQL for the modelling queries. Assumes the predictors are not collinear."""

from epipanel.queries.shared_sql import (
    BASELINE,
    FEATURES,
    FITTED,
    LEAST_SQUARES,
    PANEL,
    PREDICTION,
    PREDICTOR_LIST,
    PREDICTORS,
    TRAINING,
    lagged,
)

_TRAINING_CTES = f"{PANEL}, {lagged()}, {TRAINING}"
_ERROR_METRICS = (
    "avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse"
)
_R2 = """CASE WHEN min(target_diabetes) < max(target_diabetes)
        THEN 1 - rmse ** 2 / var_pop(target_diabetes) ELSE (rmse < 1e-9)::DOUBLE END AS r2"""

TRAIN_BASELINE = (
    f"WITH {PANEL}, {lagged()}, {FEATURES}, {BASELINE} SELECT * FROM baseline"
)

BASELINE_PREDICTIONS = f"""
WITH {FITTED} SELECT country_code, year, target_diabetes, prediction, -miss AS residual FROM fitted
"""

BASELINE_METRICS = (
    f"WITH {FITTED} SELECT count(*) AS n_rows, {_ERROR_METRICS}, {_R2} FROM fitted"
)

BASELINE_ERROR_BY_REGION = f"""
WITH {FITTED}
SELECT ParentLocation, year // 10 * 10 AS decade, count(*) AS n_rows, {_ERROR_METRICS}
FROM fitted GROUP BY 1, 2
"""

BACKTEST_BY_YEAR = f"""
WITH {_TRAINING_CTES},
samples AS (
    SELECT fold, 1 AS weight, {PREDICTOR_LIST} AS x, target_diabetes AS y
    FROM (SELECT DISTINCT year AS fold FROM training) JOIN training ON year < fold
    QUALIFY count(*) OVER (PARTITION BY fold) >= 30),
{LEAST_SQUARES}
SELECT year, n_train, count(*) AS n_test, avg(miss) AS bias, sqrt(avg(miss ** 2)) AS rmse
FROM (SELECT *, {PREDICTION} - target_diabetes AS miss FROM training JOIN models ON year = fold)
GROUP BY year, n_train
"""

CROSS_VALIDATE_BY_REGION = f"""
WITH {_TRAINING_CTES},
samples AS (
    SELECT fold, 1 AS weight, {PREDICTOR_LIST} AS x, target_diabetes AS y
    FROM (SELECT DISTINCT ParentLocation AS fold FROM training)
    JOIN training ON ParentLocation IS DISTINCT FROM fold),
{LEAST_SQUARES}
SELECT ParentLocation, coalesce(max(n_train), 0) AS n_train, count(*) AS n_test, avg(miss) AS bias,
    sqrt(avg(miss ** 2)) AS rmse, {_R2}
FROM (
    SELECT *, {PREDICTION} - target_diabetes AS miss
    FROM training LEFT JOIN models ON ParentLocation IS NOT DISTINCT FROM fold)
GROUP BY ParentLocation
"""

INTERVAL_WEIGHTED_FIT = f"""
WITH {_TRAINING_CTES},
samples AS (
    SELECT 0 AS fold, 1 / (High_diabetes - Low_diabetes) ** 2 AS weight, {PREDICTOR_LIST} AS x,
        target_diabetes AS y
    FROM training WHERE High_diabetes > Low_diabetes),
{LEAST_SQUARES},
fit AS (
    SELECT sqrt(sum(weight * (intercept + list_dot_product(x, betas) - y) ** 2) / sum(weight))
        AS weighted_rmse
    FROM samples, models)
SELECT unnest({["intercept", *PREDICTORS]}) AS term,
    unnest(list_prepend(intercept, betas)) AS coefficient, n_train AS n_rows, weighted_rmse
FROM models, fit
"""
