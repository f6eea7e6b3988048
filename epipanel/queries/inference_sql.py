"""DuckDB reference SQL for the inference queries."""

from epipanel.queries.shared_sql import (
    PANEL,
    PREDICTORS,
    TRAINING,
    format_each,
    lagged,
    number,
    numbers,
)

_NEW_ROWS = f"""kept AS (
    SELECT country_code, year, row_id, {numbers("feature_obesity")} FROM scoring_rows
    WHERE country_code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY country_code, year)),
{lagged("kept", "new_rows")}"""

_VERSION_PREDICTION = "intercept + " + " + ".join(
    f"coef_{k} * ({name} - mean_{k}) / std_{k}" for k, name in enumerate(PREDICTORS)
)

_TRAINED_Z_SCORE = """(n.{0} - (SELECT avg({0}) FROM lagged))
        / (SELECT stddev_pop({0}) FROM lagged HAVING min({0}) < max({0})) AS {0}_scaled"""

SCALE_NEW_ROWS = f"""
WITH {PANEL}, {lagged()}, {_NEW_ROWS}
SELECT country_code, year, row_id, {format_each(_TRAINED_Z_SCORE, PREDICTORS)} FROM new_rows n
"""

SCORE_NEW_ROWS = f"""
WITH {_NEW_ROWS}
SELECT country_code, year, row_id, model_version, {_VERSION_PREDICTION} AS prediction
FROM new_rows, (FROM model_versions ORDER BY model_version DESC LIMIT 1)
"""

COMPARE_MODEL_VERSIONS = f"""
WITH {PANEL}, {lagged()}, {TRAINING},
graded AS (
    SELECT model_version, count(miss) AS n_rows, avg(miss) AS bias, sqrt(avg(miss ** 2)) AS rmse,
        CASE WHEN min(target_diabetes) < max(target_diabetes)
            THEN 1 - rmse ** 2 / var_pop(target_diabetes) ELSE (rmse < 1e-9)::DOUBLE END AS r2
    FROM (
        SELECT *, {_VERSION_PREDICTION} - target_diabetes AS miss
        FROM model_versions LEFT JOIN training ON true)
    GROUP BY model_version)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), model_version DESC)::INTEGER AS rmse_rank
FROM graded
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    FROM (
        SELECT false AS is_new, {number("feature_obesity")} AS value FROM clean_panel
        UNION ALL SELECT true, {number("feature_obesity")} FROM scoring_rows)
    WHERE value IS NOT NULL),
ranked AS (
    SELECT value, count(*) OVER (ORDER BY value) AS reach, count(*) OVER () AS size
    FROM sides WHERE NOT is_new),
edges AS (
    SELECT bin,
        (SELECT min(value) FROM ranked WHERE bin < 10 AND 10 * reach >= bin * size) AS upper_edge
    FROM range(1, 11) bins(bin)),
binned AS (
    SELECT is_new, (SELECT 1 + count(*) FROM edges WHERE upper_edge < value) AS bin FROM sides),
shares AS (
    SELECT bin::INTEGER AS bin, upper_edge, count(*) FILTER (NOT is_new) AS n_train,
        count(*) FILTER (is_new) AS n_new, n_train / sum(n_train) OVER () AS p,
        n_new / sum(n_new) OVER () AS q
    FROM edges LEFT JOIN binned USING (bin) GROUP BY 1, 2)
SELECT * EXCLUDE (p, q), CASE WHEN n_train > 0 AND n_new > 0 THEN (q - p) * ln(q / p) END AS psi
FROM shares
"""
