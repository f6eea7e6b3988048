"""Shared common table expressions (CTEs) used to build the DuckDB versions of the queries."""

from collections.abc import Sequence

from epipanel.sources.dataset import RECORD_SCHEMA

LAGS = ["obesity_lag_1y", "obesity_lag_2y", "obesity_lag_3y"]
PREDICTORS = ["feature_obesity", *LAGS]
SCALABLE_COLUMNS = ["feature_obesity", "target_diabetes", *LAGS]


def format_each(template: str, values: Sequence, separator: str = ", ") -> str:
    return separator.join(template.format(value) for value in values)


def number(name: str) -> str:
    # A comparison with NaN would be optimised away, since Parquet statistics exclude NaN.
    return f"if(isnan({name}), NULL, {name})"


def numbers(*names: str) -> str:
    return ", ".join(f"{number(name)} AS {name}" for name in names)


def parse_double_sql(expr: str) -> str:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"if(regexp_full_match({expr}, '{decimal_pattern}'), TRY_CAST({expr} AS DOUBLE), NULL)"


def round_sql(expr: str, decimals: int) -> str:
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


def correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


MEASURES = numbers("target_diabetes", "feature_obesity")

PANEL = f"""panel AS (
    SELECT * REPLACE (
        {MEASURES}, {numbers("Low_diabetes", "High_diabetes", "Low_obesity", "High_obesity")})
    FROM clean_panel)"""

_LAG = "if(country_code IS NULL, NULL, lag(feature_obesity, {0}) OVER series) AS obesity_lag_{0}y"


def lagged(source: str = "panel", cte_name: str = "lagged", max_lag: int = 3) -> str:
    return f"""{cte_name} AS (
    SELECT *, {format_each(_LAG, range(1, max_lag + 1))}
    FROM {source} WHERE year IS NOT NULL
    WINDOW series AS (PARTITION BY country_code ORDER BY year))"""


_Z_SCORE = """CASE WHEN min({0}) OVER () < max({0}) OVER ()
        THEN ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END AS {0}_scaled"""

FEATURES = f"""features AS (
    SELECT country_code, year, target_diabetes, feature_obesity, {", ".join(LAGS)},
        {format_each(_Z_SCORE, SCALABLE_COLUMNS)}
    FROM lagged)"""

TRAINING = f"""training AS (
    SELECT * FROM lagged
    WHERE {format_each("{} IS NOT NULL", [*PREDICTORS, "target_diabetes"], " AND ")})"""


def gauss_jordan_sql(size: int = 4) -> str:
    """Build CTEs that run Gauss-Jordan elimination on the augmented matrix ``step_0(fold, i, j, c)``.

    The result is ``solved(fold, betas)``. The system must have full rank.
    """
    steps = [f"""step_{k} AS (
    SELECT fold, i, j, if(i = {k}, c / pivot_value, c - in_row * in_column / pivot_value) AS c
    FROM (
        SELECT *, max(if(i = {k} AND j = {k}, c, NULL)) OVER (PARTITION BY fold) AS pivot_value,
            max(if(j = {k}, c, NULL)) OVER (PARTITION BY fold, i) AS in_row,
            max(if(i = {k}, c, NULL)) OVER (PARTITION BY fold, j) AS in_column
        FROM step_{k - 1}))""" for k in range(1, size + 1)]
    return f"""{", ".join(steps)},
solved AS (
    SELECT fold, list(c ORDER BY i) AS betas FROM step_{size}
    WHERE i <= {size} AND j = {size + 1} GROUP BY fold)"""


# Fits weighted least squares per fold: samples(fold, weight, x, y) -> models(fold, intercept, betas).
LEAST_SQUARES = f"""entries AS (
    SELECT fold, weight, i, j, list_append(x, y)[i] AS a, list_append(x, y)[j] AS b
    FROM samples, range(1, 6) matrix_rows(i), range(1, 6) matrix_columns(j)),
step_0 AS (
    SELECT fold, i, j, fsum(weight * (a - mean_a) * (b - mean_b)) AS c
    FROM (
        SELECT *, sum(weight * a) OVER entry / sum(weight) OVER entry AS mean_a,
            sum(weight * b) OVER entry / sum(weight) OVER entry AS mean_b
        FROM entries WINDOW entry AS (PARTITION BY fold, i, j))
    GROUP BY fold, i, j),
{gauss_jordan_sql()},
models AS (
    SELECT s.fold, betas, count(*) AS n_train,
        sum(weight * (y - list_dot_product(x, betas))) / sum(weight) AS intercept
    FROM samples s JOIN solved ON s.fold IS NOT DISTINCT FROM solved.fold GROUP BY s.fold, betas)"""

PREDICTOR_LIST = f"[{', '.join(PREDICTORS)}]"
PREDICTION = f"intercept + list_dot_product({PREDICTOR_LIST}, betas)"

FITTED = f"""{PANEL}, {lagged()}, {TRAINING},
samples AS (
    SELECT 0 AS fold, 1 AS weight, {PREDICTOR_LIST} AS x, target_diabetes AS y FROM training),
{LEAST_SQUARES},
fitted AS (
    SELECT training.*, {PREDICTION} AS prediction, prediction - target_diabetes AS miss
    FROM training, models)"""

# Fits the baseline model on "features", producing baseline(term, coefficient, n_rows, rmse, r2).
BASELINE = f"""samples AS (
    SELECT 0 AS fold, 1 AS weight, [{format_each("{}_scaled", PREDICTORS)}] AS x, target_diabetes AS y
    FROM features WHERE list_count(x) = 4 AND y IS NOT NULL),
{LEAST_SQUARES},
fit AS (
    SELECT count(*) AS n_rows, sqrt(avg((intercept + list_dot_product(x, betas) - y) ** 2)) AS rmse,
        1 - rmse ** 2 / var_pop(y) AS r2
    FROM samples, models),
baseline AS (
    SELECT unnest(['intercept', {format_each("'{}_scaled'", PREDICTORS)}]) AS term,
        unnest(list_prepend(intercept, betas)) AS coefficient, fit.*
    FROM models, fit)"""


def revised(updates_table: str) -> str:
    """Build upsert CTEs: ``valid`` updates, ``winners`` (latest per key) and the ``merged`` panel."""
    return f"""{PANEL},
valid AS (
    SELECT * FROM (SELECT DISTINCT * REPLACE ({MEASURES}) FROM {updates_table})
    WHERE country_code IS NOT NULL AND year BETWEEN 1975 AND 2024
        AND coalesce(target_diabetes, 0) BETWEEN 0 AND 100
        AND coalesce(feature_obesity, 0) BETWEEN 0 AND 100),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY country_code, year ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1),
merged AS (
    SELECT country_code, year,
        if(update_id IS NULL, p.target_diabetes, w.target_diabetes) AS target_diabetes,
        if(update_id IS NULL, p.feature_obesity, w.feature_obesity) AS feature_obesity,
        update_id,
        CASE WHEN update_id IS NULL THEN 'kept' WHEN p.known THEN 'updated' ELSE 'inserted' END
            AS action
    FROM (SELECT *, true AS known FROM panel) p FULL JOIN winners w USING (country_code, year))"""


UPDATES = revised("panel_updates")


def _record_field_sql(name: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"record ->> '{name}' AS {name}"
    is_number = f"json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"if({is_number}, TRY_CAST(record ->> '{name}' AS {sql_type}), NULL) AS {name}"
    )


DOCUMENTS = """documents AS (
    SELECT document_id, fetch_id, indicator_code, listed,
        json_array_length(listed)::BIGINT AS n_records,
        CASE WHEN NOT answered THEN 'failed' WHEN listed IS NULL THEN 'malformed'
            WHEN n_records = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM (
        SELECT *, coalesce(http_status < 400, false) AS answered,
            json_extract(if(answered AND json_valid(body), body, NULL), '$.value') AS content,
            if(json_type(content) = 'ARRAY', content, NULL) AS listed
        FROM feed_documents))"""

RECORDS = f"""{DOCUMENTS},
records AS (
    SELECT document_id, record_no, fetch_id, indicator_code,
        {", ".join(_record_field_sql(f.name, f.dataType.simpleString()) for f in RECORD_SCHEMA)}
    FROM (
        SELECT document_id, fetch_id, indicator_code, unnest(listed::JSON[]) AS record,
            unnest(range(1, n_records + 1))::INTEGER AS record_no
        FROM documents WHERE status = 'ok'))"""


def joined(source: str, indicator_col: str, extra_keys: Sequence[str] = ()) -> str:
    join_keys = {"SpatialDim": "country_code", "TimeDim": "year", "Dim1": "Dim1"}
    join_keys["ParentLocation"] = "ParentLocation"
    left_aliases = {f: f"{f}_diabetes" for f in RECORD_SCHEMA.names} | join_keys
    right_aliases = {
        f: f"{f}_obesity" for f in RECORD_SCHEMA.names if f not in join_keys
    }
    left_aliases["NumericValue"], right_aliases["NumericValue"] = (
        "target_diabetes",
        "feature_obesity",
    )
    columns = [
        *[f"d.{key}" for key in extra_keys],
        *[f"d.{field} AS {alias}" for field, alias in left_aliases.items()],
        *[f"o.{field} AS {alias}" for field, alias in right_aliases.items()],
    ]
    return f"""joined AS (
    SELECT {", ".join(columns)}
    FROM {source} d JOIN {source} o
        ON {format_each("d.{0} IS NOT DISTINCT FROM o.{0}", [*extra_keys, *join_keys], " AND ")}
    WHERE d.{indicator_col} = 'NCD_GLUC_04' AND o.{indicator_col} = 'NCD_BMI_30A' AND d.Dim1 = 'SEX_BTSX')"""


def judged(source: str, group_key: str) -> str:
    """Build a CTE with the first failed validation rule for each ``group_key`` in ``source``."""
    return f"""judged AS (
    SELECT {group_key}, n_rows, n_missing,
        CASE WHEN target > 0 THEN 'target_range' WHEN feature > 0 THEN 'feature_range'
            WHEN period > 0 THEN 'year_range' WHEN repeated > 0 THEN 'duplicate_key' END AS broken,
        coalesce(nullif(target, 0), nullif(feature, 0), nullif(period, 0), repeated) AS violations
    FROM (
        SELECT {group_key}, count(*) AS n_rows,
            4 * count(*) - count(country_code) - count(year) - count(target_diabetes)
                - count(feature_obesity) AS n_missing,
            count(*) FILTER (target_diabetes NOT BETWEEN 0 AND 100) AS target,
            count(*) FILTER (feature_obesity NOT BETWEEN 0 AND 100) AS feature,
            count(*) FILTER (year NOT BETWEEN 1975 AND 2024) AS period,
            count(*) FILTER (key_rows > 1) AS repeated
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {group_key}, country_code, year) AS key_rows
            FROM {source})
        GROUP BY {group_key}))"""


_NULL_IF_REJECTED = "if(refusal IS NULL, coalesce({0}, 0), NULL) AS {0}"

VALIDATION_RESULT_COLUMNS = f"""coalesce(refusal, broken, 'passed') AS verdict,
    {format_each(_NULL_IF_REJECTED, ["n_rows", "n_missing", "violations"])}"""

FETCHES = f"""{RECORDS}, {joined("records", "indicator_code", ["fetch_id"])},
{judged("joined", "fetch_id")},
fetches AS (
    SELECT fetch_id, if(count(*) FILTER (
        status = 'ok' AND indicator_code IN ('NCD_GLUC_04', 'NCD_BMI_30A')) < 2, 'incomplete', NULL)
        AS refusal
    FROM documents GROUP BY fetch_id),
verdicts AS (SELECT fetch_id, {VALIDATION_RESULT_COLUMNS} FROM fetches LEFT JOIN judged USING (fetch_id)),
passed AS (
    SELECT * FROM joined
    WHERE fetch_id IN (SELECT fetch_id FROM verdicts WHERE verdict = 'passed'))"""

CLEAN_COLUMNS = f"""country_code, year, ParentLocation,
    ParentLocationCode_diabetes AS ParentLocationCode, {MEASURES},
    {numbers("Low_diabetes", "High_diabetes", "Low_obesity", "High_obesity")}"""

TREND_AGGREGATES = """count(target_diabetes) AS n_targets, avg(target_diabetes) AS mean_target,
    if(n_targets >= 5, regr_slope(target_diabetes, year), NULL) AS slope"""


def summary_stats_sql(expr: str) -> str:
    stats = {
        "mean": f"avg({expr})",
        "std": f"stddev_samp({expr})",
        "min_value": f"min({expr})",
        **{f"p{pct}": f"quantile_cont({expr}, 0.{pct})" for pct in (25, 50, 75)},
        "max_value": f"max({expr})",
    }
    columns = [f"{round_sql(stat, 2)} AS {name}" for name, stat in stats.items()]
    return ", ".join([f"count({expr}) AS n_values", *columns])
