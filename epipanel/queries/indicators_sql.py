"""DuckDB reference SQL for the indicator queries."""

from epipanel.queries.indicators import PANEL_LABELS
from epipanel.queries.shared_sql import (
    correlation,
    summary_stats_sql,
    format_each,
    number,
    numbers,
)

_CELLS = f"""cells AS (
    SELECT IndicatorCode AS indicator_code, SpatialDim AS country_code, TimeDim AS year,
        least(greatest(avg(NumericValue), min(NumericValue)), max(NumericValue)) AS value
    FROM observations
    WHERE Dim1 = 'SEX_BTSX' AND SpatialDim IS NOT NULL AND TimeDim IS NOT NULL
        AND {number("NumericValue")} IS NOT NULL
    GROUP BY 1, 2, 3)"""

_OBSERVATION_KEY = "IndicatorCode, SpatialDim, TimeDim, Dim1, Dim2, Dim3"

VALIDATE_INDICATORS = f"""
WITH counted AS (
    SELECT *, IndicatorCode AS indicator_code, {number("NumericValue")} AS amount,
        count(*) OVER (PARTITION BY {_OBSERVATION_KEY}) AS key_rows
    FROM observations)
SELECT indicator_code, label, count(Id) AS n_rows, count(DISTINCT SpatialDim) AS n_countries,
    min(TimeDim) AS first_year, max(TimeDim) AS last_year, count(Id) - count(amount) AS n_missing,
    count(*) FILTER (unit = 'percent' AND (amount < 0 OR amount > 100)) AS n_bad_percent,
    count(*) FILTER (TimeDim < 1975 OR TimeDim > 2024) AS n_bad_year,
    count(*) FILTER (key_rows > 1) AS n_duplicate
FROM counted FULL JOIN indicators USING (indicator_code) GROUP BY 1, 2
"""

MISSPELT_COUNTRY_CODES = """
SELECT SpatialDim AS country_code, upper(trim(SpatialDim, ' ')) AS proper_code, count(*) AS n_rows,
    count(DISTINCT IndicatorCode) AS n_indicators
FROM observations WHERE SpatialDim <> proper_code GROUP BY 1, 2
"""

INTERVAL_FAULTS = f"""
SELECT IndicatorCode AS indicator_code, count(Low) FILTER (High IS NOT NULL) AS n_intervals,
    count(*) FILTER (Low > High) AS n_reversed, count(*) FILTER (Low = High) AS n_empty,
    count(*) FILTER (Low <= High AND (NumericValue < Low OR NumericValue > High)) AS n_off_estimate
FROM (SELECT IndicatorCode, {numbers("Low", "High", "NumericValue")} FROM observations) GROUP BY 1
"""

LATEST_OBSERVATIONS = rf"""
SELECT {_OBSERVATION_KEY}, Id, NumericValue, Low, High, Date, count(DISTINCT Id) OVER figure AS n_versions
FROM (
    SELECT *, if(regexp_full_match(Date, '[\d-]{{10}}T[\d:]{{8}}(\.\d+)?(Z|[+-]\d\d(:\d\d)?)'),
        TRY_CAST(Date AS TIMESTAMPTZ), NULL) AS released
    FROM observations)
WINDOW figure AS (PARTITION BY {_OBSERVATION_KEY})
QUALIFY row_number() OVER (figure ORDER BY released DESC NULLS LAST, Id DESC) = 1
"""

DESCRIBE_INDICATORS = f"""
SELECT IndicatorCode, Dim1, {summary_stats_sql(number("NumericValue"))} FROM observations GROUP BY 1, 2
"""

INDICATOR_LAG_FEATURES = f"""
WITH {_CELLS}
SELECT *, {format_each("lag(value, {0}) OVER series AS lag_{0}", [1, 2, 3])},
    CASE WHEN min(value) OVER whole < max(value) OVER whole
        THEN (value - avg(value) OVER whole) / stddev_pop(value) OVER whole END AS value_scaled
FROM cells
WINDOW series AS (PARTITION BY indicator_code, country_code ORDER BY year),
    whole AS (PARTITION BY indicator_code)
"""

WIDE_INDICATOR_PANEL = f"""
WITH {_CELLS},
chosen AS (
    SELECT label, min(indicator_code) AS indicator_code FROM indicators
    WHERE label IN {PANEL_LABELS} GROUP BY label)
SELECT country_code, year, {format_each("max(value) FILTER (label = '{0}') AS {0}", PANEL_LABELS)},
    count(*)::INTEGER AS n_indicators
FROM cells JOIN chosen USING (indicator_code) GROUP BY country_code, year
"""

INDICATOR_CORRELATIONS = f"""
WITH {_CELLS}
SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS n,
    {correlation("a.value", "b.value")} AS r
FROM cells a JOIN cells b USING (country_code, year)
WHERE a.indicator_code < b.indicator_code GROUP BY 1, 2
"""

_DEMEAN_BY_COUNTRY = """
        if(min({0}) OVER country < max({0}) OVER country, {0} - avg({0}) OVER country, 0) AS d{0}"""

LAGGED_PREDICTOR_SCREEN = f"""
WITH {_CELLS},
pairs AS (
    SELECT p.indicator_code, (t.year - p.year)::INTEGER AS lag_years, country_code,
        p.value AS x, t.value AS y
    FROM cells t JOIN cells p USING (country_code)
    WHERE t.indicator_code = 'NCD_GLUC_04' AND p.indicator_code <> 'NCD_GLUC_04'
        AND t.year - p.year BETWEEN 0 AND 5),
demeaned AS (
    SELECT *, {format_each(_DEMEAN_BY_COUNTRY, ["x", "y"])} FROM pairs
    WINDOW country AS (PARTITION BY indicator_code, lag_years, country_code))
SELECT indicator_code, lag_years, count(*) AS n, {correlation("x", "y")} AS r,
    {correlation("dx", "dy")} AS r_within
FROM demeaned GROUP BY 1, 2
"""

TOP_COUNTRIES_BY_INDICATOR = f"""
WITH {_CELLS},
scores AS (
    SELECT indicator_code, 'mean' AS ranking, country_code, avg(value) AS score
    FROM cells GROUP BY indicator_code, country_code
    UNION ALL
    SELECT indicator_code, 'slope', country_code, regr_slope(value, year)
    FROM cells GROUP BY indicator_code, country_code HAVING count(*) >= 5)
SELECT indicator_code, ranking,
    row_number() OVER (
        PARTITION BY indicator_code, ranking ORDER BY round(score, 9) DESC, country_code
    )::INTEGER AS place,
    country_code, score
FROM scores QUALIFY place <= 10
"""
