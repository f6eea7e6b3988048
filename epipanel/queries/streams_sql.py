"""DuckDB SQL for the expected result of each streaming job after it has processed all input."""

from epipanel.queries.inference_sql import SCORE_NEW_ROWS
from epipanel.queries.shared_sql import (
    BASELINE,
    CLEAN_COLUMNS,
    FEATURES,
    FETCHES,
    MEASURES,
    TREND_AGGREGATES,
    UPDATES,
    joined,
    lagged,
    number,
)

STREAM_INGEST_FEEDS = f"WITH {FETCHES} SELECT fetch_id, {CLEAN_COLUMNS} FROM passed"

STREAM_JOIN_INDICATORS = f"""
WITH {joined("observations", "IndicatorCode")}
SELECT DISTINCT Id_diabetes, Id_obesity, country_code, year, ParentLocation, target_diabetes,
    feature_obesity
FROM joined
"""

STREAM_VALIDATION_COUNTS = f"""
SELECT coalesce(published_at, received_at)::DATE AS day, count(*) AS n_updates,
    count(*) FILTER (
        country_code IS NULL OR year IS NULL OR target_diabetes IS NULL OR feature_obesity IS NULL
    ) AS n_missing,
    count(*) FILTER (
        target_diabetes NOT BETWEEN 0 AND 100 OR feature_obesity NOT BETWEEN 0 AND 100
    ) AS n_bad_percent,
    count(*) FILTER (year NOT BETWEEN 1975 AND 2024) AS n_bad_year,
    count(*) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS n_late
FROM (SELECT DISTINCT * REPLACE ({MEASURES}) FROM panel_updates) GROUP BY 1
"""

STREAM_DUPLICATE_KEYS = """
SELECT IndicatorCode AS indicator_code, SpatialDim AS country_code, TimeDim AS year,
    count(*) AS n_rows, min(Id) AS min_id, max(Id) AS max_id, min_id = max_id AS only_repeats
FROM observations WHERE Dim1 = 'SEX_BTSX' GROUP BY 1, 2, 3 HAVING n_rows > 1
"""

STREAM_YEARLY_STATS = f"""
SELECT IndicatorCode AS indicator_code, TimeDim AS year, count(*) AS n_values,
    avg(NumericValue) AS mean, stddev_pop(NumericValue) AS std
FROM (SELECT DISTINCT * FROM observations)
WHERE Dim1 = 'SEX_BTSX' AND TimeDim IS NOT NULL AND {number("NumericValue")} IS NOT NULL
GROUP BY 1, 2
"""

STREAM_UPSERT_PANEL = f"WITH {UPDATES} SELECT * EXCLUDE (action) FROM merged"

STREAM_COUNTRY_TRENDS = f"""
WITH {UPDATES}
SELECT country_code, {TREND_AGGREGATES} FROM merged
WHERE year IS NOT NULL AND country_code IN (SELECT country_code FROM valid) GROUP BY country_code
"""

STREAM_REFIT_BASELINE = f"""
WITH {UPDATES}, {lagged("merged")}, {FEATURES}, {BASELINE} SELECT * FROM baseline
"""

STREAM_SCORE_ROWS = SCORE_NEW_ROWS
