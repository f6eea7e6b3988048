"""DuckDB SQL for the expected results of the validation queries."""

from epipanel.queries.ingestion_sql import EXPORT_ROWS
from epipanel.queries.shared_sql import (
    FETCHES,
    MEASURES,
    VALIDATION_RESULT_COLUMNS,
    format_each,
    judged,
)

_CORE_COLUMNS = ["country_code", "year", "target_diabetes", "feature_obesity"]

_RAW = f"""raw AS (
    SELECT Id_diabetes, Id_obesity, country_code, year, {MEASURES},
        count(*) OVER (PARTITION BY country_code, year) AS key_rows
    FROM raw_panel)"""

_COLUMN_ABSENT = (
    "(SELECT 1 - count(*) FROM (DESCRIBE raw_panel) WHERE column_name = '{0}')"
)
_REQUIRED = format_each("('required', '{0}', " + _COLUMN_ABSENT + ")", _CORE_COLUMNS)
_MISSING = format_each(
    "('missing', '{0}', (SELECT count(*) FROM raw WHERE {0} IS NULL))", _CORE_COLUMNS
)
_PERCENT_RANGE = format_each(
    "('percent_range', '{0}', (SELECT count(*) FROM raw WHERE {0} < 0 OR {0} > 100))",
    _CORE_COLUMNS[2:],
)
_YEAR_RANGE = "('year_range', 'year', (SELECT count(*) FROM raw WHERE year < 1975 OR year > 2024))"
_UNIQUE_KEY = (
    "('unique_key', 'country_code,year', (SELECT count(*) FROM raw WHERE key_rows > 1))"
)


def _validation_report_sql(*checks: str) -> str:
    return f"""
WITH {_RAW},
listed AS (
    SELECT [{", ".join(checks)}]::STRUCT(rule VARCHAR, column_name VARCHAR, violations BIGINT)[]
        AS entries),
checks AS (
    SELECT unnest(entries, recursive := true), generate_subscripts(entries, 1) AS turn FROM listed)
SELECT rule, column_name, if(rule = 'missing', 'warning', 'fatal') AS severity, violations,
    violations = 0 AS passed,
    turn IS NOT DISTINCT FROM (
        SELECT min(turn) FROM checks WHERE rule <> 'missing' AND violations > 0) AS stops_run
FROM checks
"""


VALIDATE_RAW_PANEL = _validation_report_sql(
    _REQUIRED, _MISSING, _PERCENT_RANGE, _YEAR_RANGE, _UNIQUE_KEY
)
CHECK_REQUIRED = _validation_report_sql(_REQUIRED)
CHECK_MISSING = _validation_report_sql(_MISSING)
CHECK_PERCENT_RANGE = _validation_report_sql(_PERCENT_RANGE)
CHECK_PERIOD_RANGE = _validation_report_sql(_YEAR_RANGE)
CHECK_UNIQUE_KEY = _validation_report_sql(_UNIQUE_KEY)

VALIDATE_FETCHES = f"WITH {FETCHES} SELECT * FROM verdicts"

VALIDATE_CSV_EXPORTS = f"""
WITH {EXPORT_ROWS}, {judged("export_rows", "file_id")}
SELECT file_id, {VALIDATION_RESULT_COLUMNS} FROM files LEFT JOIN judged USING (file_id)
"""

DUPLICATE_KEY_ROWS = f"""
WITH {_RAW}
SELECT {", ".join(_CORE_COLUMNS)}, Id_diabetes, Id_obesity, key_rows FROM raw WHERE key_rows > 1
"""

QUARANTINE_RAW_ROWS = f"""
WITH {_RAW},
explained AS (
    SELECT * EXCLUDE (key_rows), concat_ws(',',
        if(target_diabetes < 0 OR target_diabetes > 100, 'target_range', NULL),
        if(feature_obesity < 0 OR feature_obesity > 100, 'feature_range', NULL),
        if(year < 1975 OR year > 2024, 'year_range', NULL),
        if(key_rows > 1, 'duplicate_key', NULL)) AS broken
    FROM raw)
SELECT * EXCLUDE (broken), broken = '' AS accepted, nullif(broken, '') AS reasons FROM explained
"""
