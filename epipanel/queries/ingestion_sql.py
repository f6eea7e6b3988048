"""DuckDB reference SQL for the ingestion queries."""

from epipanel.queries.shared_sql import (
    DOCUMENTS,
    RECORDS,
    format_each,
    joined,
    parse_double_sql,
)

INGEST_FEEDS = f"""
WITH {RECORDS}, {joined("records", "indicator_code", ["fetch_id"])} SELECT * FROM joined
"""

SCAN_FEED_RECORDS = f"WITH {RECORDS} SELECT * EXCLUDE (indicator_code) FROM records"

FEED_COMPLETENESS = f"""
WITH {DOCUMENTS},
expected AS (
    SELECT DISTINCT fetch_id, unnest(['NCD_GLUC_04', 'NCD_BMI_30A']) AS indicator_code
    FROM documents)
SELECT fetch_id, indicator_code, coalesce(d.status, 'absent') AS status, n_records,
    bool_and(d.status IS NOT DISTINCT FROM 'ok') OVER (PARTITION BY fetch_id) AS fetch_complete
FROM expected LEFT JOIN documents d USING (fetch_id, indicator_code)
"""

_CORE_COLUMNS = ["country_code", "year", "target_diabetes", "feature_obesity"]
_CELL = "nullif(nullif(fields[list_position(names, '{0}')], ''), 'NA') AS {0}"
_NUMERIC_CASTS = ", ".join(
    f"{parse_double_sql(name)} AS {name}" for name in _CORE_COLUMNS[1:]
)

EXPORT_ROWS = rf"""tabulated AS (
    SELECT file_id, file_name, [
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)]
        FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') IF trim(line) <> ''
    ] AS lines
    FROM csv_exports),
files AS (
    SELECT file_id, lines, CASE WHEN file_name NOT LIKE '%.csv' THEN 'unsupported_format'
        WHEN NOT coalesce(list_has_all(lines[1], {_CORE_COLUMNS}), false) THEN 'missing_column'
        END AS refusal
    FROM tabulated),
cells AS (
    SELECT file_id, {format_each(_CELL, _CORE_COLUMNS)}
    FROM (
        SELECT file_id, lines[1] AS names, unnest(lines[2:]) AS fields
        FROM files WHERE refusal IS NULL)),
export_rows AS (SELECT file_id, country_code, {_NUMERIC_CASTS} FROM cells)"""

COERCE_CSV_EXPORTS = f"""
WITH {EXPORT_ROWS}
SELECT * REPLACE (TRY_CAST(year AS BIGINT) AS year) FROM export_rows
WHERE file_id NOT IN (
    SELECT file_id FROM export_rows WHERE year IS DISTINCT FROM TRY_CAST(year AS BIGINT))
"""

BOTH_SEXES_RECORDS = "SELECT * FROM observations WHERE Dim1 = 'SEX_BTSX'"

DIABETES_RECORDS = """
SELECT * RENAME (SpatialDim AS country_code, TimeDim AS year, NumericValue AS target_diabetes)
FROM observations WHERE IndicatorCode = 'NCD_GLUC_04'
"""

JOIN_INDICATORS = f"WITH {joined('observations', 'IndicatorCode')} SELECT * FROM joined"

JOIN_KEY_AUDIT = """
SELECT SpatialDim AS country_code, TimeDim AS year, ParentLocation,
    count(*) FILTER (IndicatorCode = 'NCD_GLUC_04') AS n_diabetes,
    count(*) FILTER (IndicatorCode = 'NCD_BMI_30A') AS n_obesity,
    n_diabetes * n_obesity AS n_joined,
    CASE WHEN n_diabetes = 0 THEN 'no_diabetes' WHEN n_obesity = 0 THEN 'no_obesity'
        ELSE 'multiplied' END AS problem
FROM observations
WHERE Dim1 = 'SEX_BTSX' AND IndicatorCode IN ('NCD_GLUC_04', 'NCD_BMI_30A')
GROUP BY 1, 2, 3 HAVING NOT (n_diabetes = 1 AND n_obesity = 1)
"""
