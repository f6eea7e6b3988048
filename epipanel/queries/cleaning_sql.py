"""DuckDB reference SQL for the cleaning queries."""

from epipanel.queries.shared_sql import CLEAN_COLUMNS, parse_double_sql

CLEAN_RAW_PANEL = f"SELECT {CLEAN_COLUMNS} FROM raw_panel"

RAW_WITHOUT_METADATA = """
SELECT country_code, ParentLocationCode_diabetes, ParentLocation, year, target_diabetes,
    Low_diabetes, High_diabetes, ParentLocationCode_obesity, feature_obesity, Low_obesity,
    High_obesity
FROM raw_panel
"""

RAW_WITH_ONE_REGION_CODE = """
SELECT * EXCLUDE (ParentLocationCode_obesity)
    RENAME (ParentLocationCode_diabetes AS ParentLocationCode)
FROM raw_panel
"""

NUMERIC_DISPLAY_VALUES = (
    f"SELECT Id, {parse_double_sql('Value')} AS Value FROM observations"
)

NUMERIC_YEAR_LABELS = f"SELECT Id, {parse_double_sql('TimeDimensionValue')}::BIGINT AS year FROM observations"

REGION_CODE_MISMATCHES = """
SELECT ParentLocationCode_diabetes AS code_diabetes, ParentLocationCode_obesity AS code_obesity,
    count(*) AS n_rows, count(DISTINCT country_code) AS n_countries
FROM raw_panel WHERE (code_diabetes = code_obesity) IS NOT TRUE GROUP BY 1, 2
"""
