"""DuckDB reference SQL for the exploration queries."""

from epipanel.queries.features_sql import BUILD_FEATURES, CORE_PANEL
from epipanel.queries.shared_sql import (
    LAGS,
    PANEL,
    TREND_AGGREGATES,
    correlation,
    summary_stats_sql,
    format_each,
    number,
    round_sql,
)

RAW_TABLE_SHAPE = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE raw_panel))::INTEGER AS n_columns
FROM raw_panel
"""

PREVIEW_RAW_PANEL = f"""
SELECT row_number() OVER (ORDER BY country_code, year, Id_diabetes, Id_obesity)::INTEGER AS row_no,
    *
FROM ({RAW_TABLE_SHAPE}), raw_panel QUALIFY row_no <= 10
"""


def _missing_profile_sql(table: str) -> str:
    return f"""
WITH flags AS (
    SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
    FROM {table})
SELECT column_name, count(*) FILTER (absent) AS n_missing, count(*) AS n_rows,
    {round_sql("100 * n_missing / n_rows", 1)} AS "percent"
FROM (UNPIVOT flags ON COLUMNS(*) INTO NAME column_name VALUE absent)
GROUP BY column_name HAVING n_missing > 0
"""


MISSING_PROFILE = _missing_profile_sql("raw_panel")

_NUMERIC_COLUMNS = [
    *("Id_diabetes", "year", "Low_diabetes", "High_diabetes"),
    *("Id_obesity", "feature_obesity", "Low_obesity", "High_obesity"),
]

NUMERIC_CANDIDATES = f"SELECT {', '.join(_NUMERIC_COLUMNS)} FROM raw_panel"

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, {correlation("x", "y")} AS r
FROM (SELECT {number(f"{a}::DOUBLE")} AS x, {number(f"{b}::DOUBLE")} AS y FROM raw_panel)
WHERE x IS NOT NULL AND y IS NOT NULL"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

PANEL_COVERAGE = f"""
SELECT count(DISTINCT country_code) AS countries, min(year) AS first_year, max(year) AS last_year
FROM ({CORE_PANEL})
"""

DESCRIBE_MEASURES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {summary_stats_sql(name)} FROM ({CORE_PANEL})"
    for name in ("target_diabetes", "feature_obesity")
)

LAG_CORRELATION = f"WITH built AS ({BUILD_FEATURES})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {round_sql(correlation(name, "target_diabetes"), 4)} AS r
FROM built WHERE {name} IS NOT NULL AND target_diabetes IS NOT NULL"""
    for name in [*LAGS, *[f"{lag}_scaled" for lag in LAGS]]
)

COUNTRY_TRENDS = f"""
SELECT country_code, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year, {TREND_AGGREGATES}
FROM ({CORE_PANEL}) WHERE country_code IS NOT NULL GROUP BY country_code
"""

HIGHEST_COUNTRIES = f"""
SELECT
    row_number() OVER (ORDER BY round(t.mean_target, 9) DESC, country_code)::INTEGER AS mean_rank,
    country_code, {round_sql("t.mean_target", 2)} AS mean_target
FROM ({COUNTRY_TRENDS}) t QUALIFY mean_rank <= 10
"""

FASTEST_RISING_COUNTRIES = f"""
SELECT
    row_number() OVER (ORDER BY round(t.slope, 9) DESC, country_code)::INTEGER AS slope_rank,
    country_code, n_targets AS n_years, {round_sql("t.slope", 4)} AS slope
FROM ({COUNTRY_TRENDS}) t WHERE n_targets >= 5 QUALIFY slope_rank <= 10
"""

FIVE_YEARLY_MEANS = f"""
SELECT year, {round_sql("avg(target_diabetes)", 2)} AS target_diabetes,
    {round_sql("avg(feature_obesity)", 2)} AS feature_obesity
FROM ({CORE_PANEL}) WHERE year % 5 = 0 GROUP BY year
"""


def _report_section_sql(
    section: str, query: str, item: str, *metrics: str, **aliases: str
) -> str:
    return f"""
SELECT '{section}' AS section, {item}::VARCHAR AS item, unnest({[*metrics, *aliases]}) AS metric,
    unnest([{format_each('"{}"::DOUBLE', [*metrics, *aliases.values()])}]) AS value
FROM ({query})"""


_MISSING_FEATURES = _missing_profile_sql(f"({BUILD_FEATURES})")

EDA_REPORT = " UNION ALL ".join(
    [
        _report_section_sql(
            "coverage", PANEL_COVERAGE, "'all'", "countries", "first_year", "last_year"
        ),
        _report_section_sql(
            "missing", _MISSING_FEATURES, "column_name", "percent", count="n_missing"
        ),
        _report_section_sql(
            "describe",
            DESCRIBE_MEASURES,
            "column_name",
            *("mean", "std", "p25", "p50", "p75"),
            count="n_values",
            min="min_value",
            max="max_value",
        ),
        _report_section_sql("correlation", LAG_CORRELATION, "column_name", "r"),
        _report_section_sql(
            "top_mean",
            HIGHEST_COUNTRIES,
            "country_code",
            rank="mean_rank",
            mean="mean_target",
        ),
        _report_section_sql(
            "trend", FIVE_YEARLY_MEANS, "year", "target_diabetes", "feature_obesity"
        ),
        _report_section_sql(
            "rising",
            FASTEST_RISING_COUNTRIES,
            "country_code",
            "slope",
            rank="slope_rank",
        ),
    ]
)

_YEARLY_MEANS = f"""year, count(DISTINCT country_code) AS n_countries,
    {round_sql("avg(target_diabetes)", 2)} AS mean_diabetes,
    {round_sql("avg(feature_obesity)", 2)} AS mean_obesity
FROM panel WHERE year IS NOT NULL"""

REGIONAL_TRENDS = f"""
WITH {PANEL}
SELECT 'region' AS level, ParentLocation, {_YEARLY_MEANS} GROUP BY ParentLocation, year
UNION ALL SELECT 'world', NULL, {_YEARLY_MEANS} GROUP BY year
"""

TREND_FORECAST = f"""
WITH lines AS (
    SELECT country_code, max(year) AS last_year, regr_intercept(target_diabetes, year) AS intercept,
        regr_slope(target_diabetes, year) AS slope
    FROM ({CORE_PANEL}) WHERE country_code IS NOT NULL AND target_diabetes IS NOT NULL
    GROUP BY country_code HAVING count(*) >= 5)
SELECT country_code, last_year + step AS year, step::INTEGER AS horizon,
    least(greatest(intercept + slope * (last_year + step), 0), 100) AS forecast
FROM lines, range(1, 6) steps(step)
"""
