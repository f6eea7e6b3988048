"""DuckDB reference SQL for the feature queries."""

from epipanel.queries.shared_sql import (
    FEATURES,
    LAGS,
    PANEL,
    PREDICTORS,
    SCALABLE_COLUMNS,
    TRAINING,
    format_each,
    lagged,
    round_sql,
)

_CORE_COLUMNS = "country_code, year, target_diabetes, feature_obesity"
_SERIES = f"{PANEL}, series AS (FROM panel WHERE country_code IS NOT NULL AND year IS NOT NULL)"

BUILD_FEATURES = f"WITH {PANEL}, {lagged()}, {FEATURES} SELECT * FROM features"

CORE_PANEL = f"WITH {PANEL} SELECT {_CORE_COLUMNS} FROM panel WHERE year IS NOT NULL"

SORTED_CORE_PANEL = f"""
SELECT row_number() OVER (ORDER BY country_code NULLS LAST, year) - 1 AS row_no, *
FROM ({CORE_PANEL})
"""

TEMPORAL_LAGS = (
    f"WITH {PANEL}, {lagged()} SELECT {_CORE_COLUMNS}, {', '.join(LAGS)} FROM lagged"
)

LAG_COVERAGE = f"""
WITH {PANEL}, {lagged()}
SELECT unnest({LAGS}) AS column_name, unnest([{format_each("count({})", LAGS)}]) AS n_values,
    count(*) AS n_rows
FROM lagged
"""

COMPLETE_ROWS = f"""
WITH {PANEL}, {lagged()}, {TRAINING} SELECT {_CORE_COLUMNS}, {", ".join(LAGS)} FROM training
"""

DESIGN_MATRIX = f"""
SELECT {format_each("{}_scaled", PREDICTORS)}, target_diabetes FROM ({BUILD_FEATURES})
WHERE {format_each("{} IS NOT NULL", SCALABLE_COLUMNS, " AND ")}
"""

SCALER_PARAMS = f"""
WITH {PANEL}, {lagged()}
SELECT column_name, count(value) AS n_values, {round_sql("avg(value)", 6)} AS mean,
    {round_sql("stddev_pop(value)", 6)} AS std
FROM (SELECT unnest({SCALABLE_COLUMNS}) AS column_name, unnest([{", ".join(SCALABLE_COLUMNS)}]) AS value FROM lagged)
GROUP BY column_name HAVING min(value) < max(value)
"""

_CALENDAR_LAG_JOIN = """
LEFT JOIN series b{0} ON b{0}.country_code = r.country_code AND b{0}.year = r.year - {0}"""

CALENDAR_LAGS = f"""
WITH {_SERIES}, {lagged("series")}
SELECT r.country_code, r.year, r.feature_obesity,
    {format_each("b{0}.feature_obesity AS obesity_lag_{0}y", [1, 2, 3])},
    {format_each("b{0}.feature_obesity IS DISTINCT FROM r.obesity_lag_{0}y", [1, 2, 3], " OR ")} AS differs
FROM lagged r {format_each(_CALENDAR_LAG_JOIN, [1, 2, 3], " ")}
"""

_YEAR_SPINE = f"""{_SERIES},
every_year AS (
    SELECT country_code, year, target_diabetes, feature_obesity, series.year IS NULL AS row_added
    FROM (
        SELECT country_code, unnest(range(min(year), max(year) + 1)) AS year
        FROM series GROUP BY country_code)
    LEFT JOIN series USING (country_code, year))"""

PANEL_GAPS = f"""
WITH {_YEAR_SPINE}
SELECT country_code, min(year) AS gap_start, max(year) AS gap_end, count(*) AS n_years
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS stretch
    FROM every_year WHERE row_added)
GROUP BY country_code, stretch
"""

_NEIGHBOURS = """arg_max({0}, year) OVER earlier AS {0}_before,
        max(year) FILTER ({0} IS NOT NULL) OVER earlier AS {0}_from,
        arg_min({0}, year) OVER later AS {0}_after,
        min(year) FILTER ({0} IS NOT NULL) OVER later AS {0}_to"""
_LINEAR_INTERPOLATION = """if({0} IS NULL,
        {0}_before + ({0}_after - {0}_before) * (year - {0}_from) / ({0}_to - {0}_from), NULL)
        AS {0}_between"""
_MEASURES = ["target_diabetes", "feature_obesity"]

FILL_PANEL_GAPS = f"""
WITH {_YEAR_SPINE},
framed AS (
    SELECT *, {format_each(_NEIGHBOURS, _MEASURES)}
    FROM every_year
    WINDOW earlier AS (PARTITION BY country_code ORDER BY year),
        later AS (PARTITION BY country_code ORDER BY year DESC)),
interpolated AS (SELECT *, {format_each(_LINEAR_INTERPOLATION, _MEASURES)} FROM framed)
SELECT country_code, year, {format_each("coalesce({0}, {0}_between) AS {0}", _MEASURES)}, row_added,
    target_diabetes_between IS NOT NULL AS target_filled,
    feature_obesity_between IS NOT NULL AS feature_filled
FROM interpolated
"""
