"""DuckDB reference SQL for the revision queries."""

from epipanel.queries.shared_sql import (
    LAGS,
    UPDATES,
    format_each,
    lagged,
    number,
    revised,
)

_CORE_COLUMNS = "country_code, year, target_diabetes, feature_obesity"

UPSERT_PANEL = f"WITH {UPDATES} SELECT * FROM merged"

REFRESH_LAG_FEATURES = f"""
WITH {UPDATES}, {lagged("panel", "unrevised")}, {lagged("merged", "revised")},
different AS (
    SELECT {_CORE_COLUMNS}, {", ".join(LAGS)} FROM revised
    EXCEPT SELECT {_CORE_COLUMNS}, {", ".join(LAGS)} FROM unrevised)
SELECT different.*, if(action = 'inserted', 'new', 'changed') AS change
FROM different JOIN merged USING (country_code, year)
"""

PANEL_VERSION_HISTORY = f"""
WITH {UPDATES},
versions AS (
    SELECT {_CORE_COLUMNS}, update_id, published_at AS valid_from FROM valid
    UNION ALL
    SELECT {_CORE_COLUMNS}, NULL, NULL FROM panel WHERE country_code IS NOT NULL AND year IS NOT NULL)
SELECT {_CORE_COLUMNS}, row_number() OVER in_turn AS version_no, update_id, valid_from,
    lead(valid_from) OVER in_turn AS valid_to, lead(update_id) OVER in_turn IS NULL AS is_current
FROM versions
WINDOW in_turn AS (
    PARTITION BY country_code, year
    ORDER BY update_id IS NOT NULL, valid_from NULLS FIRST, update_id)
"""

REJECTED_UPDATES = f"""
SELECT *, concat_ws(',',
    if(country_code IS NULL, 'missing_country', NULL),
    if(year IS NULL, 'missing_year', NULL),
    if({number("target_diabetes")} NOT BETWEEN 0 AND 100, 'target_range', NULL),
    if({number("feature_obesity")} NOT BETWEEN 0 AND 100, 'feature_range', NULL),
    if(year NOT BETWEEN 1975 AND 2024, 'year_range', NULL)) AS reasons
FROM panel_updates WHERE reasons <> ''
"""

_MEASURE_REVISIONS = """SELECT year, '{0}' AS measure, p.{0} AS earlier, w.{0} AS later
    FROM winners w LEFT JOIN panel p USING (country_code, year)"""

REVISION_SIZES = f"""
WITH {UPDATES},
figures AS ({format_each(_MEASURE_REVISIONS, ["target_diabetes", "feature_obesity"], " UNION ALL ")})
SELECT year, measure, count(later) FILTER (earlier IS NULL) AS n_supplied,
    count(earlier) FILTER (later IS NULL) AS n_withdrawn,
    count(*) FILTER (later <> earlier) AS n_moved,
    avg(later - earlier) FILTER (later <> earlier) AS mean_shift,
    max(abs(later - earlier)) FILTER (later <> earlier) AS largest_shift
FROM figures GROUP BY year, measure
"""

_UPDATES_AS_OF_REGISTRATION = """(
    FROM panel_updates
    WHERE received_at <= (SELECT arg_max(registered_at, model_version) FROM model_versions))"""

PANEL_AT_REGISTRATION = f"""
WITH {revised(_UPDATES_AS_OF_REGISTRATION)} SELECT * EXCLUDE (action) FROM merged
"""
