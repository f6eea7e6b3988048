"""DuckDB reference SQL for the end-to-end pipeline runs."""

from epipanel.queries.shared_sql import BASELINE, FEATURES, FETCHES, lagged

_STAGE_TABLES = f"""{FETCHES},
clean AS (
    SELECT * FROM passed QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY country_code, year)),
{lagged("clean")}, {FEATURES}"""

RUN_ALL_STAGES = f"""
WITH {_STAGE_TABLES}, {BASELINE}
SELECT 'train' AS stage, term AS metric, coefficient AS value FROM baseline
UNION ALL SELECT 'train', unnest(['rows', 'rmse', 'r2']), unnest([n_rows, rmse, r2]) FROM fit
UNION ALL SELECT 'ingest', 'fetches', count(*) FROM verdicts WHERE verdict <> 'incomplete'
UNION ALL SELECT 'ingest', 'rows', count(*) FROM joined
UNION ALL SELECT 'validate', 'fetches', count(*) FROM verdicts WHERE verdict = 'passed'
UNION ALL SELECT 'validate', 'rows', count(*) FROM passed
UNION ALL SELECT 'clean', 'rows', count(*) FROM clean
UNION ALL SELECT 'features', 'rows', count(*) FROM features
"""

RESUME_STOPPED_RUN = f"WITH {_STAGE_TABLES} SELECT * FROM features"
