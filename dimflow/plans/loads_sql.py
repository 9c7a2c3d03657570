"""DuckDB SQL equivalents of the queries in `dimflow.plans.loads`."""

from dimflow.plans.checks_sql import PARSE_FEED_LINES
from dimflow.plans.common_sql import (
    APPENDED_CTES,
    FACT_TOTALS,
    FEED_CTES,
    FLAT_COLUMNS,
    IS_LEAP,
    IS_VALID,
    KEY,
    LOADED_CTES,
    STORED_CTES,
    build_report_sql,
)

FLAT_INGEST_INITIAL = f"WITH {FEED_CTES} SELECT {FLAT_COLUMNS} FROM earliest"

FLAT_INGEST = f"""
WITH {LOADED_CTES}
SELECT {FLAT_COLUMNS}, row_id IS NOT NULL AS is_new FROM loaded WHERE year <= 2147483647
"""

FLAT_INGEST_RESTART = f"""
WITH {LOADED_CTES}
SELECT continent, region, country, country_id AS stored_id, {FACT_TOTALS}
FROM paths FULL JOIN loaded USING (continent, region, country)
GROUP BY ALL
"""

FLAT_UPSERT = f"""
WITH {STORED_CTES}, {FEED_CTES},
latest AS (SELECT * FROM valid QUALIFY row_id = max(row_id) OVER (PARTITION BY {KEY})),
merged AS (
    SELECT {KEY}, coalesce(l.air, s.air) AS air, coalesce(l.sea, s.sea) AS sea,
           CASE WHEN s.air IS NULL THEN 'inserted'
                WHEN l.air <> s.air OR l.sea <> s.sea THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM stored s FULL JOIN latest l USING ({KEY})
)
SELECT {FLAT_COLUMNS}, action FROM merged
"""

CSV_INGEST = f"""
SELECT {FLAT_COLUMNS} FROM ({PARSE_FEED_LINES})
WHERE {IS_VALID}
QUALIFY line_id = min(line_id) OVER (PARTITION BY {KEY})
"""

FACT_APPEND = f"""
WITH {APPENDED_CTES}
SELECT country_id, year, air, sea, row_id IS NOT NULL AS is_new, coalesce(is_leap, {IS_LEAP}) AS is_leap
FROM appended LEFT JOIN dim_year USING (year)
"""

LOAD_AND_REPORT = f"""
WITH {FEED_CTES},
span AS (SELECT * FROM earliest WHERE year - (SELECT min(year) FROM earliest) < 2)
{build_report_sql("span")}
"""
