"""DuckDB SQL equivalents of the queries in `dimflow.plans.streams`, run in batch over the full inputs."""

from dimflow.plans.common_sql import (
    APPENDED_CTES,
    FACT_TOTALS,
    FEED_CTES,
    FLAT_COLUMNS,
    IS_LEAP,
    LOADED_CTES,
    ROW_ERROR,
    TOTAL,
    build_report_sql,
)

STREAM_INGEST = f"WITH {LOADED_CTES} SELECT {FLAT_COLUMNS}, row_id FROM loaded"

STREAM_FACT_APPEND = f"""
WITH {APPENDED_CTES}
SELECT year, coalesce(y.is_leap, {IS_LEAP}) AS is_leap,
       min(row_id) FILTER (y.is_leap IS NULL) AS registered_by, {FACT_TOTALS}
FROM dim_year y FULL JOIN appended USING (year) GROUP BY ALL
"""

STREAM_FACT_UPSERT = f"""
WITH {APPENDED_CTES}
SELECT country_id, year, air, sea, row_id FROM valid_direct
QUALIFY row_number() OVER (PARTITION BY country_id, year ORDER BY sent_at DESC NULLS LAST, row_id DESC) = 1
UNION ALL
SELECT country_id, year, air, sea, NULL FROM fact_arrivals ANTI JOIN valid_direct USING (country_id, year)
"""

STREAM_REPORT = f"WITH {FEED_CTES} {build_report_sql('earliest')}"

STREAM_QUALITY_MONITOR = f"""
SELECT sent_at::DATE AS sent_day, coalesce({ROW_ERROR}, 'VALID') AS verdict,
       count(*) AS n_rows, count(*) FILTER (total <> {TOTAL}) AS n_wrong_total
FROM arrival_feed WHERE sent_at IS NOT NULL GROUP BY ALL
"""
