"""DuckDB reference queries for `dimflow.plans.changes`."""

from dimflow.plans.common_sql import (
    FACT_TOTALS,
    FEED_CTES,
    IS_LEAP,
    KEY,
    STORED_CTES,
    TOTAL,
    mean,
    build_report_sql,
)


def _is_delete_requested(key: str) -> str:
    return f"({key} IN (SELECT {key} FROM delete_requests)) IS TRUE"


_REMAINING_CTES = f"""{STORED_CTES},
kept_paths AS (
    SELECT * FROM paths WHERE NOT ({_is_delete_requested("continent_id")} OR {_is_delete_requested("region_id")} OR {_is_delete_requested("country_id")})
),
kept AS (SELECT * FROM fact_arrivals JOIN kept_paths USING (country_id) WHERE NOT {_is_delete_requested("year")})"""

MOVE_WHOLE_YEAR = f"""
WITH moved AS (
    SELECT if(year = (SELECT min(year) FROM fact_arrivals), (SELECT max(year) + 1 FROM dim_year), year) AS year,
           air, sea
    FROM fact_arrivals
)
SELECT year, coalesce(is_leap, {IS_LEAP}) AS is_leap, {FACT_TOTALS}
FROM dim_year FULL JOIN moved USING (year) GROUP BY ALL
"""

DELETE_CONTINENTS = f"""
WITH {STORED_CTES},
members(relation, continent_id, air, sea) AS (
    SELECT 'fact_arrivals', continent_id, air, sea FROM stored
    UNION ALL SELECT 'dim_country', continent_id, NULL, NULL FROM paths
    UNION ALL SELECT 'dim_region', continent_id, NULL, NULL FROM dim_region
    UNION ALL SELECT 'dim_continent', continent_id, NULL, NULL FROM dim_continent
    UNION ALL SELECT 'dim_year', NULL, NULL, NULL FROM dim_year
),
relations(relation, empty_sum) AS (
    VALUES ('dim_continent', NULL), ('dim_region', NULL), ('dim_country', NULL), ('dim_year', NULL),
           ('fact_arrivals', 0)
)
SELECT relation, count(*) FILTER (deleted) AS rows_deleted, count(*) FILTER (NOT deleted) AS rows_left,
       coalesce(sum(air) FILTER (NOT deleted), empty_sum)::BIGINT AS air_left,
       coalesce(sum(sea) FILTER (NOT deleted), empty_sum)::BIGINT AS sea_left
FROM relations LEFT JOIN (SELECT *, {_is_delete_requested("continent_id")} AS deleted FROM members) USING (relation)
GROUP BY relation, empty_sum
"""

DELETE_REGIONS = f"""
SELECT continent_id, continent, count(DISTINCT region_id) AS n_regions, count(DISTINCT country_id) AS n_countries,
       count(year) AS n_facts, coalesce(sum({TOTAL}), 0)::BIGINT AS total
FROM dim_continent
LEFT JOIN (SELECT * FROM dim_region WHERE NOT {_is_delete_requested("region_id")}) USING (continent_id)
LEFT JOIN dim_country USING (region_id)
LEFT JOIN fact_arrivals USING (country_id)
GROUP BY ALL
"""

DELETE_COUNTRIES = f"""
SELECT region_id,
       count(DISTINCT country_id) FILTER (deleted) AS countries_deleted,
       count(year) FILTER (deleted) AS facts_deleted,
       count(DISTINCT country_id) FILTER (NOT deleted) AS countries_left,
       count(year) FILTER (NOT deleted) AS facts_left,
       coalesce(sum({TOTAL}) FILTER (NOT deleted), 0)::BIGINT AS total_left
FROM dim_region
LEFT JOIN (SELECT *, {_is_delete_requested("country_id")} AS deleted FROM dim_country) USING (region_id)
LEFT JOIN fact_arrivals USING (country_id)
GROUP BY region_id
"""

DELETE_YEARS = f"""
SELECT country_id, count(*) FILTER (deleted) AS facts_deleted, count(*) FILTER (NOT deleted) AS facts_left,
       coalesce(sum({TOTAL}) FILTER (NOT deleted), 0)::BIGINT AS total_left,
       min(year) FILTER (NOT deleted) AS first_year, max(year) FILTER (NOT deleted) AS last_year
FROM dim_country LEFT JOIN (SELECT *, {_is_delete_requested("year")} AS deleted FROM fact_arrivals) USING (country_id)
GROUP BY country_id
"""

PURGE_AND_REPORT = f"""
WITH {_REMAINING_CTES},
span AS (SELECT * FROM kept WHERE year - (SELECT min(year) FROM dim_year WHERE NOT {_is_delete_requested("year")}) < 2)
{build_report_sql("span")}
"""

RESTATE_YEARS = f"""
WITH {STORED_CTES}, {FEED_CTES},
versions(year, continent, old_total, new_total) AS (
    SELECT year, continent, {TOTAL}, NULL FROM stored UNION ALL SELECT year, continent, NULL, {TOTAL} FROM earliest
)
SELECT year, continent, count(old_total) AS facts_before, coalesce(sum(old_total), 0)::BIGINT AS total_before,
       count(new_total) AS facts_after, coalesce(sum(new_total), 0)::BIGINT AS total_after
FROM versions WHERE {_is_delete_requested("year")} GROUP BY ALL
"""

MAINTENANCE_RUN = f"""
WITH {_REMAINING_CTES}, {FEED_CTES},
offered AS (
    SELECT {KEY}, air, sea, 1 AS stage, 0 AS row_id FROM kept
    UNION ALL
    SELECT {KEY}, air, sea, 2, row_id FROM direct_facts JOIN kept_paths USING (country_id)
    WHERE year > 0 AND air >= 0 AND sea >= 0
    UNION ALL
    SELECT {KEY}, air, sea, 3, row_id FROM valid
),
final AS (SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY stage, row_id) = 1)
SELECT year, continent, count(*) AS n_facts, sum({TOTAL})::BIGINT AS total, {mean(TOTAL)} AS average
FROM final GROUP BY year, continent
"""
