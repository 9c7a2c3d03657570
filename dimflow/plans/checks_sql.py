"""DuckDB reference queries for `dimflow.plans.checks`."""

from dimflow.plans.common_sql import (
    APPENDED_CTES,
    HAS_COMPLETE_KEY,
    IS_VALID,
    KEY,
    LOADED_CTES,
    ROW_ERROR,
    STORED_CTES,
    TOTAL,
)

VALIDATE_BATCH = f"""
WITH {LOADED_CTES},
judged AS (
    SELECT *, coalesce({ROW_ERROR}, if(row_id IN (SELECT row_id FROM gained), NULL, 'DUPLICATE_KEY')) AS error
    FROM arrival_feed
)
SELECT row_id, error,
       (total <> {TOTAL}) IS TRUE AND (error IN ('NEGATIVE_MEASURE', 'TOTAL_OVERFLOW')) IS NOT TRUE AS warned
FROM judged
"""

VALIDATE_DIRECT_FACTS = f"""
WITH {APPENDED_CTES},
judged AS (
    SELECT d.*, CASE
        WHEN d.year < 1 THEN 'NON_POSITIVE_YEAR'
        WHEN d.country_id IS NULL OR d.year IS NULL OR d.air IS NULL OR d.sea IS NULL THEN 'NULL_REQUIRED'
        WHEN d.air < 0 OR d.sea < 0 THEN 'NEGATIVE_MEASURE'
        WHEN kept.air IS NULL THEN 'UNKNOWN_COUNTRY'
        WHEN kept.row_id IS DISTINCT FROM d.row_id THEN 'DUPLICATE_KEY'
    END AS error
    FROM direct_facts d LEFT JOIN appended kept USING (country_id, year)
)
SELECT row_id, error,
       error IS NULL AND ((year < 1903 AND air <> 0) OR {TOTAL} > 2147483647) AS bypasses_flat_rules
FROM judged
"""

PREFLIGHT_BATCHES = f"""
WITH {STORED_CTES},
judged AS (
    SELECT *, {IS_VALID} AS is_valid
    FROM arrival_feed LEFT JOIN (SELECT {KEY}, true AS is_stored FROM stored) USING ({KEY})
),
counted AS (
    SELECT batch_id, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
           count(*) FILTER (is_valid AND is_stored) AS n_stored,
           count(DISTINCT ({KEY})) FILTER (is_valid AND is_stored IS NULL) AS n_loadable
    FROM judged GROUP BY batch_id
)
SELECT *, n_rows - n_invalid - n_stored - n_loadable AS n_repeated, n_loadable = n_rows AS would_commit
FROM counted
"""

_CSV_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7) + "$"

PARSE_FEED_LINES = f"""
WITH split AS (
    SELECT *, [regexp_extract(line_text, '{_CSV_LINE_PATTERN}', 1), regexp_extract(line_text, '{_CSV_LINE_PATTERN}', 2),
               regexp_extract(line_text, '{_CSV_LINE_PATTERN}', 3), regexp_extract(line_text, '{_CSV_LINE_PATTERN}', 4),
               regexp_extract(line_text, '{_CSV_LINE_PATTERN}', 5), regexp_extract(line_text, '{_CSV_LINE_PATTERN}', 6),
               regexp_extract(line_text, '{_CSV_LINE_PATTERN}', 7)] AS raw
    FROM feed_lines
),
unquoted AS (
    SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN raw] AS v FROM split
),
judged AS (
    SELECT line_id, v, CASE
        WHEN line_text IN ('', 'country,total,air,sea,region,continent,year') THEN 'skipped'
        WHEN regexp_matches(line_text, '{_CSV_LINE_PATTERN}') AND list_bool_and([
            n IS NULL OR (regexp_full_match(n, ' *[+-]?[0-9]+ *') AND try_cast(n AS INT) IS NOT NULL)
            FOR n IN [v[2], v[3], v[4], v[7]]
        ]) THEN 'parsed'
        ELSE 'malformed'
    END AS status
    FROM unquoted
)
SELECT line_id, status, p[1] AS country, p[2]::INT AS total, p[3]::INT AS air, p[4]::INT AS sea,
       p[5] AS region, p[6] AS continent, p[7]::BIGINT AS year
FROM (SELECT line_id, status, if(status = 'parsed', v, NULL) AS p FROM judged)
"""

CHECK_NON_NEGATIVE = (
    "SELECT row_id, air, sea FROM arrival_feed WHERE air < 0 OR sea < 0"
)

CHECK_TOTAL_RANGE = f"""
SELECT row_id, air, sea, {TOTAL} AS computed_total FROM arrival_feed WHERE {TOTAL} > 2147483647
"""

CHECK_POSITIVE_YEAR = "SELECT row_id, year FROM arrival_feed WHERE year < 1"

CHECK_AIR_START_YEAR = (
    "SELECT row_id, year, air FROM arrival_feed WHERE year < 1903 AND air <> 0"
)

CHECK_NOT_NULL = f"""
SELECT row_id, concat_ws(',',
    if(continent IS NULL, 'continent', NULL), if(region IS NULL, 'region', NULL),
    if(country IS NULL, 'country', NULL), if(year IS NULL, 'year', NULL),
    if(air IS NULL, 'air', NULL), if(sea IS NULL, 'sea', NULL)) AS null_columns
FROM arrival_feed WHERE NOT ({HAS_COMPLETE_KEY}) OR air IS NULL OR sea IS NULL
"""

CHECK_ROW_RULES = f"""
SELECT row_id, 'NULL_REQUIRED' AS rule, null_columns FROM ({CHECK_NOT_NULL})
UNION ALL SELECT row_id, 'NEGATIVE_MEASURE', NULL FROM ({CHECK_NON_NEGATIVE})
UNION ALL SELECT row_id, 'TOTAL_OVERFLOW', NULL FROM ({CHECK_TOTAL_RANGE})
UNION ALL SELECT row_id, 'NON_POSITIVE_YEAR', NULL FROM ({CHECK_POSITIVE_YEAR})
UNION ALL SELECT row_id, 'AIR_BEFORE_1903', NULL FROM ({CHECK_AIR_START_YEAR})
"""

RECONCILE_TOTAL = f"""
SELECT row_id, total, {TOTAL} AS computed_total, total - {TOTAL} AS difference,
       (total <> {TOTAL}) IS TRUE AS total_mismatch
FROM arrival_feed
"""

CHECK_UNIQUE = f"""
WITH {STORED_CTES},
pooled AS (
    SELECT {KEY}, air, sea, row_id FROM arrival_feed WHERE {HAS_COMPLETE_KEY}
    UNION ALL
    SELECT {KEY}, air, sea, NULL FROM stored
)
SELECT {KEY}, count(*) - count(row_id) AS n_stored, count(row_id) AS n_feed,
       count(DISTINCT (air, sea)) AS n_versions, min(row_id) AS first_row_id
FROM pooled GROUP BY ALL HAVING count(*) > 1
"""

FEED_CONFLICTS = f"""
WITH {LOADED_CTES}
SELECT v.row_id, kept.row_id AS kept_row_id,
       v.air::BIGINT - kept.air AS air_change, v.sea::BIGINT - kept.sea AS sea_change
FROM valid v JOIN loaded kept USING ({KEY})
WHERE v.air <> kept.air OR v.sea <> kept.sea
"""

PURGE_IMPACT = f"""
WITH named(level, member_id, request_id) AS (
    SELECT 'continent', continent_id, request_id FROM delete_requests
    UNION SELECT 'region', region_id, request_id FROM delete_requests
    UNION SELECT 'country', country_id, request_id FROM delete_requests
    UNION SELECT 'year', year, request_id FROM delete_requests
),
tree AS (
    SELECT * FROM dim_continent LEFT JOIN dim_region USING (continent_id)
    LEFT JOIN dim_country USING (region_id) LEFT JOIN fact_arrivals USING (country_id)
),
beneath(level, member_id, found, region_id, country_id, arrivals) AS (
    SELECT 'continent', continent_id, true, region_id, country_id, {TOTAL} FROM tree
    UNION ALL SELECT 'region', region_id, true, region_id, country_id, {TOTAL} FROM tree
    UNION ALL SELECT 'country', country_id, true, NULL, country_id, {TOTAL} FROM tree
    UNION ALL SELECT 'year', year, true, NULL, NULL, {TOTAL} FROM dim_year LEFT JOIN fact_arrivals USING (year)
)
SELECT level, member_id, n_requests, count(found) > 0 AS found,
       count(DISTINCT region_id) AS n_regions, count(DISTINCT country_id) AS n_countries,
       count(arrivals) AS n_facts, coalesce(sum(arrivals), 0)::BIGINT AS total
FROM (SELECT level, member_id, count(*) AS n_requests FROM named WHERE member_id IS NOT NULL GROUP BY ALL)
LEFT JOIN beneath USING (level, member_id)
GROUP BY level, member_id, n_requests
"""

UNUSED_MEMBERS = f"""
WITH {STORED_CTES}
SELECT 'dim_continent' AS relation, continent_id AS member_id, continent AS name,
       (SELECT count(*) FROM dim_region r WHERE r.continent_id = c.continent_id) AS n_children
FROM dim_continent c ANTI JOIN stored USING (continent_id)
UNION ALL
SELECT 'dim_region', region_id, region, (SELECT count(*) FROM dim_country c WHERE c.region_id = r.region_id)
FROM dim_region r ANTI JOIN stored USING (region_id)
UNION ALL
SELECT 'dim_country', country_id, country, 0 FROM dim_country ANTI JOIN fact_arrivals USING (country_id)
UNION ALL
SELECT 'dim_year', year, NULL, 0 FROM dim_year ANTI JOIN fact_arrivals USING (year)
"""
