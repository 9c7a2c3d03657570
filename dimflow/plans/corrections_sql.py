"""DuckDB SQL equivalents of the queries in `dimflow.plans.corrections`."""

from dimflow.plans.common_sql import FACT_TOTALS, IS_LEAP, STORED_CTES, TOTAL, mean


def _normalize_name(column: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({column})), '[ \t\xA0]+', ' ', 'g'), ' ')"


# Dimension members and feed rows by hierarchy level; `above` holds the ancestor names.
_LEVEL_CTES = """
members AS (
    SELECT 'dim_continent' AS relation, continent_id AS member_id, 0 AS parent_id, []::TEXT[] AS above,
           continent AS name
    FROM dim_continent
    UNION ALL
    SELECT 'dim_region', region_id, continent_id, [continent], region
    FROM dim_region JOIN dim_continent USING (continent_id)
    UNION ALL
    SELECT 'dim_country', country_id, region_id, [continent, region], country
    FROM dim_country JOIN dim_region USING (region_id) JOIN dim_continent USING (continent_id)
),
mentions AS (
    SELECT 'dim_continent' AS relation, row_id, []::TEXT[] AS above, continent AS name FROM arrival_feed
    UNION ALL SELECT 'dim_region', row_id, [continent], region FROM arrival_feed
    UNION ALL SELECT 'dim_country', row_id, [continent, region], country FROM arrival_feed
)"""

MERGE_VARIANTS = f"""
WITH grouped AS (
    SELECT *, min(country_id) OVER same AS keeper_id, count(*) OVER same AS size
    FROM dim_country WINDOW same AS (PARTITION BY region_id, {_normalize_name("country")})
),
judged AS (
    SELECT *, keeper_id IN (
        SELECT keeper_id FROM grouped JOIN fact_arrivals USING (country_id) GROUP BY keeper_id, year HAVING count(*) > 1
    ) AS refused
    FROM grouped
),
facts AS (
    SELECT if(refused, country_id, keeper_id) AS country_id, air, sea FROM fact_arrivals JOIN judged USING (country_id)
)
SELECT country_id, region_id, country, if(refused, 0, size - 1) AS n_merged, refused, {FACT_TOTALS}
FROM judged LEFT JOIN facts USING (country_id)
WHERE refused OR country_id = keeper_id
GROUP BY ALL
"""

RENAME_MEMBERS = f"""
WITH {_LEVEL_CTES},
latest AS (
    SELECT above, {_normalize_name("name")} AS plain, max(row_id) AS row_id, arg_max(name, row_id) AS wanted
    FROM mentions GROUP BY ALL
),
asked AS (SELECT * FROM (SELECT *, {_normalize_name("name")} AS plain FROM members) LEFT JOIN latest USING (above, plain)),
judged AS (
    SELECT *, CASE
        WHEN wanted IS NULL OR wanted = name THEN 'UNCHANGED'
        WHEN bool_or(name = wanted) OVER alike OR member_id > min(member_id) OVER alike THEN 'DUPLICATE_NAME'
        ELSE 'RENAMED'
    END AS outcome
    FROM asked WINDOW alike AS (PARTITION BY above, plain)
)
SELECT relation, member_id, outcome, name AS old_name, if(outcome = 'RENAMED', wanted, name) AS name, row_id
FROM judged
"""

REPARENT_MEMBERS = f"""
WITH {_LEVEL_CTES},
latest AS (SELECT relation, name, arg_max(above, row_id) AS path FROM mentions GROUP BY ALL),
parents AS (SELECT list_append(above, name) AS path, member_id AS wanted FROM members),
judged AS (
    SELECT relation, member_id, CASE
        WHEN path IS NULL OR wanted = parent_id THEN 'UNCHANGED'
        WHEN wanted IS NULL THEN 'UNKNOWN_PARENT'
        WHEN bool_or(wanted = parent_id) OVER alike OR member_id > min(member_id) OVER alike THEN 'DUPLICATE_NAME'
        ELSE 'MOVED'
    END AS outcome, parent_id AS old_parent_id, wanted
    FROM members LEFT JOIN latest USING (relation, name) LEFT JOIN parents USING (path)
    WINDOW alike AS (PARTITION BY relation, name)
),
moved AS (SELECT * EXCLUDE (wanted), if(outcome = 'MOVED', wanted, old_parent_id) AS parent_id FROM judged),
regions AS (SELECT *, parent_id AS continent_id FROM moved WHERE relation = 'dim_region'),
countries AS (
    SELECT moved.*, continent_id, (SELECT count(*) FROM fact_arrivals WHERE country_id = moved.member_id) AS n_facts
    FROM moved JOIN regions ON moved.parent_id = regions.member_id WHERE moved.relation = 'dim_country'
)
SELECT *, (SELECT coalesce(sum(n_facts), 0)::BIGINT FROM countries WHERE parent_id = regions.member_id) AS n_facts
FROM regions
UNION ALL
SELECT * FROM countries
"""

CORRECT_FACTS = """
WITH asked AS (
    SELECT country_id, year, air AS new_air, sea AS new_sea, row_id, if(air >= 0 AND sea >= 0, row_id, NULL) AS turn
    FROM direct_facts
),
corrected AS (
    SELECT country_id, year, air AS old_air, sea AS old_sea, count(turn) AS n_applied, count(row_id) AS n_rows,
           coalesce(arg_max(new_air, turn), air) AS air, coalesce(arg_max(new_sea, turn), sea) AS sea
    FROM fact_arrivals LEFT JOIN asked USING (country_id, year) GROUP BY 1, 2, 3, 4
)
SELECT country_id, year, air, sea, air::BIGINT - old_air AS air_change, sea::BIGINT - old_sea AS sea_change,
       n_applied, n_rows - n_applied AS n_refused
FROM corrected
"""

DELETE_FACTS = f"""
WITH {STORED_CTES},
marked AS (
    SELECT *, {TOTAL} AS total, if(air = 2147483647 OR sea = 2147483647 OR total = 0, NULL, total) AS kept FROM stored
)
SELECT year, continent, count(*) - count(kept) AS facts_deleted, count(kept) AS facts_left,
       (sum(total) - coalesce(sum(kept), 0))::BIGINT AS total_deleted, coalesce(sum(kept), 0)::BIGINT AS total_left,
       {mean("total")} AS average_before, {mean("kept")} AS average_after
FROM marked GROUP BY year, continent
"""

INSERT_MEMBERS = f"""
WITH {_LEVEL_CTES},
named AS (
    SELECT *, CASE
        WHEN name IS NULL OR list_count(above) < len(above) THEN 'NULL_REQUIRED'
        WHEN member_id IS NOT NULL THEN 'DUPLICATE_KEY'
        ELSE 'INSERTED'
    END AS outcome
    FROM (SELECT relation, above, name, min(row_id) AS first_row_id FROM mentions GROUP BY ALL)
    LEFT JOIN members USING (relation, above, name)
    LEFT JOIN (SELECT relation, max(member_id) AS last_id FROM members GROUP BY ALL) USING (relation)
),
years AS (
    SELECT year, min(row_id) AS first_row_id, CASE
        WHEN year IS NULL THEN 'NULL_REQUIRED'
        WHEN year NOT BETWEEN 1 AND 2147483647 THEN 'YEAR_OUT_OF_RANGE'
        WHEN year IN (SELECT year FROM dim_year) THEN 'DUPLICATE_KEY'
        ELSE 'INSERTED'
    END AS outcome
    FROM arrival_feed GROUP BY year
),
entries AS (
    SELECT relation, first_row_id, outcome, if(
        outcome = 'INSERTED',
        coalesce(last_id, 0) + row_number() OVER (PARTITION BY relation, outcome ORDER BY first_row_id),
        member_id
    ) AS member_id, NULL::BOOLEAN AS is_leap
    FROM named
    UNION ALL
    SELECT 'dim_year', first_row_id, outcome, if(outcome IN ('DUPLICATE_KEY', 'INSERTED'), year, NULL),
           if(outcome = 'INSERTED', {IS_LEAP}, NULL)
    FROM years
)
SELECT *, (
    SELECT min(year) FROM (SELECT year FROM dim_year UNION ALL SELECT year FROM years WHERE outcome = 'INSERTED')
) AS report_start
FROM entries
"""
