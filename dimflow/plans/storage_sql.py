"""DuckDB SQL equivalents of the queries in `dimflow.plans.storage`."""

from dimflow.plans.common_sql import FLAT_COLUMNS, STORED_CTES, TOTAL

STORE_RESET = f"""
WITH {STORED_CTES},
relations(relation, rows_before, column_names) AS (
    SELECT 'dim_continent', count(*), 'continent_id,continent' FROM dim_continent
    UNION ALL SELECT 'dim_region', count(*), 'region_id,continent_id,region' FROM dim_region
    UNION ALL SELECT 'dim_country', count(*), 'country_id,region_id,country' FROM dim_country
    UNION ALL SELECT 'dim_year', count(*), 'year,is_leap' FROM dim_year
    UNION ALL SELECT 'fact_arrivals', count(*), 'country_id,year,air,sea' FROM fact_arrivals
    UNION ALL SELECT 'flat_view', count(*), 'country,total,air,sea,region,continent,year' FROM stored
)
SELECT relation, rows_before, 0::BIGINT AS rows_after, column_names FROM relations
"""

STORE_SAVE_RELOAD = """
SELECT 'dim_continent' AS relation, count(*) AS n_rows,
       min(continent_id) AS min_key, max(continent_id) AS max_key, sum(strlen(continent))::BIGINT AS name_bytes,
       NULL::BIGINT AS air_total, NULL::BIGINT AS sea_total
FROM dim_continent
UNION ALL
SELECT 'dim_region', count(*), min(region_id), max(region_id), sum(strlen(region))::BIGINT, NULL, NULL
FROM dim_region
UNION ALL
SELECT 'dim_country', count(*), min(country_id), max(country_id), sum(strlen(country))::BIGINT, NULL, NULL
FROM dim_country
UNION ALL
SELECT 'dim_year', count(*), min(year), max(year), NULL, NULL, NULL FROM dim_year
UNION ALL
SELECT 'fact_arrivals', count(*), min(country_id), max(country_id), NULL, sum(air)::BIGINT, sum(sea)::BIGINT
FROM fact_arrivals
"""

FLAT_VIEW = f"WITH {STORED_CTES} SELECT {FLAT_COLUMNS} FROM stored"

TABLE_SCAN = FLAT_VIEW

DERIVED_TOTAL = (
    f"SELECT country_id, year, air, sea, {TOTAL} AS total FROM fact_arrivals"
)

EXPORT_FLAT_VIEW = f"""
WITH {STORED_CTES}
SELECT year, count(*) AS n_rows, count(DISTINCT (continent, region)) AS n_regions,
       sum(air)::BIGINT AS air_total, sum(sea)::BIGINT AS sea_total, sum({TOTAL})::BIGINT AS total,
       sum(strlen(country) + strlen(region) + strlen(continent))::BIGINT AS name_bytes
FROM stored GROUP BY year
"""
