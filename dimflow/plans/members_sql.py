"""DuckDB SQL equivalents of the queries in `dimflow.plans.members`."""

from dimflow.plans.common_sql import (
    APPENDED_CTES,
    FEED_CTES,
    IS_LEAP,
    IS_VALID,
    STORED_CTES,
)

RESOLVE_KEYS = """
SELECT row_id, k.continent_id, r.region_id, c.country_id
FROM arrival_feed f
LEFT JOIN dim_continent k ON k.continent = f.continent
LEFT JOIN dim_region r ON r.continent_id = k.continent_id AND r.region = f.region
LEFT JOIN dim_country c ON c.region_id = r.region_id AND c.country = f.country
"""


def _build_merge_sql(target: str, natural_key: str, key: str) -> str:
    return f"""
    SELECT {natural_key}, first_row_id, s.{key} IS NULL AS is_new, coalesce(
        s.{key},
        coalesce(max(s.{key}) OVER (), 0) + row_number() OVER (PARTITION BY s.{key} ORDER BY first_row_id)
    ) AS {key}
    FROM (SELECT * FROM {target}) s
    FULL JOIN (SELECT {natural_key}, min(row_id) AS first_row_id FROM valid GROUP BY ALL) USING ({natural_key})"""


_MERGED_CTES = f"""{STORED_CTES}, {FEED_CTES},
continents AS ({_build_merge_sql("dim_continent", "continent", "continent_id")}),
regions AS ({_build_merge_sql("dim_region JOIN dim_continent USING (continent_id)", "continent, region", "region_id")}),
countries AS ({_build_merge_sql("paths", "continent, region, country", "country_id")})"""

REGISTER_CONTINENTS = f"WITH {_MERGED_CTES} SELECT continent, continent_id, is_new, first_row_id FROM continents"

REGISTER_REGIONS = f"""
WITH {_MERGED_CTES}
SELECT continent, region, continent_id, region_id, r.is_new FROM regions r JOIN continents USING (continent)
"""

REGISTER_COUNTRIES = f"""
WITH {_MERGED_CTES}
SELECT continent, region, country, region_id, country_id, c.is_new
FROM countries c JOIN regions USING (continent, region)
"""

ASSIGN_SURROGATE_KEYS = f"""
WITH {_MERGED_CTES} SELECT continent, region, country, first_row_id, country_id FROM countries WHERE is_new
"""

REGISTER_YEARS = f"""
WITH {APPENDED_CTES}
SELECT year, is_leap, false AS is_new FROM dim_year
UNION
SELECT year, {IS_LEAP}, true FROM valid_direct ANTI JOIN dim_year USING (year)
"""

MISSING_YEARS = f"""
SELECT year, count(*) AS n_rows, count(*) FILTER ({IS_VALID}) AS n_valid, {IS_LEAP} AS is_leap,
       bool_or({IS_VALID} AND year < ALL (SELECT year FROM dim_year)) AS moves_report_start
FROM arrival_feed ANTI JOIN dim_year USING (year)
WHERE year IS NOT NULL GROUP BY year
"""

FLAG_LEAP_YEARS = f"SELECT DISTINCT year, {IS_LEAP} AS is_leap FROM arrival_feed"
