"""DuckDB SQL equivalents of the queries in `dimflow.plans.insights` that have exact results."""

from dimflow.plans.common_sql import FACT_TOTALS, STORED_CTES, TOTAL, mean

REGION_BY_YEAR = f"""
WITH {STORED_CTES},
regions AS (
    SELECT year, continent, region, {FACT_TOTALS}, sum({TOTAL})::BIGINT AS total, {mean(TOTAL)} AS average
    FROM stored GROUP BY year, continent, region
)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY year, continent), 0) AS continent_share FROM regions
"""

TOP_COUNTRIES = f"""
WITH {STORED_CTES}
SELECT year, continent, (row_number() OVER (line ORDER BY {TOTAL} DESC, country_id))::INT AS place,
       country_id, country, {TOTAL} AS total, {TOTAL} / nullif(sum({TOTAL}) OVER line, 0) AS share
FROM stored WINDOW line AS (PARTITION BY year, continent) QUALIFY place <= 10
"""

YEAR_OVER_YEAR = f"""
WITH facts AS (SELECT *, {TOTAL} AS total FROM fact_arrivals)
SELECT f.country_id, f.year, f.total, f.air::BIGINT - p.air AS air_change, f.sea::BIGINT - p.sea AS sea_change,
       (f.total - p.total) / nullif(p.total, 0) AS growth
FROM facts f LEFT JOIN facts p ON p.country_id = f.country_id AND p.year = f.year - 1
"""

REPORTING_GAPS = """
WITH calendar AS (SELECT year, row_number() OVER (ORDER BY year) AS step FROM fact_arrivals GROUP BY year),
series AS (SELECT country_id, min(year) AS first_year, max(year) AS last_year FROM fact_arrivals GROUP BY ALL),
missed AS (
    SELECT *, step - row_number() OVER (PARTITION BY country_id ORDER BY year) AS run
    FROM (SELECT * FROM series JOIN calendar ON year > first_year) ANTI JOIN fact_arrivals USING (country_id, year)
)
SELECT country_id, min(year) AS from_year, max(year) AS to_year, count(*) AS n_years,
       max(year) > last_year AS still_open
FROM missed GROUP BY country_id, last_year, run
"""

OUTLIER_FACTS = f"""
WITH facts AS (SELECT country_id, year, {TOTAL} AS total FROM fact_arrivals),
medians AS (SELECT country_id, median(total) AS median_total FROM facts GROUP BY ALL HAVING count(*) >= 5)
SELECT country_id, year, total, median_total, if(total > median_total, 'high', 'low') AS direction
FROM facts JOIN medians USING (country_id)
WHERE median_total > 0 AND (total > 10 * median_total OR total * 10 < median_total)
"""

NAME_VARIANTS = r"""
WITH plain AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(country)), '[ \t\xA0]+', ' ', 'g'), ' ') AS plain
    FROM dim_country
),
variants AS (
    SELECT country_id, region_id, country, min(country_id) OVER same AS keeper_id
    FROM plain WINDOW same AS (PARTITION BY region_id, plain) QUALIFY count(*) OVER same > 1
),
facts AS (
    SELECT *, count(year) OVER (PARTITION BY keeper_id, year) AS sharers
    FROM variants LEFT JOIN fact_arrivals USING (country_id)
)
SELECT country_id, region_id, country, keeper_id,
       count(year) AS n_facts, count(*) FILTER (sharers > 1) AS clashing_years
FROM facts GROUP BY ALL
"""
