"""DuckDB SQL equivalents of the queries in `dimflow.plans.reports`, using their default arguments."""

from dimflow.plans.common_sql import (
    LOADED_CTES,
    STORED_CTES,
    TOTAL,
    mean,
    build_report_sql,
)


def _report_query(n_years: int) -> str:
    return f"""
    WITH {STORED_CTES},
    span AS (SELECT * FROM stored WHERE year - (SELECT min(year) FROM dim_year) < {n_years})
    {build_report_sql("span")}"""


_ALL_YEARS_REPORT = _report_query(2147483647)
_POSITION = "row_number() OVER (ORDER BY year, section, label)"
_YEAR_LABEL = "if(row_number() OVER (PARTITION BY year ORDER BY section, label) = 1, year::VARCHAR, '----')"

CONSOLIDATED_REPORT = _report_query(2)

REPORT_LINES = f"""
WITH report AS (SELECT *, {_YEAR_LABEL} AS year_label FROM ({CONSOLIDATED_REPORT})),
page(year, section, label, line) AS (
    SELECT year, section, label, CASE section
        WHEN 1 THEN year_label || '   Continente: ' || label || '   '
        WHEN 4 THEN repeat('-', 28) || '  '
        ELSE '----   Transporte:   ' || label || '   '
    END || total || '   ' || average
    FROM report
    UNION ALL SELECT DISTINCT year, 5, '', repeat('-', 44) FROM report
    UNION ALL SELECT 0, unnest([1, 3, 5]), '', repeat('-', 44)
    UNION ALL SELECT 0, 2, '', '-------CONSOLIDATED TOURIST REPORT----------'
    UNION ALL SELECT 0, 4, '', 'Year---Category--------------Total---Average'
)
SELECT {_POSITION} AS line_no, line FROM page
"""

REPORT_FULL_HISTORY = f"SELECT *, {_POSITION} AS position, {_YEAR_LABEL} AS year_label FROM ({_ALL_YEARS_REPORT})"

REPORT_ORDER = f"SELECT *, {_POSITION} AS position FROM ({_ALL_YEARS_REPORT})"

YEAR_LABEL = f"SELECT *, {_YEAR_LABEL} AS year_label FROM ({_ALL_YEARS_REPORT})"

REPORT_REFRESH = f"""
WITH {LOADED_CTES}
SELECT year, continent, count(row_id) AS facts_added,
       sum(stored_total)::BIGINT AS total_before, {mean("stored_total")} AS average_before,
       sum({TOTAL})::BIGINT AS total_after, {mean(TOTAL)} AS average_after
FROM (SELECT *, if(row_id IS NULL, {TOTAL}, NULL) AS stored_total FROM loaded)
GROUP BY year, continent HAVING count(row_id) > 0
"""

CONTINENT_BY_YEAR = f"SELECT year, label AS continent, total, average FROM ({_ALL_YEARS_REPORT}) WHERE section = 1"

TRANSPORT_BY_YEAR = f"SELECT year, label AS mode, total, average FROM ({_ALL_YEARS_REPORT}) WHERE section IN (2, 3)"

YEAR_FOOTER = (
    f"SELECT year, total, average FROM ({_ALL_YEARS_REPORT}) WHERE section = 4"
)

TRANSPORT_SUMMARY = f"""
SELECT year, sum(air)::BIGINT AS air_total, sum(sea)::BIGINT AS sea_total,
       {mean("air")} AS air_avg, {mean("sea")} AS sea_avg
FROM dim_year LEFT JOIN fact_arrivals USING (year) GROUP BY year
"""

ROUNDED_MEAN = f"SELECT country_id, {mean(TOTAL)} AS average FROM fact_arrivals GROUP BY country_id"

EARLIEST_YEAR = """
SELECT min(year) AS first_year, (SELECT min(year) FROM fact_arrivals) AS first_year_with_facts FROM dim_year
"""

FIRST_N_YEARS = f"""
SELECT country_id, year, air, sea, {TOTAL} AS total, (SELECT min(year) FROM dim_year) AS first_year
FROM fact_arrivals WHERE year - (SELECT min(year) FROM dim_year) < 5
"""

FILTER_YEAR = "SELECT country_id, year, air, sea FROM fact_arrivals WHERE year = (SELECT max(year) FROM dim_year)"
