"""DuckDB SQL fragments shared by the reference queries.

They favour readability over performance, and deliberately share no code with the operators.
"""

KEY = "continent, region, country, year"
TOTAL = "(air::BIGINT + sea)"
FLAT_COLUMNS = f"country, {TOTAL} AS total, air, sea, region, continent, year"
IS_LEAP = "(year % 400 = 0 OR (year % 4 = 0 AND year % 100 <> 0))"

HAS_COMPLETE_KEY = "continent IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL"

IS_VALID = f"""coalesce(
    {HAS_COMPLETE_KEY} AND air >= 0 AND sea >= 0 AND {TOTAL} <= 2147483647
    AND year > 0 AND (year >= 1903 OR air = 0), false)"""

ROW_ERROR = f"""CASE
    WHEN air < 0 OR sea < 0 THEN 'NEGATIVE_MEASURE'
    WHEN {TOTAL} > 2147483647 THEN 'TOTAL_OVERFLOW'
    WHEN year < 1 THEN 'NON_POSITIVE_YEAR'
    WHEN year < 1903 AND air <> 0 THEN 'AIR_BEFORE_1903'
    WHEN NOT ({HAS_COMPLETE_KEY}) OR air IS NULL OR sea IS NULL THEN 'NULL_REQUIRED'
END"""

FACT_TOTALS = """
count(air) AS n_facts, coalesce(sum(air), 0)::BIGINT AS air_total, coalesce(sum(sea), 0)::BIGINT AS sea_total"""

# Common table expressions.

STORED_CTES = """
paths AS (SELECT * FROM dim_country JOIN dim_region USING (region_id) JOIN dim_continent USING (continent_id)),
stored AS (SELECT * FROM fact_arrivals JOIN paths USING (country_id))"""

FEED_CTES = f"""
valid AS (SELECT * FROM arrival_feed WHERE {IS_VALID}),
earliest AS (SELECT * FROM valid QUALIFY row_id = min(row_id) OVER (PARTITION BY {KEY}))"""

LOADED_CTES = f"""{STORED_CTES}, {FEED_CTES},
gained AS (SELECT * FROM earliest ANTI JOIN stored USING ({KEY})),
loaded AS (
    SELECT {KEY}, air, sea, row_id FROM gained UNION ALL SELECT {KEY}, air, sea, NULL FROM stored
)"""

APPENDED_CTES = """
valid_direct AS (
    SELECT * FROM direct_facts SEMI JOIN dim_country USING (country_id) WHERE year > 0 AND air >= 0 AND sea >= 0
),
appended AS (
    SELECT country_id, year, air, sea, row_id FROM valid_direct ANTI JOIN fact_arrivals USING (country_id, year)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY country_id, year)
    UNION ALL
    SELECT country_id, year, air, sea, NULL FROM fact_arrivals
)"""


def mean(expr: str) -> str:
    """Build a SQL aggregate for the mean of a non-negative integer expression, rounded half up."""
    return (
        f"((2 * sum({expr}) + count({expr})) // nullif(2 * count({expr}), 0))::BIGINT"
    )


def build_report_sql(facts: str) -> str:
    """Build the report query over the `facts` relation, which must include a `continent` column."""
    return f"""
    SELECT year, 1 AS section, continent AS label, sum({TOTAL})::BIGINT AS total, {mean(TOTAL)} AS average
    FROM {facts} GROUP BY year, continent
    UNION ALL
    SELECT year, 2, 'Aereo', sum(air)::BIGINT, {mean("air")} FROM {facts} GROUP BY year
    UNION ALL
    SELECT year, 3, 'Maritimo', sum(sea)::BIGINT, {mean("sea")} FROM {facts} GROUP BY year
    UNION ALL
    SELECT year, 4, 'Total', sum({TOTAL})::BIGINT, {mean("air")} + {mean("sea")} FROM {facts} GROUP BY year"""
