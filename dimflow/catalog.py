"""Expose a store to Spark SQL. Views and functions reflect the store's snapshot at registration time."""

from dimflow.functions.years import IS_LEAP_YEAR
from dimflow.operators import report
from dimflow.operators.geography import flat_view
from dimflow.store import Store
from dimflow.tables import FLAT_VIEW

_FUNCTIONS = (
    f"is_leap_year(year BIGINT) RETURNS BOOLEAN RETURN {IS_LEAP_YEAR}",
    """transport_summary(wanted_year BIGINT) RETURNS TABLE RETURN
       SELECT max(air_total) AS air_total, max(sea_total) AS sea_total,
              max(air_avg) AS air_avg, max(sea_avg) AS sea_avg
       FROM transport_summaries WHERE year = wanted_year""",
    """consolidated_report(n INT) RETURNS TABLE RETURN
       SELECT * FROM report_of_all_years WHERE year < (SELECT min(year) FROM dim_year) + n""",
)


def register_views(store: Store) -> None:
    """Register the five tables and `flat_view` as temporary views."""
    for table, df in {**store.tables(), FLAT_VIEW: flat_view(store)}.items():
        df.createOrReplaceTempView(table.name)


def register_functions(store: Store) -> None:
    """Define the views, `is_leap_year(year)`, `transport_summary(year)` and `consolidated_report(n)`.

    The last two are table functions: `SELECT * FROM consolidated_report(2)`.
    """
    register_views(store)
    report.transport_summaries(store).createOrReplaceTempView("transport_summaries")
    report.report_from_summary(
        report.summarize(store, store.facts)
    ).createOrReplaceTempView("report_of_all_years")
    for definition in _FUNCTIONS:
        store.facts.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}"
        )
