from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.catalog import register_functions
from dimflow.functions.measures import rounded_mean
from dimflow.operators import layout, report, validation
from dimflow.sources.editions import get_latest_version_path
from dimflow.sources.report_text import write_report_text
from dimflow.tables import SUMMARY
from tests.support import make_feed, collect_sorted_rows

HEADER = """\
--------------------------------------------
-------CONSOLIDATED TOURIST REPORT----------
--------------------------------------------
Year---Category--------------Total---Average
--------------------------------------------
"""

# The first footer sums the rounded air and sea averages (3 + 2), although 16 arrivals over 4 facts average 4.
FIRST_TWO_YEARS = """\
2000   Continente: America   5   3
----   Continente: Europe   11   6
----   Transporte:   Aereo   10   3
----   Transporte:   Maritimo   6   2
----------------------------  16   5
--------------------------------------------
2001   Continente: America   14   14
----   Continente: Asia   5   5
----   Continente: Europe   1   1
----   Transporte:   Aereo   15   5
----   Transporte:   Maritimo   5   2
----------------------------  20   7
--------------------------------------------
"""


def test_text_report_replaces_previous_version(spark, store, tmp_path):
    for n, expected in [
        (2, HEADER + FIRST_TWO_YEARS),
        (0, ""),
        (None, HEADER),
        (-1, ""),
    ]:
        write_report_text(layout.report_lines(store, n), str(tmp_path))
        (text_file,) = Path(get_latest_version_path(spark, str(tmp_path))).glob("*.txt")
        assert text_file.read_text() == expected


@pytest.mark.parametrize(
    ("n", "n_rows"), [(None, 0), (0, 0), (1, 5), (2, 11), (4, 11), (5, 15), (2**70, 15)]
)
def test_report_covers_n_calendar_years(store, n, n_rows):
    assert report.consolidated_report(store, n).count() == n_rows


@pytest.mark.parametrize(
    ("year", "figures"),
    [(2000, (10, 6, 3, 2)), (2002, (None,) * 4), (None, (None,) * 4)],
)
def test_transport_summary_always_returns_one_row(store, year, figures):
    assert collect_sorted_rows(report.transport_summary(store, year)) == [figures]


def test_rounded_mean_rounds_half_up_beyond_double_precision(spark):
    cases = [
        (total, count)
        for total in (0, 1, 5, 7, 2**53 + 1, 2**63 - 1)
        for count in (1, 2, 3, 4, 2**40)
    ]
    sums = spark.createDataFrame(cases, "total bigint, n bigint")
    means = sums.withColumn("mean", rounded_mean(F.col("total"), F.col("n")))
    assert collect_sorted_rows(means) == [
        (total, count, (2 * total + count) // (2 * count)) for total, count in cases
    ]


def test_incremental_summary_refresh_matches_full_recompute(spark, warehouse):
    rows = [("Peru", 1, 1, 0, "South", "America", year) for year in (2000, 2001, 2002)]
    accepted_df = validation.accepted_rows(warehouse.store, make_feed(spark, *rows))
    jobs.save_summary(warehouse, warehouse.store)
    assert collect_sorted_rows(
        jobs.refresh_summary(warehouse, accepted_df, run_id="refresh")
    ) == [
        (2001, "America", 1, 14, 14, 15, 8),
        (2002, "America", 1, None, None, 1, 1),
    ]
    assert (
        collect_sorted_rows(
            jobs.refresh_summary(warehouse, accepted_df, run_id="refresh")
        )
        == []
    )

    jobs.load_feed(warehouse, make_feed(spark, *rows))
    store = warehouse.store
    assert collect_sorted_rows(store[SUMMARY]) == collect_sorted_rows(
        report.summarize(store, store.facts)
    )


def test_report_functions_are_callable_from_sql(spark, store):
    register_functions(store)
    for n in (0, 2):
        sql_df = spark.sql(f"SELECT * FROM consolidated_report({n})")
        assert collect_sorted_rows(sql_df) == collect_sorted_rows(
            report.consolidated_report(store, n)
        )
    for year in (2000, 2002):
        sql_df = spark.sql(f"SELECT * FROM transport_summary({year})")
        assert collect_sorted_rows(sql_df) == collect_sorted_rows(
            report.transport_summary(store, year)
        )
    assert collect_sorted_rows(
        spark.sql("SELECT count(*) FROM flat_view WHERE is_leap_year(year)")
    ) == [(5,)]
