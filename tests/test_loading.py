from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dimflow import ConstraintViolation, Store, Warehouse, jobs
from dimflow.operators import dimensions
from dimflow.tables import (
    CONTINENTS,
    COUNTRIES,
    COUNTRY,
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FACT_REVISIONS,
    FEED_LINES,
    MALFORMED_LINES,
    REJECTED_FACTS,
    REJECTED_ROWS,
    TOTAL_WARNINGS,
    YEARS,
)
from tests.samples import SMALL_FEED, SMALL_STORE
from tests.support import (
    assert_store_integrity,
    collect_store_tables,
    collect_facts_by_name,
    make_feed,
    list_files_by_year,
    make_df,
    collect_log_rows,
    collect_sorted_rows,
)

CHILE = ("America", "South", "Chile")


def test_initial_load_populates_all_tables_and_reload_rejects_duplicates(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    jobs.load_feed(warehouse, make_feed(spark, *SMALL_FEED), strict=True)
    assert collect_store_tables(warehouse.store) == SMALL_STORE
    assert collect_log_rows(warehouse.store, TOTAL_WARNINGS) == [(5, 99, 14)]

    jobs.load_feed(warehouse, make_feed(spark, *SMALL_FEED).drop("row_id"))
    assert collect_store_tables(warehouse.store) == SMALL_STORE
    assert collect_sorted_rows(warehouse.store[REJECTED_ROWS], "error") == [
        ("DUPLICATE_KEY",)
    ] * len(SMALL_FEED)


def test_names_match_exactly_and_rejected_rows_create_no_dimension_members(
    spark, warehouse
):
    files_before = set(warehouse.store.facts.inputFiles())
    invalid_row = ("Fiji", 0, -1, 1, "Pacific", "Oceania", 1950)
    rows = [
        ("Chile", 1, 1, 0, "South", name, 2000) for name in ("america", "America ", "")
    ]
    jobs.load_feed(warehouse, make_feed(spark, *rows, invalid_row))

    store = warehouse.store
    assert collect_sorted_rows(store.continents) == [
        *SMALL_STORE[CONTINENTS],
        (4, "america"),
        (5, "America "),
        (6, ""),
    ]
    assert collect_sorted_rows(store.years) == SMALL_STORE[YEARS]
    assert collect_log_rows(store, REJECTED_ROWS) == [
        (4, *invalid_row, "NEGATIVE_MEASURE")
    ]
    assert files_before < set(store.facts.inputFiles())
    assert_store_integrity(store)


def test_strict_mode_reports_first_invalid_row_and_writes_nothing(spark, warehouse):
    feed = make_feed(
        spark, ("Fiji", 1, 1, 0, "Pacific", "Oceania", 1950), SMALL_FEED[0], (None,)
    )
    with pytest.raises(ConstraintViolation, match="DUPLICATE_KEY: row 2"):
        jobs.load_feed(warehouse, feed, strict=True)
    with pytest.raises(ConstraintViolation, match="UNKNOWN_COUNTRY: row 8"):
        jobs.append_facts(
            warehouse,
            make_df(spark, DIRECT_FACTS, [(7, 1, 2010, 1, 1), (8, 99, 2010, 1, 1)]),
            strict=True,
        )
    assert (warehouse.version, warehouse.stale_folders()) == (1, [])


def test_year_above_upper_bound_is_quarantined(spark, warehouse):
    feed = make_feed(
        spark,
        *[("Chile", 1, 1, 0, "South", "America", year) for year in (2**31 - 1, 2**31)]
    )
    jobs.load_feed(warehouse, feed, last_year=2**31 - 1)
    assert collect_sorted_rows(warehouse.store[REJECTED_ROWS], "row_id", "error") == [
        (2, "YEAR_OUT_OF_RANGE")
    ]
    assert collect_sorted_rows(warehouse.store.years)[-1] == (2**31 - 1, False)


def test_surrogate_keys_follow_arrival_order_regardless_of_partitioning(spark):
    feed = (
        make_feed(spark, *SMALL_FEED)
        .repartition(5)
        .sortWithinPartitions(F.desc("row_id"))
    )
    countries = dimensions.new_members(Store.empty(spark), feed)[COUNTRY]
    assert collect_sorted_rows(countries, "country_id", "country") == [
        (key, name) for key, _, name in SMALL_STORE[COUNTRIES]
    ]


def test_deleted_surrogate_keys_are_not_reused(spark, warehouse):
    jobs.delete_where(warehouse, CONTINENTS, F.col("continent") == "Asia")
    jobs.delete_where(warehouse, COUNTRIES, F.col("country") == "Georgia")
    jobs.load_feed(warehouse, make_feed(spark, SMALL_FEED[6]))
    store = warehouse.store
    latest_members = [
        collect_sorted_rows(df)[-1]
        for df in (store.continents, store.regions, store.countries)
    ]
    assert latest_members == [(4, "Asia"), (5, 4, "West"), (7, 5, "Georgia")]


def test_append_adds_only_accepted_years_to_year_dimension(spark, warehouse):
    jobs.append_facts(
        warehouse,
        make_df(spark, DIRECT_FACTS, [(1, 1, 1900, 7, 0), (2, 99, 1950, 1, 1)]),
    )
    store = warehouse.store
    assert collect_sorted_rows(store.years) == [(1900, False), *SMALL_STORE[YEARS]]
    assert collect_facts_by_name(store)[(*CHILE, 1900)] == (7, 0)
    assert collect_log_rows(store, REJECTED_FACTS) == [
        (2, 99, 1950, 1, 1, "UNKNOWN_COUNTRY")
    ]


def test_csv_lines_are_loaded_quarantined_or_skipped(spark, warehouse):
    # The malformed line is synthetic test data.
    lines = [
        "country,total,air,sea,region,continent,year",
        "",
        "a;b",
        "Chile,9,1,1,South,America,2010",
        ",,,,,,",
    ]
    jobs.load_csv(
        warehouse,
        make_df(
            spark, FEED_LINES, [(i, "a.csv", line) for i, line in enumerate(lines)]
        ),
    )
    store = warehouse.store
    assert collect_facts_by_name(store)[(*CHILE, 2010)] == (1, 1)
    assert collect_log_rows(store, MALFORMED_LINES) == [(2, "a.csv", "a;b")]
    assert collect_log_rows(store, TOTAL_WARNINGS) == [(3, 9, 2)]
    assert collect_sorted_rows(store[REJECTED_ROWS], "row_id", "error") == [
        (4, "NULL_REQUIRED")
    ]


def test_upsert_rewrites_only_changed_partitions(spark, warehouse):
    files_before = list_files_by_year(warehouse.store)
    feed = make_feed(
        spark,
        ("Chile", 0, 8, 8, "South", "America", 2000),
        ("Chile", 0, 9, 9, "South", "America", 2000),
        ("Chile", 0, -1, 9, "South", "America", 2000),
        ("Chile", 0, 10, 4, "South", "America", 2001),
        ("Chile", 0, 1, 1, "South", "America", 2010),
    )
    for _ in range(2):
        jobs.upsert_feed(warehouse, feed)
        assert collect_log_rows(warehouse.store, FACT_REVISIONS) == [
            (2, 1, 2000, 9, 9, 2, 1),
            (5, 1, 2010, 1, 1, None, None),
        ]

    files_after = list_files_by_year(warehouse.store)
    assert {
        year for year in files_after if files_after[year] != files_before.get(year)
    } == {2000, 2010}
    assert collect_facts_by_name(warehouse.store)[(*CHILE, 2000)] == (9, 9)
    assert_store_integrity(warehouse.store)


def test_restated_year_is_recreated_only_if_it_has_accepted_rows(spark, warehouse):
    files_before = list_files_by_year(warehouse.store)
    feed = make_feed(
        spark,
        ("Fiji", 1, 1, 0, "Pacific", "Oceania", 2000),
        ("Chile", 0, -1, 1, "South", "America", 2001),
        ("Peru", 1, 1, 0, "South", "America", 2004),
    )
    jobs.restate_years(
        warehouse, make_df(spark, YEARS, [(2000,), (2001,), (2001,), (None,)]), feed
    )
    store = warehouse.store
    assert collect_facts_by_name(store) == {
        ("Oceania", "Pacific", "Fiji", 2000): (1, 0),
        (*CHILE, 2004): (7, 7),
    }
    assert collect_sorted_rows(store.years) == [(2000, True), (2004, True)]
    assert collect_sorted_rows(store[REJECTED_ROWS], "row_id") == [(2,)]
    assert list_files_by_year(store)[2004] == files_before[2004]


def test_maintenance_stages_see_changes_from_earlier_stages(spark, warehouse):
    requests = make_df(spark, DELETE_REQUESTS, [(1, 3, None, None, 2004)])
    facts = make_df(spark, DIRECT_FACTS, [(1, 6, 2010, 1, 1), (2, 1, 2004, 5, 5)])
    jobs.run_maintenance(warehouse, requests, facts, make_feed(spark, *SMALL_FEED[6:]))
    store = warehouse.store
    assert warehouse.version == 2
    assert collect_sorted_rows(store[REJECTED_FACTS], "row_id", "error") == [
        (1, "UNKNOWN_COUNTRY")
    ]
    assert collect_sorted_rows(store[REJECTED_ROWS], "row_id", "error") == [
        (2, "DUPLICATE_KEY")
    ]
    assert collect_facts_by_name(store)[(*CHILE, 2004)] == (5, 5)
    assert collect_sorted_rows(store.countries)[-1] == (7, 5, "Georgia")
    assert_store_integrity(store)


def test_load_and_report_runs_full_refresh_and_writes_report(spark, warehouse):
    report_df = jobs.load_and_report(warehouse, make_feed(spark, SMALL_FEED[7]), 1)
    assert collect_sorted_rows(report_df, "year", "section", "total") == [
        (2004, 1, 14),
        (2004, 2, 7),
        (2004, 3, 7),
        (2004, 4, 14),
    ]
    (text_file,) = Path(warehouse.location, "report_text").glob("*/*.txt")
    assert (
        text_file.read_text().splitlines()[5] == "2004   Continente: America   14   14"
    )
