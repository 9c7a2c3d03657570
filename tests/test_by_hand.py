"""Test validations and analytics against hand-computed results to catch bugs shared with the reference SQL."""

from dimflow.analytics import breakdowns, history
from dimflow.operators import batches, deleting, integrity, report, validation
from dimflow.operators.geography import flat_view
from dimflow.plans import loads
from dimflow.sources.csv_export import export_manifest
from dimflow.tables import CONTINENTS, COUNTRIES, DELETE_REQUESTS, FACTS, FEED, YEARS
from tests.samples import INT_MAX, SMALL_STORE
from tests.support import (
    make_feed,
    make_df,
    collect_sorted_rows,
    make_store,
    write_tables,
)


def make_chile_row(year, air, sea):
    return "Chile", None, air, sea, "South", "America", year


def make_time_series(spark, totals_by_country):
    rows = [
        (country_id, year, total, 0)
        for country_id, totals in totals_by_country.items()
        for year, total in totals.items()
    ]
    return make_df(spark, FACTS, rows)


def test_null_measure_counts_as_distinct_version(spark, store):
    rows = [
        make_chile_row(2000, 2, 1),
        make_chile_row(2010, None, 1),
        make_chile_row(2010, None, 1),
        make_chile_row(2010, 0, 1),
        make_chile_row(2011, 1, 1),
    ]
    feed = make_feed(
        spark, *rows, make_chile_row(None, 1, 1), make_chile_row(None, 1, 1)
    )
    duplicate_stats = [
        row[3:]
        for row in collect_sorted_rows(validation.duplicate_flat_keys(store, feed))
    ]
    assert duplicate_stats == [(2000, 1, 1, 1, 1), (2010, 0, 3, 2, 2)]


def test_only_valid_row_in_earlier_year_would_shift_report_start(spark, store):
    year_air_pairs = [(1900, 1), (1996, 1), (1996, -1), (2000, 1), (2002, 1)]
    feed = make_feed(
        spark, *[make_chile_row(year, air, 0) for year, air in year_air_pairs]
    )
    preview_df = validation.preview_new_years(store, feed)
    assert collect_sorted_rows(preview_df) == [
        (1900, 1, 0, False, False),
        (1996, 2, 1, True, True),
        (2002, 1, 1, False, False),
    ]


def test_reports_all_rule_violations(spark):
    feed = make_feed(
        spark,
        make_chile_row(0, -1, None),
        make_chile_row(1903, INT_MAX, 1),
        make_chile_row(1902, 0, INT_MAX),
        make_chile_row(None, None, 1),
    )
    assert collect_sorted_rows(validation.rule_violations(feed)) == [
        (1, "AIR_BEFORE_1903", None),
        (1, "NEGATIVE_MEASURE", None),
        (1, "NON_POSITIVE_YEAR", None),
        (1, "NULL_REQUIRED", "sea"),
        (2, "TOTAL_OVERFLOW", None),
        (4, "NULL_REQUIRED", "year,air"),
    ]


def test_conflict_baseline_is_stored_fact_or_first_valid_row(spark, store):
    existing_key_rows = [
        make_chile_row(2000, 5, 0),
        make_chile_row(2000, 2, 1),
        make_chile_row(2000, 5, 0),
    ]
    feed = make_feed(
        spark,
        *existing_key_rows,
        make_chile_row(2010, -1, 0),
        make_chile_row(2010, 3, 3),
        make_chile_row(2010, 3, 3),
        make_chile_row(2010, 3, 4),
    )
    assert collect_sorted_rows(validation.conflicting_rows(store, feed)) == [
        (1, None, 3, -1),
        (3, None, 3, -1),
        (7, 5, 0, 1),
    ]


def test_preflight_validates_each_batch_independently(spark, store):
    first_batch = [
        make_chile_row(0, 0, 0),
        make_chile_row(2000, 1, 1),
        make_chile_row(2000, 1, 1),
        make_chile_row(2010, 1, 1),
        make_chile_row(2010, 2, 2),
    ]
    feed = make_df(
        spark,
        FEED,
        [
            *((i, 1, *row) for i, row in enumerate(first_batch)),
            (9, 2, *make_chile_row(2010, 1, 1)),
        ],
    )
    assert collect_sorted_rows(batches.preflight(store, feed)) == [
        (1, 5, 1, 2, 1, 1, False),
        (2, 1, 0, 0, 1, 0, True),
    ]


def test_nested_deletes_report_overlapping_impact(spark, store):
    requests = make_df(
        spark,
        DELETE_REQUESTS,
        [(1, 2, 2, 3), (1, 2, 2, 3), (2, 2, None, 99, 2001), (3,)],
    )
    assert collect_sorted_rows(deleting.delete_impact(store, requests)) == [
        ("continent", 2, 2, True, 2, 3, 3, 12),
        ("country", 3, 1, True, 0, 1, 1, 11),
        ("country", 99, 1, False, 0, 0, 0, 0),
        ("region", 2, 1, True, 1, 2, 2, 11),
        ("year", 2001, 1, True, 0, 0, 3, 20),
    ]


def test_zero_valued_fact_marks_members_used_and_report_starts_at_empty_year(spark):
    facts = [(1, 2001, 0, 0), (3, 2001, 1, 1), (4, 2004, 1, 1)]
    overrides = {CONTINENTS: [*SMALL_STORE[CONTINENTS], (4, "")], FACTS: facts}
    store = make_store(spark, SMALL_STORE | overrides)
    assert collect_sorted_rows(integrity.unused_members(store)) == [
        ("dim_continent", 3, "Asia", 1),
        ("dim_continent", 4, "", 0),
        ("dim_country", 2, "Peru", 0),
        ("dim_country", 5, "Georgia", 0),
        ("dim_country", 6, "Georgia", 0),
        ("dim_region", 3, "East", 1),
        ("dim_region", 4, "West", 1),
        ("dim_year", 2000, None, 0),
    ]
    assert collect_sorted_rows(report.earliest_year(store)) == [(2000,)]


def test_same_name_regions_aggregate_separately_with_continent_shares(spark):
    facts = [(1, 2000, 0, 0), (3, 2000, 2, 1), (4, 2000, 0, 0), (5, 2000, 0, 1)]
    assert collect_sorted_rows(
        breakdowns.region_by_year(make_store(spark, SMALL_STORE | {FACTS: facts}))
    ) == [
        (2000, "America", "South", 1, 0, 0, 0, 0, None),
        (2000, "Europe", "East", 1, 0, 1, 1, 1, 0.25),
        (2000, "Europe", "South", 2, 2, 1, 3, 2, 0.75),
    ]


def test_top_countries_breaks_ties_by_lowest_id_and_counts_excluded_in_shares(spark):
    totals = {1: 5, 2: 5, **dict.fromkeys(range(3, 12), 10)}
    facts = [(country_id, 2000, total, 0) for country_id, total in totals.items()]
    tables = {
        COUNTRIES: [(country_id, 1, f"c{country_id}") for country_id in totals],
        FACTS: facts,
    }
    top_rows = collect_sorted_rows(
        breakdowns.top_countries(make_store(spark, SMALL_STORE | tables), 10)
    )
    expected_top_nine = [
        (2000, "America", country_id - 2, country_id, f"c{country_id}", 10, 0.1)
        for country_id in range(3, 12)
    ]
    assert top_rows == [*expected_top_nine, (2000, "America", 10, 1, "c1", 5, 0.05)]


def test_growth_requires_nonzero_total_in_previous_calendar_year(spark):
    assert collect_sorted_rows(
        history.year_over_year(
            make_time_series(spark, {1: {2000: 0, 2001: 4, 2002: 1, 2004: 9}})
        )
    ) == [
        (1, 2000, 0, None, None, None),
        (1, 2001, 4, 4, 0, None),
        (1, 2002, 1, -3, 0, -0.75),
        (1, 2004, 9, None, None, None),
    ]


def test_reporting_gap_spans_year_with_no_facts(spark):
    facts = make_time_series(
        spark,
        {
            1: dict.fromkeys([1999, 2000, 2001, 2003, 2004, 2005], 1),
            2: {2000: 1, 2004: 0},
        },
    )
    assert collect_sorted_rows(history.reporting_gaps(facts)) == [
        (2, 2001, 2003, 2, False),
        (2, 2005, 2005, 1, True),
    ]


def test_total_exactly_ten_times_median_is_not_an_outlier(spark):
    totals = {1: [1, 2, 15, 25, 200, 201], 2: [1, 1, 1, 999], 3: [0, 0, 0, 5, 999]}
    facts = make_time_series(
        spark,
        {
            country_id: dict(enumerate(values, 2000))
            for country_id, values in totals.items()
        },
    )
    assert collect_sorted_rows(history.outlier_facts(facts)) == [
        (1, 2000, 1, 20.0, "low"),
        (1, 2005, 201, 20.0, "high"),
    ]


def test_control_totals_and_manifest_count_bytes_not_characters(spark):
    store = make_store(
        spark,
        SMALL_STORE
        | {CONTINENTS: [(1, "América"), (2, "Europe"), (3, "Asia")], YEARS: []},
    )
    assert collect_sorted_rows(integrity.control_totals(store)) == [
        ("dim_continent", 3, 1, 3, 18, None, None),
        ("dim_country", 6, 1, 6, 33, None, None),
        ("dim_region", 4, 1, 4, 18, None, None),
        ("dim_year", 0, None, None, None, None, None),
        ("fact_arrivals", 8, 1, 6, None, 32, 18),
    ]
    manifest = [
        (2000, 4, 2, 10, 6, 16, 67),
        (2001, 3, 3, 15, 5, 20, 50),
        (2004, 1, 1, 7, 7, 14, 18),
    ]
    assert collect_sorted_rows(export_manifest(flat_view(store))) == manifest


def test_restarted_load_inserts_each_row_once(spark, tmp_path):
    rows = [
        make_chile_row(2000, 9, 9),
        make_chile_row(2010, 1, 2),
        ("Fiji", 0, 3, 4, "Pacific", "Oceania", 2010),
        ("Lost", 0, -1),
    ]
    data_dir = write_tables(
        tmp_path, SMALL_STORE | {FEED: [(i, 1, *row) for i, row in enumerate(rows)]}
    )
    countries = collect_sorted_rows(loads.flat_ingest_restart(spark, data_dir))
    assert len(countries) == 7
    assert countries[0] == ("America", "South", "Chile", 1, 4, 20, 14)
    assert countries[-1] == ("Oceania", "Pacific", "Fiji", None, 1, 3, 4)
