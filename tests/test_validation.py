import calendar

from dimflow import Store
from dimflow.operators import dimensions, geography, validation
from dimflow.tables import DIRECT_FACTS
from tests.samples import INT_MAX
from tests.support import make_feed, make_df, collect_sorted_rows

# (total, air, sea, year, expected error, expected warning flag)
FLAT_BOUNDARY_CASES = [
    (0, 0, 0, 1, None, False),
    (5, 0, 5, 1902, None, False),
    (1, 1, 0, 1902, "AIR_BEFORE_1903", False),
    (1, 1, 0, 1903, None, False),
    (9, 1, 1, 2000, None, True),
    (None, 1, 1, 2000, None, False),
    (9, 1, 1, 0, "NON_POSITIVE_YEAR", True),
    (9, -1, 1, 0, "NEGATIVE_MEASURE", False),
    (9, None, -1, 2000, "NEGATIVE_MEASURE", False),
    (9, None, 1, 1900, "NULL_REQUIRED", False),
    (9, 1, 1, None, "NULL_REQUIRED", True),
    (INT_MAX, INT_MAX, 0, 2000, None, False),
    (0, INT_MAX, 1, 0, "TOTAL_OVERFLOW", False),
]

# (country_id, year, air, sea, expected error, whether the row is accepted here but a flat load would reject it)
DIRECT_BOUNDARY_CASES = [
    (None, 0, -1, 1, "NON_POSITIVE_YEAR", False),
    (None, 2010, -1, 1, "NULL_REQUIRED", False),
    (1, 2000, -1, 1, "NEGATIVE_MEASURE", False),
    (1, 2000, 2, 1, "DUPLICATE_KEY", False),
    (99, 2000, 1, 1, "UNKNOWN_COUNTRY", False),
    (99, 2000, 1, 1, "UNKNOWN_COUNTRY", False),
    (1, 1902, 1, 0, None, True),
    (1, 1902, 1, 0, "DUPLICATE_KEY", False),
    (1, 2010, INT_MAX, 1, None, True),
    (1, 2011, 0, 0, None, False),
]


def collect_validation_results(store, feed):
    validated_df = validation.validate_rows(feed, validation.accepted_rows(store, feed))
    return [
        row[1:]
        for row in collect_sorted_rows(validated_df, "row_id", "error", "warned")
    ]


def test_flat_validation_reports_first_error_and_warning_flag(spark):
    rows = [
        (f"c{i}", *row[:3], "r", "k", row[3])
        for i, row in enumerate(FLAT_BOUNDARY_CASES)
    ]
    assert collect_validation_results(Store.empty(spark), make_feed(spark, *rows)) == [
        row[4:] for row in FLAT_BOUNDARY_CASES
    ]


def test_deduplication_prefers_existing_fact_then_first_valid_row(spark, store):
    feed = make_feed(
        spark,
        ("Chile", 3, 2, 1, "South", "America", 2000),
        ("Chile", 0, -1, 1, "South", "America", 2010),
        ("Chile", 2, 1, 1, "South", "America", 2010),
        ("Chile", 2, 1, 1, "South", "America", 2010),
    )
    errors = [error for error, _ in collect_validation_results(store, feed)]
    assert errors == ["DUPLICATE_KEY", "NEGATIVE_MEASURE", None, "DUPLICATE_KEY"]


def test_direct_facts_are_validated_against_table_constraints_only(spark, store):
    df = make_df(
        spark,
        DIRECT_FACTS,
        [(i, *row[:4]) for i, row in enumerate(DIRECT_BOUNDARY_CASES)],
    )
    validated_df = validation.validate_facts(
        df, validation.first_valid_per_key(store, df)
    )
    actual = collect_sorted_rows(validated_df, "row_id", "error", "bypasses_flat_rules")
    assert [row[1:] for row in actual] == [row[4:] for row in DIRECT_BOUNDARY_CASES]


def test_name_resolves_only_within_its_parent(spark, store):
    country_keys = [
        ("Asia", "West", "Georgia"),
        ("Asia", "East", "Georgia"),
        (None, "South", "Chile"),
        ("Asia", "West", ""),
    ]
    feed = make_feed(
        spark,
        *[
            (country, 0, 0, 0, region, continent, 1)
            for continent, region, country in country_keys
        ],
    )
    resolved = collect_sorted_rows(
        geography.resolve_keys(store, feed),
        "row_id",
        "continent_id",
        "region_id",
        "country_id",
    )
    assert resolved == [
        (1, 3, 4, 6),
        (2, 3, None, None),
        (3, None, None, None),
        (4, 3, 4, None),
    ]


def test_leap_year_flags_match_calendar_isleap(spark):
    flagged_df = dimensions.flag_leap_years(spark.range(-400, 2401).toDF("year"))
    assert collect_sorted_rows(flagged_df) == [
        (year, calendar.isleap(year)) for year in range(-400, 2401)
    ]
