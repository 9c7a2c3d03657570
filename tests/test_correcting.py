import pytest

from dimflow import Warehouse, jobs
from dimflow.operators import report
from dimflow.tables import (
    CONFLICTING_YEARS,
    CONTINENTS,
    COUNTRIES,
    DIRECT_FACTS,
    ENTRY_OUTCOMES,
    FACT_CORRECTIONS,
    FACTS,
    MEMBER_ENTRIES,
    MEMBER_MOVES,
    MEMBER_RENAMES,
    REGIONS,
    REJECTED_FACTS,
    RENAME_OUTCOMES,
    REPARENT_OUTCOMES,
    YEARS,
)
from tests.samples import INT_MAX, SMALL_STORE
from tests.support import (
    assert_store_integrity,
    collect_store_tables,
    collect_facts_by_name,
    list_files_by_year,
    make_df,
    collect_log_rows,
    collect_sorted_rows,
    make_store,
)


def submit(warehouse, job, request_table, log_table, cases):
    """Run `job` on the requests in the (request, outcome) `cases`, then check logged outcomes and store integrity."""
    job(
        warehouse,
        make_df(
            warehouse.spark,
            request_table,
            [(i, *request) for i, (request, _) in enumerate(cases)],
        ),
    )
    expected = [(i, outcome) for i, (_, outcome) in enumerate(cases) if outcome]
    assert (
        collect_sorted_rows(warehouse.store[log_table], "row_id", "outcome") == expected
    )
    assert_store_integrity(warehouse.store)


def test_rename_rejects_null_or_duplicate_name_within_parent(warehouse):
    cases = [
        (("dim_continent", 1, "Overruled"), None),
        (("dim_continent", 2, "Terra"), "DUPLICATE_NAME"),
        (("dim_continent", 1, "Terra"), "RENAMED"),
        (("dim_region", 1, None), "NULL_REQUIRED"),
        (("dim_region", 2, "South"), "UNCHANGED"),
        (("dim_region", 9, "North"), "UNKNOWN_MEMBER"),
        (("dim_country", 2, "Chile"), "DUPLICATE_NAME"),
        (("dim_country", 3, "Chile"), "RENAMED"),
    ]
    files_before = list_files_by_year(warehouse.store)
    submit(warehouse, jobs.rename_members, MEMBER_RENAMES, RENAME_OUTCOMES, cases)
    assert {("Terra", "South", "Peru", 2000), ("Europe", "South", "Chile", 2000)} < set(
        collect_facts_by_name(warehouse.store)
    )
    assert list_files_by_year(warehouse.store) == files_before


def test_reparent_rejects_unknown_parent_or_duplicate_name(warehouse):
    cases = [
        (("dim_region", 1, 2), "DUPLICATE_NAME"),
        (("dim_region", 2, 3), "MOVED"),
        (("dim_region", 3, None), "UNKNOWN_PARENT"),
        (("dim_country", 1, 99), "UNKNOWN_PARENT"),
        (("dim_country", 2, 1), "UNCHANGED"),
        (("dim_country", 6, 1), "DUPLICATE_NAME"),
        (("dim_country", 5, 1), "MOVED"),
    ]
    submit(warehouse, jobs.reparent_members, MEMBER_MOVES, REPARENT_OUTCOMES, cases)
    store = warehouse.store
    assert {
        ("Asia", "South", "Italy", 2000),
        ("America", "South", "Georgia", 2001),
    } < collect_facts_by_name(store).keys()
    assert (3, 2, "East") in collect_sorted_rows(store.regions)


def test_inserts_members_and_years_without_facts_and_rejects_orphans(warehouse):
    cases = [
        (("dim_country", "Oceania", "Pacific", "Fiji"), "INSERTED"),
        (("dim_region", "Oceania", "Pacific"), "INSERTED"),
        (("dim_continent", "Oceania"), "INSERTED"),
        (("dim_continent", "Oceania"), None),
        (("dim_region", "Africa", "North"), "UNKNOWN_PARENT"),
        (("dim_country", "Africa", "North", "Egypt"), "UNKNOWN_PARENT"),
        (("dim_country", "America", None, "Chile"), "NULL_REQUIRED"),
        (("dim_region", "Asia", "West"), "DUPLICATE_KEY"),
        (("dim_year", None, None, None, 1900), "INSERTED"),
        (("dim_year", None, None, None, 2000), "DUPLICATE_KEY"),
        (("dim_year", None, None, None, 0), "YEAR_OUT_OF_RANGE"),
        (("dim_year", None, None, None, INT_MAX + 1), "YEAR_OUT_OF_RANGE"),
    ]
    submit(warehouse, jobs.insert_members, MEMBER_ENTRIES, ENTRY_OUTCOMES, cases)
    inserted_rows = {
        CONTINENTS: (4, "Oceania"),
        REGIONS: (5, 4, "Pacific"),
        COUNTRIES: (7, 5, "Fiji"),
        YEARS: (1900, False),
    }
    expected_dimensions = {
        table: sorted([*SMALL_STORE[table], row])
        for table, row in inserted_rows.items()
    }
    assert collect_store_tables(warehouse.store) == SMALL_STORE | expected_dimensions
    assert collect_sorted_rows(report.earliest_year(warehouse.store)) == [(1900,)]


@pytest.mark.usefixtures("no_broadcast")
def test_merge_skips_variants_with_conflicting_years_and_is_idempotent(spark, tmp_path):
    countries = [
        (1, 1, "Chile"),
        (2, 1, " chile"),
        (3, 1, "CHILE"),
        (4, 2, "Chile"),
        (5, 3, "a"),
        (6, 3, "A"),
    ]
    facts = [
        (1, 2000, 1, 0),
        (2, 2001, 2, 0),
        (4, 2001, 3, 0),
        (5, 2000, 4, 0),
        (6, 2000, 4, 0),
        (6, 2004, 5, 0),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    jobs.save_store(
        warehouse,
        make_store(spark, {**SMALL_STORE, COUNTRIES: countries, FACTS: facts}),
    )
    expected_tables = {
        **SMALL_STORE,
        COUNTRIES: [countries[0], *countries[3:]],
        FACTS: [facts[0], (1, 2001, 2, 0), *facts[2:]],
    }
    for run_count in (1, 2):
        jobs.merge_variants(warehouse)
        assert collect_store_tables(warehouse.store) == expected_tables
        assert (
            collect_log_rows(warehouse.store, CONFLICTING_YEARS)
            == [(5, 2000, 2)] * run_count
        )


def test_corrections_never_insert_facts_and_rewrite_only_changed_partitions(
    spark, warehouse
):
    rows = [
        (1, 2000, 8, 8),
        (1, 2000, INT_MAX, 9),
        (1, 2000, -1, 0),
        (1, 2001, 10, 4),
        (2, 2001, 1, 1),
    ]
    rows += [(None, 2000, 1, 1), (1, 2004, None, 1)]
    files_before = list_files_by_year(warehouse.store)
    jobs.correct_facts(
        warehouse,
        make_df(spark, DIRECT_FACTS, [(i, *row) for i, row in enumerate(rows)]),
    )

    store = warehouse.store
    assert collect_sorted_rows(store.facts) == [
        (1, 2000, INT_MAX, 9),
        *SMALL_STORE[FACTS][1:],
    ]
    expected_corrections = [
        (1, 2000, INT_MAX - 2, 8, 2, 1),
        (1, 2001, 0, 0, 1, 0),
        (1, 2004, 0, 0, 0, 1),
    ]
    assert collect_log_rows(store, FACT_CORRECTIONS) == expected_corrections
    expected_errors = {
        2: "NEGATIVE_MEASURE",
        4: "NO_SUCH_FACT",
        5: "NO_SUCH_FACT",
        6: "NULL_REQUIRED",
    }
    assert (
        dict(collect_sorted_rows(store[REJECTED_FACTS], "row_id", "error"))
        == expected_errors
    )
    assert {
        year
        for year, files in list_files_by_year(store).items()
        if files != files_before[year]
    } == {2000}
