import pytest

from dimflow.operators import integrity
from dimflow.tables import CONTINENTS, COUNTRIES, FACTS, REGIONS, YEARS
from tests.support import collect_sorted_rows, make_store


@pytest.fixture
def damaged(spark):
    """Return a synthetic store that violates every constraint type."""
    return make_store(
        spark,
        {
            CONTINENTS: [(1, "A"), (1, "B"), (2, "A"), (None, None), (None, None)],
            REGIONS: [(1, 1, "R"), (2, 1, "R"), (3, 2, "R"), (4, 9, "R")],
            COUNTRIES: [(1, 4, "C"), (2, 8, "C"), (3, 8, "D"), (4, None, "C")],
            YEARS: [(2000, True), (2000, True), (0, None)],
            FACTS: [
                (1, 2000, 1, 1),
                (1, 2000, -1, None),
                (7, 1999, 1, 1),
                (None, 2000, 1, 1),
                (None, 2000, 1, 1),
            ],
        },
    )


def test_valid_store_has_no_violations(store):
    assert (
        collect_sorted_rows(integrity.audit(store), *integrity.VIOLATION_COLUMNS)
        == [(0,) * len(integrity.VIOLATION_COLUMNS)] * 5
    )
    assert collect_sorted_rows(integrity.missing_parents(store)) == []


def test_audit_counts_violations_by_type(damaged):
    assert collect_sorted_rows(integrity.audit(damaged)) == [
        ("dim_continent", 5, 2, 0, 2, 2, 0),
        ("dim_country", 4, 1, 0, 0, 0, 2),
        ("dim_region", 4, 0, 0, 0, 2, 1),
        ("dim_year", 3, 1, 1, 2, 0, 0),
        ("fact_arrivals", 5, 3, 1, 2, 0, 1),
    ]


def test_missing_parents_checks_only_direct_foreign_keys(damaged):
    assert collect_sorted_rows(integrity.missing_parents(damaged)) == [
        ("dim_country", "dim_region", 8, 2),
        ("dim_region", "dim_continent", 9, 1),
        ("fact_arrivals", "dim_country", 7, 1),
        ("fact_arrivals", "dim_year", 1999, 1),
    ]
