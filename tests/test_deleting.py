import pytest
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.operators import deleting
from dimflow.tables import (
    CONTINENTS,
    COUNTRIES,
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FACTS,
    FEED,
    REGIONS,
    YEARS,
)
from tests.samples import SMALL_STORE
from tests.support import (
    assert_store_integrity,
    collect_store_tables,
    list_files_by_year,
    make_df,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("table", "condition", "rows_left"),
    [
        (CONTINENTS, "continent = 'Europe'", [2, 2, 3, 3, 5]),
        (REGIONS, "region = 'South' AND continent_id = 1", [3, 3, 4, 3, 4]),
        (COUNTRIES, "country = 'Chile'", [3, 4, 5, 3, 5]),
        (COUNTRIES, "country = NULL", [3, 4, 6, 3, 8]),
        (YEARS, "year = 2000", [3, 4, 6, 2, 4]),
        (FACTS, "nullif(air, 2) > 5", [3, 4, 6, 3, 5]),
    ],
)
def test_delete_cascades_to_child_tables_only(store, table, condition, rows_left):
    updated_store = store.after(deleting.delete_where(store, table, F.expr(condition)))
    remaining = collect_store_tables(updated_store)
    assert [len(rows) for rows in remaining.values()] == rows_left
    assert all(set(rows) <= set(SMALL_STORE[name]) for name, rows in remaining.items())
    assert_store_integrity(updated_store)


def test_purge_is_idempotent(spark, warehouse):
    requests = make_df(
        spark,
        DELETE_REQUESTS,
        [(1, 2, 2, 3), (1, 2, 2, 3), (2, 99, None, 2, 2001), (3,)],
    )
    for _ in range(2):
        jobs.purge(warehouse, requests)
        assert collect_sorted_rows(warehouse.store.facts) == [
            (1, 2000, 2, 1),
            (1, 2004, 7, 7),
        ]
        assert collect_sorted_rows(warehouse.store.countries, "country_id") == [
            (1,),
            (6,),
        ]


def test_delete_year_does_not_rewrite_fact_files(warehouse):
    files_before = list_files_by_year(warehouse.store)
    jobs.delete_where(warehouse, YEARS, F.col("year") == 2001)
    assert list_files_by_year(warehouse.store) == {
        year: files_before[year] for year in (2000, 2004)
    }


@pytest.mark.parametrize(
    ("requests", "untouched_years"),
    [
        pytest.param([(1, None, None, None, 2001)], (2000, 2004), id="year-only"),
        pytest.param([(1, 99, 99, 99, 1999)], (2000, 2001, 2004), id="unknown-ids"),
        pytest.param([], (2000, 2001, 2004), id="no-requests"),
        pytest.param([(1, 3)], (2000, 2004), id="continent-with-facts-in-one-year"),
    ],
)
def test_purge_does_not_rewrite_unaffected_partitions(
    spark, warehouse, requests, untouched_years
):
    files_before = list_files_by_year(warehouse.store)
    requests = make_df(spark, DELETE_REQUESTS, requests)
    jobs.run_maintenance(
        warehouse, requests, DIRECT_FACTS.empty(spark), FEED.empty(spark)
    )
    jobs.purge(warehouse, requests)
    files_after = list_files_by_year(warehouse.store)
    assert {
        year for year in files_before if files_after.get(year) == files_before[year]
    } == set(untouched_years)


def test_delete_with_many_unknown_years_preserves_partition_pruning(spark, warehouse):
    files_before = list_files_by_year(warehouse.store)
    warehouse.run(
        deleting.delete_members, {YEARS: spark.range(2001, 20_000).toDF("year")}
    )
    assert list_files_by_year(warehouse.store) == {2000: files_before[2000]}
    assert collect_sorted_rows(warehouse.store.years) == [(2000, True)]
    assert collect_sorted_rows(warehouse.store.facts) == [
        fact for fact in SMALL_STORE[FACTS] if fact[1] == 2000
    ]
