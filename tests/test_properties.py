"""Property-based tests that any mix of statements preserves integrity and matches a row-by-row reference model."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from dimflow import Warehouse, jobs
from dimflow.operators import report
from dimflow.tables import DELETE_REQUESTS, DIRECT_FACTS, YEAR_MOVES
from tests.samples import INT_MAX, SMALL_STORE
from tests.sequential import SequentialStore
from tests.support import assert_same_state, make_feed, make_df, collect_sorted_rows

MEASURES = st.sampled_from([1, 2, 3, 4, 5, 0, INT_MAX, -1, None])
YEARS = st.sampled_from([2000, 2001, 2002, 2003, 2004, 1902, 0, None])
IDS = st.sampled_from([1, 2, 3, 4, 5, 6, None])


def row_lists(*fields, at_least=1):
    return st.lists(st.tuples(*fields), min_size=at_least, max_size=2 * at_least)


def names(*known_names):
    return st.sampled_from([*known_names, "", None])


FEEDS = row_lists(
    names("Chile", "Peru", "Georgia"),
    *[MEASURES] * 3,
    names("South", "West"),
    names("America", "Asia"),
    YEARS,
    at_least=30,
)


@settings(
    max_examples=4,
    derandomize=True,
    phases=[Phase.generate],
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    feeds=st.tuples(FEEDS, FEEDS),
    inserts=row_lists(IDS, YEARS, MEASURES, MEASURES, at_least=10),
    moves=row_lists(IDS, YEARS, YEARS, at_least=10),
    deletes=row_lists(
        st.sampled_from([None, 2, 3]), st.sampled_from([None, 1, 4]), IDS, YEARS
    ),
)
def test_mixed_statements_preserve_store_integrity(
    spark, store, tmp_path_factory, feeds, inserts, moves, deletes
):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), seed=store.tables()
    )
    model = SequentialStore(SMALL_STORE)
    seen_countries = set(collect_sorted_rows(store.countries))

    def load_feed(feed):
        jobs.load_feed(warehouse, make_feed(spark, *feed))
        for row in feed:
            model.load_batch([(0, 0, *row)])
        seen_countries.update(collect_sorted_rows(warehouse.store.countries))

    def run_job(job, table, rows, apply_to_model):
        job(warehouse, make_df(spark, table, [(i, *row) for i, row in enumerate(rows)]))
        for row in rows:
            apply_to_model(*row)

    load_feed(feeds[0])
    run_job(jobs.apply_moves, YEAR_MOVES, moves, model.move)
    run_job(jobs.purge, DELETE_REQUESTS, deletes, model.delete)
    run_job(jobs.append_facts, DIRECT_FACTS, inserts, model.insert)
    load_feed(feeds[1])

    assert_same_state(warehouse.store, model)
    assert len({country_id for country_id, _, _ in seen_countries}) == len(
        seen_countries
    )
    totals = (
        report.consolidated_report(warehouse.store, INT_MAX)
        .groupBy("year")
        .pivot("section", [1, 4])
        .sum("total")
    )
    assert all(
        continent_total == footer_total
        for _, continent_total, footer_total in collect_sorted_rows(totals)
    )
