import random

import pytest
from pyspark.sql import functions as F

from dimflow import ConstraintViolation, jobs
from dimflow.operators import moving, report, timeline
from dimflow.plans import changes
from dimflow.sources.inputs import read_store
from dimflow.tables import FACTS, MOVED_FACTS, REJECTED_MOVES, YEAR_MOVES, YEARS
from tests.samples import SMALL_STORE
from tests.sequential import SequentialStore
from tests.support import (
    assert_same_state,
    assert_store_integrity,
    list_files_by_year,
    make_df,
    collect_log_rows,
    read_tables,
    collect_sorted_rows,
    session_settings,
)


def apply_moves_sequentially(tables):
    """Apply moves in order and return the reference model and each fact with its original year and move count."""
    model = SequentialStore(tables)
    facts = {
        (country, year): (air, sea, year, 0)
        for country, year, air, sea in tables[FACTS]
    }
    for _, country, old_year, new_year, _ in sorted(set(tables[YEAR_MOVES])):
        if model.move(country, old_year, new_year):
            *unchanged_fields, n_moves = facts.pop((country, old_year))
            facts[country, new_year] = (*unchanged_fields, n_moves + 1)
    return model, sorted((*key, *fact) for key, fact in facts.items())


def test_sample_log_matches_sequential_model(spark, data_root):
    _, expected = apply_moves_sequentially(read_tables(data_root / "sf0.01"))
    assert (
        collect_sorted_rows(changes.update_fact_year(spark, str(data_root / "sf0.01")))
        == expected
    )


@pytest.mark.parametrize("chunk_size", [4, 25, 1000])
def test_move_results_are_independent_of_chunk_size(spark, awkward_dir, chunk_size):
    tables = read_tables(awkward_dir)
    store = read_store(spark, awkward_dir)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        updated_store = store.after(
            moving.apply_moves(
                store, make_df(spark, YEAR_MOVES, tables[YEAR_MOVES]), chunk_size
            )
        )
    model, facts = apply_moves_sequentially(tables)
    assert_same_state(updated_store, model)
    assert collect_log_rows(updated_store, MOVED_FACTS) == [
        (*fact[:2], *fact[4:]) for fact in facts if fact[5]
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_chunked_and_independent_moves_skip_sequential_processing(
    spark, store, monkeypatch
):
    rng = random.Random(0)
    captured_dfs = []
    original_walk_groups = timeline._walk_groups
    hot_key_moves = [(i, 1, *rng.sample(range(2000, 2006), 2)) for i in range(900)]
    chained_moves = [
        (1000 + 10 * i + country, country, 2000 + i, 2001 + i)
        for country in (2, 3, 4)
        for i in range(20)
    ]
    independent_moves = [(2000, 5, 2001, 2030), (2001, 6, 1999, 2030)]
    tables = {
        **SMALL_STORE,
        YEAR_MOVES: [
            (*move, None) for move in hot_key_moves + chained_moves + independent_moves
        ],
    }
    monkeypatch.setattr(
        timeline,
        "_walk_groups",
        lambda df, group: captured_dfs.append(df) or original_walk_groups(df, group),
    )

    updated_store = store.after(
        moving.apply_moves(
            store, make_df(spark, YEAR_MOVES, tables[YEAR_MOVES]), chunk_size=200
        )
    )
    assert_same_state(updated_store, apply_moves_sequentially(tables)[0])
    assert collect_sorted_rows(captured_dfs[0].groupBy("chunk").count()) == [
        (0, 200),
        (1, 200),
        (2, 200),
        (3, 200),
        (4, 160),
    ]


def test_rejected_moves_are_logged_and_intermediate_years_are_added(spark, warehouse):
    moves = [
        (1, 1, 2000, 2001),
        (2, 1, 2000, 2100),
        (2, 1, 2000, 2100),
        (3, 1, 2001, 2000),
        (4, 1, 2100, 2001),
        (5, 1, 2100, 2005),
        (6, 1, 2004, 2004),
        (7, 1, 2004, 0),
        (8, 1, 2004, None),
        (9, None, 2004, 2005),
        (10, 1, 0, 2005),
    ]
    jobs.apply_moves(warehouse, make_df(spark, YEAR_MOVES, moves))
    store = warehouse.store
    assert collect_sorted_rows(store.facts.filter("country_id = 1")) == [
        (1, 2000, 10, 4),
        (1, 2001, 2, 1),
        (1, 2004, 7, 7),
    ]
    assert collect_sorted_rows(store.years) == [*SMALL_STORE[YEARS], (2100, False)]
    assert dict(collect_sorted_rows(store[REJECTED_MOVES], "move_id", "error")) == {
        1: "DUPLICATE_KEY",
        5: "NO_SUCH_FACT",
        6: "SAME_YEAR",
        7: "NON_POSITIVE_YEAR",
        8: "NULL_REQUIRED",
        9: "NO_SUCH_FACT",
        10: "NO_SUCH_FACT",
    }


def test_report_start_year_is_unchanged_after_its_facts_are_moved(warehouse):
    files_before = list_files_by_year(warehouse.store)
    jobs.move_facts(warehouse, F.col("year") == 2000, 2002)
    store = warehouse.store
    assert collect_sorted_rows(report.consolidated_report(store, 1)) == []
    assert collect_sorted_rows(report.transport_summary(store, 2002)) == [(10, 6, 3, 2)]
    assert list_files_by_year(store)[2001] == files_before[2001]
    assert_store_integrity(store)


@pytest.mark.parametrize(
    ("year", "code"),
    [(2001, "DUPLICATE_KEY"), (0, "NON_POSITIVE_YEAR"), (None, "NULL_REQUIRED")],
)
def test_constraint_violation_rejects_entire_move(store, year, code):
    with pytest.raises(ConstraintViolation) as exc_info:
        moving.move_facts(store, F.col("year") == 2000, year)
    assert exc_info.value.code == code


def test_move_validates_final_keys_and_skips_air_rule(store):
    for offset in (1, -104):
        updated_store = store.after(
            moving.move_facts(store, F.lit(True), F.col("year") + offset)
        )
        assert collect_sorted_rows(updated_store.facts) == [
            (key, year + offset, air, sea) for key, year, air, sea in SMALL_STORE[FACTS]
        ]
    assert (1900, False) in collect_sorted_rows(updated_store.years)


def test_update_enforces_constraints_on_non_year_columns(warehouse):
    is_peru = F.col("country_id") == 2
    invalid_updates = {
        "NEGATIVE_MEASURE": {"air": -1},
        "DUPLICATE_KEY": {"country_id": 1},
        "UNKNOWN_COUNTRY": {"country_id": 99},
    }
    for code, values in invalid_updates.items():
        with pytest.raises(ConstraintViolation, match=code):
            jobs.update_facts(warehouse, is_peru, values)
    jobs.update_facts(
        warehouse, is_peru, {"country_id": 6, "air": F.col("sea"), "sea": F.col("air")}
    )
    assert collect_sorted_rows(
        warehouse.store.facts.filter("country_id IN (2, 6)")
    ) == [(6, 2000, 0, 2), (6, 2001, 4, 1)]


def test_move_with_no_matching_rows_does_not_add_year(store):
    updated_store = store.after(
        moving.move_facts(store, F.lit(None).cast("boolean"), 2050)
    )
    assert (
        collect_sorted_rows(updated_store.years),
        collect_sorted_rows(updated_store.facts),
    ) == (SMALL_STORE[YEARS], SMALL_STORE[FACTS])
