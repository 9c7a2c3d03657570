from datetime import datetime

from dimflow.operators import replay, timeline
from dimflow.plans import changes
from dimflow.plans.workspace import working_copy
from dimflow.tables import (
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FEED,
    FLAT_KEY,
    STATEMENT_OUTCOMES,
    YEAR_MOVES,
)
from tests.samples import SMALL_STORE
from tests.sequential import SequentialStore
from tests.support import (
    assert_same_state,
    list_files_by_year,
    make_df,
    collect_log_rows,
    read_tables,
    collect_sorted_rows,
)

REPLAY_TABLES = (FEED, DIRECT_FACTS, YEAR_MOVES, DELETE_REQUESTS)


def replay_and_compare(warehouse, tables, chunk_size=timeline.CHUNK_STEPS):
    warehouse.run(
        replay.replay,
        *[make_df(warehouse.spark, table, tables[table]) for table in REPLAY_TABLES],
        chunk_size
    )
    model = SequentialStore(tables)
    outcomes = collect_log_rows(warehouse.store, STATEMENT_OUTCOMES)
    assert [
        (kind, key, error is None) for _, kind, key, _, error in outcomes
    ] == model.replay(tables)
    assert_same_state(warehouse.store, model)
    return [outcome[-1] for outcome in outcomes]


def test_sample_log_matches_sequential_model(spark, data_root):
    tables = read_tables(data_root / "sf0.001")
    model = SequentialStore(tables)
    model.replay(tables)
    flat_df = changes.replay_all_statements(spark, str(data_root / "sf0.001"))
    assert collect_sorted_rows(flat_df, *FLAT_KEY, "air", "sea") == sorted(
        (*key, *fact) for key, fact in model.facts.items()
    )


def test_log_with_key_conflicts_matches_sequential_model(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(replay, "BLOCK_STATEMENTS", 50)
    replay_and_compare(
        working_copy(spark, awkward_dir), read_tables(awkward_dir), chunk_size=16
    )


def test_deleted_member_is_recreated_by_name_with_new_surrogate_key(warehouse):
    def make_timestamp(day):
        return datetime(2025, 1, day)

    def make_georgia_row(seq, year):
        return seq, seq, "Georgia", 1, 1, 0, "West", "Asia", year, make_timestamp(seq)

    log = {
        FEED: [
            make_georgia_row(1, 2001),
            make_georgia_row(3, 2001),
            make_georgia_row(8, 2001),
        ],
        DELETE_REQUESTS: [
            (1, None, 4, None, None, make_timestamp(2)),
            (2, None, None, 6, None, make_timestamp(6)),
            (3, None, None, None, 2000, make_timestamp(7)),
        ],
        DIRECT_FACTS: [(1, 6, 2010, 1, 1, make_timestamp(4))],
        YEAR_MOVES: [
            (1, 1, 2004, 2000, make_timestamp(5)),
            (2, 1, 2004, 2000, make_timestamp(9)),
        ],
    }
    errors = replay_and_compare(warehouse, {**SMALL_STORE, **log})
    failures = {seq: error for seq, error in enumerate(errors, 1) if error}
    assert failures == {
        1: "DUPLICATE_KEY",
        4: "UNKNOWN_COUNTRY",
        5: "DUPLICATE_KEY",
        8: "DUPLICATE_KEY",
    }
    assert collect_sorted_rows(warehouse.store.countries)[-1] == (7, 5, "Georgia")


def test_dependent_batches_resolve_across_countries_without_rewriting_other_partitions(
    warehouse,
):
    def make_feed_row(batch_id, key_index):
        return (
            2 * batch_id + key_index,
            batch_id,
            ["Chile", "Peru"][key_index % 2],
            1,
            1,
            0,
            "South",
            "America",
            2010 + key_index,
            None,
        )

    files_before = list_files_by_year(warehouse.store)
    feed = [
        make_feed_row(batch_id, key_index)
        for batch_id in range(4)
        for key_index in (batch_id, batch_id + 1)
    ]
    log = {
        FEED: feed,
        DIRECT_FACTS: [],
        YEAR_MOVES: [(1, 1, 2004, 2005, None)],
        DELETE_REQUESTS: [],
    }
    errors = replay_and_compare(warehouse, {**SMALL_STORE, **log}, chunk_size=3)
    assert errors == [None, "DUPLICATE_KEY", None, "DUPLICATE_KEY", None]
    assert [list_files_by_year(warehouse.store)[year] for year in (2000, 2001)] == [
        files_before[2000],
        files_before[2001],
    ]
