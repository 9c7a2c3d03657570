import random
from collections import Counter

import pytest

from dimflow import jobs
from dimflow.operators import batches
from dimflow.plans import loads
from dimflow.plans.workspace import working_copy
from dimflow.tables import BATCH_OUTCOMES, FEED
from tests.sequential import SequentialStore, group_by_batch
from tests.support import (
    assert_same_state,
    make_df,
    collect_log_rows,
    read_tables,
    collect_sorted_rows,
)


def load_sequentially(model, feed):
    outcomes = []
    for batch_id, rows in group_by_batch(feed).items():
        failed_row_id = model.load_batch(rows)
        loaded_total = (
            sum(row[4] + row[5] for row in rows) if failed_row_id is None else 0
        )
        outcomes.append(
            (batch_id, len(rows), failed_row_id is None, failed_row_id, loaded_total)
        )
    return outcomes


def test_outcomes_match_sequential_load_on_sample_tables(spark, data_root):
    tables = read_tables(data_root / "sf0.01")
    expected = load_sequentially(SequentialStore(tables), tables[FEED])
    assert (
        collect_sorted_rows(loads.flat_ingest_strict(spark, str(data_root / "sf0.01")))
        == expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_only_committed_batches_are_stored(spark, awkward_dir):
    tables = read_tables(awkward_dir)
    warehouse = working_copy(spark, awkward_dir)
    jobs.load_batches(warehouse, make_df(spark, FEED, tables[FEED]))
    model = SequentialStore(tables)
    assert collect_sorted_rows(
        warehouse.store[BATCH_OUTCOMES].drop("error", "write")
    ) == load_sequentially(model, tables[FEED])
    assert_same_state(warehouse.store, model)


def test_failed_batch_does_not_block_later_batches(spark, warehouse):
    years_by_batch = {
        1: [2010, 0],
        2: [2010, 2011],
        3: [2012, 2011, 0],
        4: [2012],
        5: [2013, 2013],
        6: [2000],
    }
    batch_years = [
        (batch_id, year) for batch_id, years in years_by_batch.items() for year in years
    ]
    rows = [
        (i, batch_id, "Chile", 3, 1, 2, "South", "America", year)
        for i, (batch_id, year) in enumerate(batch_years)
    ]
    jobs.load_batches(warehouse, make_df(spark, FEED, rows))
    assert collect_log_rows(warehouse.store, BATCH_OUTCOMES) == [
        (1, 2, False, 1, "NON_POSITIVE_YEAR", 0),
        (2, 2, True, None, None, 6),
        (3, 3, False, 5, "DUPLICATE_KEY", 0),
        (4, 1, True, None, None, 3),
        (5, 2, False, 9, "DUPLICATE_KEY", 0),
        (6, 1, False, 10, "DUPLICATE_KEY", 0),
    ]


@pytest.mark.parametrize(
    "keys_by_batch",
    [
        pytest.param([{i, i + 1} for i in range(3000)], id="one-long-chain"),
        pytest.param([{i, i + 200} for i in range(3000)], id="many-separate-chains"),
        pytest.param(
            [{-1, i} if i % 3 == 2 else {i // 3, i // 3 + 1} for i in range(3000)],
            id="one-hot-key",
        ),
        pytest.param(
            [{0}, {0, 1}, set(range(1, 50)), set(range(40, 90)), {89}],
            id="large-batches",
        ),
        pytest.param(
            [set(random.Random(i).sample(range(300), 3)) for i in range(500)],
            id="random",
        ),
    ],
)
def test_conflict_resolution_matches_sequential_processing(spark, keys_by_batch):
    batch_by_key = {}
    for batch_id, keys in enumerate(keys_by_batch):
        if keys.isdisjoint(batch_by_key):
            batch_by_key.update(dict.fromkeys(keys, batch_id))
    pairs = [
        (batch_id, key) for batch_id, keys in enumerate(keys_by_batch) for key in keys
    ]
    resolved_df = batches.resolve_key_conflicts(
        spark.createDataFrame(pairs, "batch_id bigint, key_id bigint")
    )
    assert collect_sorted_rows(resolved_df, "key_id", "batch_id") == sorted(
        batch_by_key.items()
    )


def limit_sequential_scan_size(monkeypatch, max_rows):
    original_scan = batches._grant_in_order

    def scan_with_limit(record_batches):
        record_batches = list(record_batches)
        sizes = Counter(
            set_id
            for record_batch in record_batches
            for set_id in record_batch["conflict_set"].to_pylist()
        )
        if max(sizes.values(), default=0) > max_rows:
            raise ValueError(
                f"One task walks {max(sizes.values())} claims of a conflict set."
            )
        return original_scan(record_batches)

    monkeypatch.setattr(batches, "_grant_in_order", scan_with_limit)


def test_large_conflict_set_is_fully_resolved_in_bounded_scans(spark, monkeypatch):
    limit_sequential_scan_size(monkeypatch, 100_000)
    batch_keys_df = spark.range(60_000).selectExpr(
        "id AS batch_id", "explode(array(id, id + 1)) AS key_id"
    )
    assert collect_sorted_rows(
        batches.resolve_key_conflicts(batch_keys_df), "key_id", "batch_id"
    ) == [(key, key - key % 2) for key in range(60_000)]


def test_batch_exceeding_scan_size_is_resolved_in_order(spark, monkeypatch):
    limit_sequential_scan_size(monkeypatch, 15)
    pairs = [
        (batch_id, key) for batch_id in range(30) for key in (batch_id, batch_id + 1)
    ]
    pairs += [
        (batch_id, 100 * batch_id + key) for batch_id in (8, 19) for key in range(20)
    ]
    resolved_df = batches.resolve_key_conflicts(
        spark.createDataFrame(pairs, "batch_id bigint, key_id bigint"), walk_size=15
    )
    assert collect_sorted_rows(resolved_df, "batch_id", "key_id") == sorted(
        pair for pair in pairs if pair[0] % 2 == 0
    )


def test_independent_batches_get_separate_conflict_sets(spark):
    batch_keys_df = spark.range(600).selectExpr(
        "id AS batch_id", "explode(array(id, id + 200)) AS key_id"
    )
    assert (
        batches.with_conflict_set(batch_keys_df)
        .filter("conflict_set != batch_id % 200")
        .isEmpty()
    )
