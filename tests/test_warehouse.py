import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dimflow import Change, ConcurrentCommit, Warehouse, jobs, scratch
from dimflow.tables import FACTS, REJECTED_ROWS, STORE_TABLES, YEARS
from tests.samples import SMALL_STORE
from tests.support import (
    assert_store_integrity,
    collect_store_tables,
    make_feed,
    make_df,
    collect_sorted_rows,
)

NEW_ROW = ("Fiji", 1, 1, 0, "Pacific", "Oceania", 1950)


def test_install_creates_empty_typed_tables_regardless_of_prior_state(
    spark, warehouse, tmp_path
):
    warehouse.commit(
        Change.append({REJECTED_ROWS: make_df(spark, REJECTED_ROWS, [(1,)])})
    )
    for target in (
        warehouse,
        warehouse,
        Warehouse(spark, str(tmp_path / "nothing here")),
    ):
        jobs.install(target)
        store = Warehouse(spark, target.location).store
        assert collect_store_tables(store) == {table: [] for table in STORE_TABLES}
        assert all(store[table].schema == table.schema for table in STORE_TABLES)
        assert store[REJECTED_ROWS].isEmpty() and spark.table("flat_view").isEmpty()


def test_reset_deletes_only_files_written_by_current_run(spark, warehouse, tmp_path):
    previous_run_dir = shutil.copytree(
        warehouse.location, tmp_path / "from an earlier run"
    )
    files_before = set(previous_run_dir.rglob("*.parquet"))
    for location in (warehouse.location, str(previous_run_dir)):
        jobs.install(Warehouse(spark, location))
    assert (
        spark.read.schema(FACTS.schema)
        .parquet(f"{warehouse.location}/{FACTS.name}")
        .isEmpty()
    )
    assert files_before <= set(previous_run_dir.rglob("*.parquet"))


def test_log_rows_record_write_id(spark, warehouse):
    write_ids = [jobs.load_feed(warehouse, make_feed(spark, (None,))) for _ in range(2)]
    assert collect_sorted_rows(warehouse.store[REJECTED_ROWS], "write", "row_id") == [
        (write_id, 1) for write_id in write_ids
    ]


def test_save_store_overwrites_existing_data(spark, warehouse, store):
    jobs.save_store(warehouse, store)
    assert (
        collect_store_tables(Warehouse(spark, warehouse.location).store) == SMALL_STORE
    )
    assert collect_sorted_rows(spark.table("fact_arrivals")) == SMALL_STORE[FACTS]


def test_commit_is_atomic_when_last_write_fails(spark, warehouse, store):
    failing_df = store.facts.repartition(2).withColumn(
        "air", F.raise_error("executor lost")
    )
    with pytest.raises(PySparkException, match="executor lost"):
        warehouse.commit(
            Change.append(
                {YEARS: make_df(spark, YEARS, [(1950, False)]), FACTS: failing_df}
            )
        )

    reopened = Warehouse(spark, warehouse.location)
    assert collect_store_tables(reopened.store) == SMALL_STORE
    assert any("/dim_year/" in folder for folder in reopened.stale_folders())

    jobs.load_feed(reopened, make_feed(spark, NEW_ROW))
    assert collect_sorted_rows(reopened.store.years) == [
        (1950, False),
        *SMALL_STORE[YEARS],
    ]
    assert_store_integrity(reopened.store)


def test_committed_run_is_skipped_on_retry(spark, warehouse):
    move_args = (F.lit(True), F.col("year") + 10)
    assert jobs.move_facts(warehouse, *move_args, run_id="shift") is not None
    assert (
        jobs.move_facts(
            Warehouse(spark, warehouse.location), *move_args, run_id="shift"
        )
        is None
    )
    assert Warehouse(spark, warehouse.location).version == 2


def test_stale_snapshot_cannot_commit_but_remains_readable(spark, warehouse):
    stale_warehouse = Warehouse(spark, warehouse.location)
    jobs.delete_where(warehouse, YEARS, F.lit(True))
    with pytest.raises(ConcurrentCommit):
        stale_warehouse.commit(Change())
    assert collect_store_tables(stale_warehouse.store) == SMALL_STORE


def test_stale_folders_contain_exactly_the_unreferenced_files(warehouse):
    jobs.compact(warehouse)
    jobs.delete_where(warehouse, YEARS, F.col("year") == 2001)
    live_files = {
        Path(urlparse(uri).path)
        for df in warehouse.store.tables().values()
        for uri in df.inputFiles()
    }
    stale_files = {
        path
        for folder in warehouse.stale_folders()
        for path in Path(folder).rglob("*.parquet")
    }
    assert stale_files == set(Path(warehouse.location).rglob("*.parquet")) - live_files


def test_changes_compose_in_order(spark, store):
    def make_facts(*years):
        return {FACTS: make_df(spark, FACTS, [(9, year, 0, 0) for year in years])}

    change = Change.append(make_facts(2000, 2001)).then(
        Change(make_facts(2002), cleared_years=frozenset({2000, 2002, 2004}))
    )
    expected_keys = [(1, 2001), (5, 2001), (6, 2001), (9, 2001), (9, 2002)]
    assert (
        collect_sorted_rows(store.after(change).facts, "country_id", "year")
        == expected_keys
    )
    assert collect_sorted_rows(
        store.after(change.then(Change.replace(make_facts(7)))).facts
    ) == [(9, 7, 0, 0)]


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        inner_dir = get_table_dir(scratch.materialize(spark.range(3)))
        assert inner_dir.is_relative_to(urlparse(scratch.shared_folder(spark)).path)
    assert outer_dir.exists() and not inner_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared/dimflow"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session({}))
