from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dimflow import Warehouse, jobs
from dimflow.streaming import sinks
from dimflow.streaming.inbox import LandingZone, split_by_row_id
from dimflow.tables import (
    COUNTED_KEYS,
    COUNTRIES,
    DAILY_QUALITY,
    DIRECT_FACTS,
    FACT_SOURCES,
    FACT_VERSIONS,
    FACTS,
    FEED,
    PENDING_REVISIONS,
    REJECTED_FACTS,
    REJECTED_ROWS,
    REPORT,
    TOTAL_WARNINGS,
    YEARS,
)
from tests.support import (
    assert_store_integrity,
    list_files_by_year,
    make_df,
    collect_log_rows,
    collect_sorted_rows,
)


def make_fiji_row(row_id, year, air=1, total=None, day=1):
    return (
        row_id,
        1,
        "Fiji",
        total,
        air,
        0,
        "Pacific",
        "Oceania",
        year,
        datetime(2025, 1, day),
    )


@pytest.fixture
def receive(spark, warehouse, tmp_path):
    """Write rows to the landing zone, run a sink as if in a new process, and return the updated store."""

    def run(sink, table, rows):
        landing_zone = LandingZone(spark, str(tmp_path / "inbox"), table)
        if rows:
            landing_zone.deliver(make_df(spark, table, rows))
        sinks.run_available_now(
            sink(Warehouse(spark, warehouse.location), landing_zone.stream())
        )
        return Warehouse(spark, warehouse.location).store

    return run


@pytest.fixture
def receive_and_crash(receive, monkeypatch):
    """Like `receive`, but fail after the warehouse commit and before Spark checkpoints the micro-batch."""
    original_commit = Warehouse.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise ConnectionError("power cut")

    def run(*args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Warehouse, "commit", commit_then_fail)
            receive(*args)

    return run


def test_ingest_is_idempotent_on_micro_batch_retry_and_redelivery(
    receive, receive_and_crash
):
    delivery = [
        make_fiji_row(1, 2010, total=9),
        make_fiji_row(2, 2010),
        make_fiji_row(5, 0),
    ]
    receive_and_crash(sinks.ingest_feed, FEED, delivery)
    store = receive(
        sinks.ingest_feed,
        FEED,
        [*delivery, make_fiji_row(3, 2011), make_fiji_row(6, 2010, air=5)],
    )

    assert collect_sorted_rows(store.facts.filter("country_id > 6")) == [
        (7, 2010, 1, 0),
        (7, 2011, 1, 0),
    ]
    rejected = collect_sorted_rows(store[REJECTED_ROWS], "row_id", "error")
    assert rejected == [
        (2, "DUPLICATE_KEY"),
        (5, "NON_POSITIVE_YEAR"),
        (6, "DUPLICATE_KEY"),
    ]
    assert collect_log_rows(store, TOTAL_WARNINGS) == [(1, 9, 1)]
    assert_store_integrity(store)


def test_redelivery_within_micro_batch_is_deduplicated(receive):
    store = receive(
        sinks.append_facts, DIRECT_FACTS, [(1, 1, 2400, 1, 1), (2, 99, 2500, 1, 1)] * 2
    )
    assert collect_sorted_rows(store.facts.filter("year > 2004")) == [(1, 2400, 1, 1)]
    assert collect_sorted_rows(store.years.filter("year > 2004")) == [(2400, True)]
    assert collect_sorted_rows(store[REJECTED_FACTS], "row_id", "error") == [
        (2, "UNKNOWN_COUNTRY")
    ]


def test_late_arriving_older_version_does_not_overwrite_newer(receive):
    january = datetime(2025, 1, 1)
    february = datetime(2025, 2, 1)
    initial_rows = [
        (5, 1, 2000, 50, 0, february),
        (6, 1, 2001, 60, 0, None),
        (7, 1, 2004, 70, 0, january),
    ]
    late_rows = [
        (9, 1, 2000, 90, 0, january),
        (1, 1, 2001, 10, 0, january),
        (2, 1, 2004, 20, 0, january),
    ]
    for delivery, expected in [(initial_rows, [50, 60, 70]), (late_rows, [50, 10, 70])]:
        store = receive(sinks.upsert_facts, DIRECT_FACTS, delivery)
        assert [
            air
            for _, air in collect_sorted_rows(
                store.facts.filter("country_id = 1"), "year", "air"
            )
        ] == expected
    assert_store_integrity(store)


def corrupt_files(paths):
    """Overwrite files with invalid Parquet data so that any job that reads them fails."""
    for path in paths:
        Path(urlparse(path).path).write_bytes(b"not Parquet")


def test_upsert_micro_batch_prunes_year_partitions_and_rewrites_no_files(receive):
    store = receive(
        sinks.upsert_facts, DIRECT_FACTS, [(1, 1, 2000, 50, 0), (2, 1, 2001, 60, 0)]
    )
    files_before = {
        table: list_files_by_year(store, table)
        for table in (FACTS, FACT_VERSIONS, PENDING_REVISIONS)
    }
    corrupt_files(path for files in files_before.values() for path in files[2000])

    store = receive(sinks.upsert_facts, DIRECT_FACTS, [(3, 1, 2001, 70, 0)])
    assert list_files_by_year(store) == files_before[FACTS]
    assert all(
        files[2001] <= list_files_by_year(store, table)[2001]
        for table, files in files_before.items()
    )
    assert collect_sorted_rows(store.facts.filter("year = 2001")) == [
        (1, 2001, 70, 0),
        (5, 2001, 1, 0),
        (6, 2001, 4, 1),
    ]
    assert collect_sorted_rows(store[FACT_VERSIONS].filter("year = 2001")) == [
        (1, 2001, None, 3)
    ]


def test_report_micro_batch_reads_only_keys_in_affected_years(receive):
    store = receive(
        sinks.maintain_report, FEED, [make_fiji_row(1, 2010), make_fiji_row(2, 2011)]
    )
    corrupt_files(list_files_by_year(store, COUNTED_KEYS)[2010])
    store = receive(
        sinks.maintain_report,
        FEED,
        [make_fiji_row(3, 2011, air=9), make_fiji_row(4, 2012)],
    )
    assert collect_sorted_rows(
        store[REPORT].filter("section = 4"), "year", "total"
    ) == [(2010, 1), (2011, 1), (2012, 1)]


def test_update_and_compaction_merge_pending_revisions(spark, warehouse, receive):
    receive(
        sinks.upsert_facts, DIRECT_FACTS, [(1, 1, 2000, 50, 0), (2, 1, 2001, 60, 0)]
    )
    receive(sinks.upsert_facts, DIRECT_FACTS, [(3, 1, 2000, 70, 0)])
    jobs.update_facts(warehouse, F.col("air") == 60, {"sea": 9})
    jobs.compact(warehouse)
    store = warehouse.store
    assert collect_sorted_rows(store.facts.filter("country_id = 1")) == [
        (1, 2000, 70, 0),
        (1, 2001, 60, 9),
        (1, 2004, 7, 7),
    ]
    assert store[PENDING_REVISIONS].isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(*store[FACT_VERSIONS].inputFiles()), "row_id"
    ) == [(2,), (3,)]


def test_fact_moves_and_deletes_cascade_to_versions_and_sources(warehouse, receive):
    january = datetime(2025, 1, 1)
    february = datetime(2025, 2, 1)
    keys = [(1, 2010), (1, 2011), (1, 2012), (2, 2012)]
    for sink in (sinks.append_facts, sinks.upsert_facts):
        receive(
            sink,
            DIRECT_FACTS,
            [(i, *key, 50, 0, february) for i, key in enumerate(keys)],
        )
    jobs.delete_where(warehouse, YEARS, F.col("year") == 2010)
    jobs.delete_where(warehouse, FACTS, F.col("year") == 2011)
    jobs.delete_where(warehouse, COUNTRIES, F.col("country_id") == 2)
    jobs.move_facts(warehouse, F.col("year") == 2012, 2013)
    for table in (FACT_VERSIONS, FACT_SOURCES):
        assert collect_sorted_rows(
            warehouse.store[table], "country_id", "year", "row_id"
        ) == [(1, 2013, 2)]

    store = receive(
        sinks.upsert_facts,
        DIRECT_FACTS,
        [(10 + i, *key, 7, 0, january) for i, key in enumerate(keys)],
    )
    assert collect_sorted_rows(store.facts.filter("year > 2004"), "year", "air") == [
        (2010, 7),
        (2011, 7),
        (2012, 7),
        (2013, 50),
    ]


def test_reset_clears_state_of_all_streams(spark, warehouse, tmp_path):
    for rows in (
        [make_fiji_row(1, 2010), make_fiji_row(2, 2011)],
        [make_fiji_row(3, 2012)],
    ):
        jobs.install(warehouse)
        landing_zone = LandingZone(spark, str(tmp_path / f"inbox-{len(rows)}"), FEED)
        landing_zone.deliver(make_df(spark, FEED, rows))
        for sink in (sinks.ingest_feed, sinks.monitor_quality):
            sinks.run_available_now(sink(warehouse, landing_zone.stream()))
        assert (
            warehouse.store.facts.count()
            == warehouse.store[DAILY_QUALITY].first().n_rows
            == len(rows)
        )


def test_stored_report_is_up_to_date_after_each_delivery(receive, receive_and_crash):
    def collect_footer_rows(store):
        return collect_sorted_rows(store[REPORT].filter("section = 4"), "year", "total")

    receive_and_crash(
        sinks.maintain_report,
        FEED,
        [make_fiji_row(1, 2010, air=3), make_fiji_row(2, 2010, air=4)],
    )
    assert collect_footer_rows(receive(sinks.maintain_report, FEED, [])) == [(2010, 3)]
    store = receive(
        sinks.maintain_report,
        FEED,
        [make_fiji_row(3, 2010, air=5), make_fiji_row(4, 1950, air=6)],
    )
    assert collect_footer_rows(store) == [(1950, 6), (2010, 3)]


def test_late_row_is_counted_once_under_its_event_date(receive, receive_and_crash):
    receive_and_crash(
        sinks.monitor_quality,
        FEED,
        [make_fiji_row(1, 2010), make_fiji_row(2, 0, day=31)],
    )
    store = receive(sinks.monitor_quality, FEED, [make_fiji_row(3, 2010, total=9)])
    assert collect_sorted_rows(store[DAILY_QUALITY]) == [
        (date(2025, 1, 1), "VALID", 2, 1),
        (date(2025, 1, 31), "NON_POSITIVE_YEAR", 1, 0),
    ]


def test_concurrent_streams_serialize_commits_to_shared_warehouse(
    spark, warehouse, tmp_path
):
    landing_zone = LandingZone(spark, str(tmp_path / "inbox"), FEED)
    landing_zone.deliver(make_df(spark, FEED, [make_fiji_row(1, 2010)]))
    writers = [
        sink(warehouse, landing_zone.stream())
        for sink in (sinks.ingest_feed, sinks.monitor_quality)
    ]
    for query in [writer.trigger(availableNow=True).start() for writer in writers]:
        query.awaitTermination()
    assert (warehouse.store.facts.count(), warehouse.store[DAILY_QUALITY].count()) == (
        9,
        1,
    )


def test_split_by_row_id_preserves_rows_and_order(spark):
    row_ids = [-(2**63), *range(2**60, 2**60 + 600), 2**63 - 1]
    chunks = split_by_row_id(make_df(spark, FEED, [(row_id,) for row_id in row_ids]), 3)
    assert len(chunks) == 3
    assert [
        row_id for chunk in chunks for (row_id,) in collect_sorted_rows(chunk, "row_id")
    ] == row_ids
