"""Feed data is wide and high-volume, so a job should shuffle it only once, even with broadcast joins disabled."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dimflow import Warehouse, jobs
from dimflow.operators import loading, matching, validation
from dimflow.operators.report import summarize
from dimflow.plans import loads, streams
from dimflow.sources.inputs import read_store
from dimflow.tables import (
    BATCH_OUTCOMES,
    CONTINENTS,
    COUNTRIES,
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FACTS,
    FEED,
    REGIONS,
    REJECTED_FACTS,
    REJECTED_ROWS,
    STATEMENT_OUTCOMES,
    TOTAL_WARNINGS,
    YEAR_MOVES,
)
from tests.samples import SMALL_STORE
from tests.support import make_df, collect_sorted_rows, session_settings, write_tables


def get_shuffled_columns(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#\d+", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@pytest.fixture
def shuffles(no_broadcast, monkeypatch):
    """Record the input columns of each shuffle in the plan of every subsequent Parquet write."""
    recorded = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        recorded.extend(get_shuffled_columns(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded


def count_shuffles_with_columns(shuffles, *columns):
    return sum(shuffled.issuperset(columns) for shuffled in shuffles)


def open_parquet_files(df):
    return [pq.ParquetFile(urlparse(uri).path) for uri in df.inputFiles()]


def get_compression_codecs(df):
    return {
        file.metadata.row_group(0).column(0).compression
        for file in open_parquet_files(df)
        if file.metadata.num_rows
    }


def make_feed_row(row_id, batch_id, country, year):
    return row_id, batch_id, country, row_id, row_id, 0, "South", "America", year


ROWS = [
    make_feed_row(1, 1, "Chile", 2000),
    make_feed_row(2, 2, "Chile", 2010),
    make_feed_row(3, 2, "Bolivia", 2010),
    make_feed_row(4, 3, "Bolivia", 2010),
]


def test_replay_shuffles_feed_once(spark, warehouse, shuffles):
    batch_years = [
        (1, 2047),
        (1, 2111),
        (2, 2048),
        (2, 2048),
        (3, 2111),
        (4, 2064),
        (5, 2000),
    ]
    feed = make_df(
        spark,
        FEED,
        [
            make_feed_row(i, batch_id, "Peru", year)
            for i, (batch_id, year) in enumerate(batch_years)
        ],
    )
    jobs.replay_log(
        warehouse,
        feed,
        *[table.empty(spark) for table in (DIRECT_FACTS, YEAR_MOVES, DELETE_REQUESTS)],
    )
    rejected_df = warehouse.store[STATEMENT_OUTCOMES].filter("error = 'DUPLICATE_KEY'")
    assert collect_sorted_rows(rejected_df, "statement_id") == [(2,), (3,), (5,)]
    assert collect_sorted_rows(
        warehouse.store.facts.filter("year > 2004"), "year", "air"
    ) == [(2047, 0), (2064, 5), (2111, 1)]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 1


def test_stream_shuffles_each_delivery_once_and_skips_redeliveries(
    spark, tmp_path, shuffles, monkeypatch
):
    monkeypatch.setattr(streams, "DELIVERIES", 2)
    flat_df = streams.stream_ingest(
        spark, write_tables(tmp_path, {**SMALL_STORE, FEED: ROWS})
    )
    assert collect_sorted_rows(flat_df.dropna(), "row_id", "country", "year") == [
        (2, "Chile", 2010),
        (3, "Bolivia", 2010),
    ]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 2
    assert count_shuffles_with_columns(get_shuffled_columns(flat_df), "air") == 1


def test_maintenance_shuffles_feed_once(spark, warehouse, shuffles):
    requests = make_df(spark, DELETE_REQUESTS, [(1, None, None, 1)])
    facts = DIRECT_FACTS.empty(spark)
    jobs.run_maintenance(warehouse, requests, facts, make_df(spark, FEED, ROWS))
    assert collect_sorted_rows(warehouse.store.facts.filter("country_id > 6")) == [
        (7, 2000, 1, 0),
        (7, 2010, 2, 0),
        (8, 2010, 3, 0),
    ]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 1


def test_batch_outcomes_are_computed_from_invalid_rows_only(spark, warehouse, shuffles):
    skewed_rows = [
        make_feed_row(i, i // 2, "Peru", 2010 + i % 2) for i in range(10, 2000)
    ]
    jobs.load_batches(warehouse, make_df(spark, FEED, ROWS + skewed_rows))
    expected = [
        (1, 1),
        (2, None),
        (3, 4),
        (5, None),
        *[(batch_id, 2 * batch_id) for batch_id in range(6, 1000)],
    ]
    assert (
        collect_sorted_rows(
            warehouse.store[BATCH_OUTCOMES], "batch_id", "failed_row_id"
        )
        == expected
    )
    assert count_shuffles_with_columns(shuffles, "error", "air") == 0


def test_restart_shuffles_feed_once_per_attempt_and_skips_completed_load(
    spark, tmp_path, shuffles
):
    countries = loads.flat_ingest_restart(
        spark, write_tables(tmp_path, {**SMALL_STORE, FEED: ROWS})
    )
    assert collect_sorted_rows(
        countries.filter("stored_id IS NULL"), "country", "n_facts", "air_total"
    ) == [("Bolivia", 1, 3)]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 2


def test_upsert_shuffles_feed_once(spark, tmp_path, shuffles):
    flat_df = loads.flat_upsert(
        spark, write_tables(tmp_path, {**SMALL_STORE, FEED: ROWS + ROWS})
    )
    changed_df = flat_df.filter("action != 'unchanged'")
    assert collect_sorted_rows(changed_df, "air", "action") == [
        (1, "updated"),
        (2, "inserted"),
        (4, "inserted"),
    ]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 1
    assert count_shuffles_with_columns(get_shuffled_columns(flat_df), "air") == 1


def test_initial_load_assigns_ids_without_extra_shuffle(spark, tmp_path, shuffles):
    flat_df = loads.flat_ingest_initial(
        spark, write_tables(tmp_path, {FEED: ROWS + ROWS})
    )
    assert collect_sorted_rows(flat_df, "country", "year", "air") == [
        ("Bolivia", 2010, 3),
        ("Chile", 2000, 1),
        ("Chile", 2010, 2),
    ]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 1


def test_load_and_report_shuffles_feed_once(spark, tmp_path, shuffles):
    report = loads.load_and_report(spark, write_tables(tmp_path, {FEED: ROWS[1:]}))
    assert collect_sorted_rows(report.filter("label = 'America'"), "year", "total") == [
        (2010, 5)
    ]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 1


def test_load_quarantines_rows_without_extra_shuffle(spark, warehouse, shuffles):
    jobs.load_feed(warehouse, make_df(spark, FEED, ROWS))
    assert collect_sorted_rows(
        warehouse.store[REJECTED_ROWS], "row_id", "country", "total"
    ) == [(1, "Chile", 1), (4, "Bolivia", 4)]
    assert count_shuffles_with_columns(shuffles, "country", "year") == 1


def test_load_with_skewed_countries_matches_dry_run(spark, store):
    skewed_rows = [
        make_feed_row(i, i, ["Peru", "Guyana"][i % 2], [0, 2000, 2010][i % 3])
        for i in range(10, 6000)
    ]
    feed = make_df(spark, FEED, ROWS + skewed_rows + skewed_rows[:6])
    accepted_df = validation.new_facts(store, feed)
    added = loading.load_flat(store, feed).added
    rejected_df = validation.validate_rows(feed, accepted_df).filter(
        "error IS NOT NULL"
    )
    assert collect_sorted_rows(
        added[FACTS], "row_id", "year", "air"
    ) == collect_sorted_rows(accepted_df, "row_id", "year", "air")
    assert collect_sorted_rows(
        added[REJECTED_ROWS], *REJECTED_ROWS.columns
    ) == collect_sorted_rows(rejected_df, *REJECTED_ROWS.columns)


def test_maintenance_excludes_names_and_key_errors_from_shuffled_rows(
    spark, warehouse, shuffles
):
    facts = make_df(
        spark,
        DIRECT_FACTS,
        [(1, 1, 2020, 1, 1), (2, 1, 2020, 2, 2), (3, 99, 2020, 3, 3)],
    )
    jobs.run_maintenance(
        warehouse, DELETE_REQUESTS.empty(spark), facts, make_df(spark, FEED, ROWS)
    )
    store = warehouse.store
    assert collect_sorted_rows(store[REJECTED_FACTS], "row_id", "error") == [
        (2, "DUPLICATE_KEY"),
        (3, "UNKNOWN_COUNTRY"),
    ]
    assert collect_sorted_rows(store[REJECTED_ROWS], "region", "country") == [
        ("South", "Bolivia"),
        ("South", "Chile"),
    ]
    assert count_shuffles_with_columns(shuffles, "region", "year") == 0
    assert count_shuffles_with_columns(shuffles, "key_error") == 0


def test_fingerprint_collision_does_not_merge_countries(spark, store, monkeypatch):
    monkeypatch.setattr(matching, "_fingerprint", lambda: F.length("country"))
    skewed_rows = [
        make_feed_row(i, i, ["Peru", "Cuba"][i % 2], 2010) for i in range(10, 6000)
    ]
    feed = make_df(
        spark,
        FEED,
        [
            *ROWS,
            make_feed_row(5, 5, "Haiti", 2000),
            make_feed_row(6, 6, "Haiti", 2010),
            *skewed_rows,
        ],
    )
    facts = loading.load_flat(store, feed).added[FACTS]
    assert collect_sorted_rows(facts, "row_id") == [
        (2,),
        (3,),
        (5,),
        (6,),
        (10,),
        (11,),
    ]
    assert facts.select("country_id").distinct().count() == 5


def test_append_with_skewed_countries_and_int32_ids_matches_dry_run(spark, store):
    skewed_rows = [
        (i, [1, 99][i % 2], [0, 2000, 2010][i % 3], i, 1) for i in range(100, 6000)
    ]
    other_rows = [
        (i, [2, 3, 98, None][i % 4], [2000, 2010, 2011][i % 3], i, 1) for i in range(30)
    ]
    df = make_df(
        spark, DIRECT_FACTS, other_rows + skewed_rows + other_rows[:6] + skewed_rows[:6]
    )
    df = df.withColumn("country_id", F.col("country_id").cast("int"))
    candidates_df = validation.first_valid_per_key(store, df)
    added = loading.append_facts(store, df).added
    accepted_df = candidates_df.filter("key_error IS NULL")
    rejected_df = validation.validate_facts(df, candidates_df).dropna(subset="error")
    assert collect_sorted_rows(
        added[FACTS], "row_id", *FACTS.columns
    ) == collect_sorted_rows(accepted_df, "row_id", *FACTS.columns)
    assert collect_sorted_rows(
        added[REJECTED_FACTS], *REJECTED_FACTS.columns
    ) == collect_sorted_rows(rejected_df, *REJECTED_FACTS.columns)


@pytest.mark.parametrize("n_repeated", [0, 1])
def test_summary_of_many_countries_shuffles_facts_only_with_duplicate_ids(
    spark, tmp_path, n_repeated
):
    ids = [-(2**63), *range(-100, 10_000), 2**63 - 1]
    tables = {
        CONTINENTS: [(1, "America"), (2, "Europe"), (3, None)],
        REGIONS: [(i, i, "South") for i in (1, 2, 3)],
        COUNTRIES: [
            (country_id, country_id % 4, f"Land {country_id}")
            for country_id in ids + [1] * n_repeated
        ],
        FACTS: [
            (country_id, 2000, air, 1)
            for air, country_id in enumerate([*ids, 10_001, None])
        ],
    }
    store = read_store(spark, write_tables(tmp_path, tables))
    expected = collect_sorted_rows(summarize(store, store.facts))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        summary = summarize(store, store.facts)
        assert (
            count_shuffles_with_columns(get_shuffled_columns(summary), "air")
            == n_repeated
        )
        assert collect_sorted_rows(summary) == expected


def test_restart_shuffles_new_countries_once_per_attempt_to_assign_ids(
    spark, tmp_path, shuffles
):
    new_region_rows = [
        (5, 4, "Chile", 5, 5, 0, "Far South", "America", 2000),
        (6, 4, "Chile", 6, 6, 0, "South", "Mu", 2000),
    ]
    countries = loads.flat_ingest_restart(
        spark, write_tables(tmp_path, {**SMALL_STORE, FEED: ROWS + new_region_rows})
    )
    assert collect_sorted_rows(
        countries.filter("stored_id IS NULL"),
        "continent",
        "region",
        "country",
        "air_total",
    ) == [
        ("America", "Far South", "Chile", 5),
        ("America", "South", "Bolivia", 3),
        ("Mu", "South", "Chile", 6),
    ]
    assert count_shuffles_with_columns(shuffles, "country", "first_row_id") == 2


def test_initial_load_writes_one_zstd_file_per_year_sorted_by_country(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    jobs.load_feed(
        warehouse,
        make_df(
            spark,
            FEED,
            [make_feed_row(i, 1, f"Land {i // 2}", 2000 + i % 2) for i in range(400)],
        ),
    )
    ids = [
        file.read()["country_id"].to_pylist()
        for file in open_parquet_files(warehouse.store.facts)
    ]
    assert ids == [list(range(1, 201))] * 2
    assert get_compression_codecs(warehouse.store.facts) == {"ZSTD"}


def test_load_stages_validated_rows_with_zstd_and_restores_dropped_totals(
    spark, store, shuffles
):
    totals = [12, 12, 13, None, -(2**31), 2**31 - 1]
    rows = [
        (i, 1, "Bolivia", total, 5, 7, "South", "America", 2010)
        for i, total in enumerate(totals)
    ]
    added = loading.load_flat(store, make_df(spark, FEED, rows)).added
    assert (
        collect_sorted_rows(added[REJECTED_ROWS], "row_id", "total")
        == list(enumerate(totals))[1:]
    )
    assert count_shuffles_with_columns(shuffles, "total") == 0
    assert get_compression_codecs(added[FACTS]) == {"ZSTD"}


def test_load_writes_quarantine_and_warnings_with_zstd(spark, warehouse):
    jobs.load_feed(
        warehouse,
        make_df(
            spark, FEED, [*ROWS, (5, 4, "Chile", 9, 1, 1, "South", "America", 2011)]
        ),
    )
    assert collect_sorted_rows(
        warehouse.store[TOTAL_WARNINGS], "row_id", "total", "computed_total"
    ) == [(5, 9, 2)]
    assert (
        get_compression_codecs(warehouse.store[REJECTED_ROWS])
        == get_compression_codecs(warehouse.store[TOTAL_WARNINGS])
        == {"ZSTD"}
    )
