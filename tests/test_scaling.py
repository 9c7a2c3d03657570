"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from dimflow.analytics import breakdowns
from dimflow.catalog import register_functions
from dimflow.operators import report, validation
from dimflow.operators.geography import flat_view
from dimflow.operators.joins import hot_values, lookup
from dimflow.operators.numbering import with_position
from dimflow.plans import checks, members
from dimflow.sources.inputs import read_store
from tests.support import (
    get_executed_plan,
    make_feed,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture
def fixed_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def find_fact_scans(df):
    return re.findall(
        r"FileScan parquet \[country_id#[^]]*year#.*", get_executed_plan(df)
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_report_scans_facts_once_with_partition_pruning(spark, warehouse):
    register_functions(warehouse.store)
    for report_df in (
        report.consolidated_report(warehouse.store, 1),
        spark.sql("FROM consolidated_report(1) SELECT *"),
    ):
        (scan,) = find_fact_scans(report_df)
        assert re.search(
            r"PartitionFilters: \[[^]]*year#\d+L <=? \(?(Reused)?Subquery", scan
        )


def test_load_prunes_fact_partitions_and_reads_only_key_columns(spark, warehouse):
    zero_air_rows = [
        ("Peru", 1, 0, 1, "South", "America", year) for year in range(3000, 8000)
    ]
    invalid_row = ("Peru", 1, -1, 0, "South", "America", 2004)
    feed = make_feed(
        spark, ("Peru", 1, 1, 0, "South", "America", 2001), invalid_row, *zero_air_rows
    )
    (scan,) = find_fact_scans(validation.new_facts(warehouse.store, feed))
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+L = 2001", scan)
    assert "ReadSchema: struct<country_id:bigint>" in scan


def test_small_feed_validation_does_not_shuffle_large_store(spark, data_root):
    store = read_store(spark, str(data_root / "sf0.1"))
    existing_row = flat_view(store).filter("total < 1000").first()
    feed = make_feed(spark, tuple(existing_row), (*existing_row[:-1], 2500))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        accepted_df = validation.new_facts(store, feed)
        assert "SortMergeJoin" not in get_executed_plan(accepted_df)
    assert collect_sorted_rows(accepted_df, "row_id") == [(2,)]


def test_top_countries_applies_window_group_limit_before_shuffle(warehouse):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(breakdowns.top_countries(warehouse.store, 10)),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_top_countries_scans_facts_once(warehouse):
    assert len(find_fact_scans(breakdowns.top_countries(warehouse.store, 10))) == 1


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query", [checks.validate_batch, checks.feed_conflicts, members.resolve_keys]
)
def test_feed_checks_avoid_broadcast_cartesian_window_and_python_operators(
    spark, awkward_dir, query
):
    assert not re.search(
        "Broadcast|Cartesian|Window|Python",
        get_executed_plan(query(spark, awkward_dir)),
    )


@pytest.mark.usefixtures("no_broadcast", "fixed_partitions")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_mitigates_key_skew_and_matches_plain_join(spark, hot_key):
    skewed_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(0, 30_000, 7).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS value"
    )
    assert largest_partition_share(lookup(skewed_df, lookup_df, ["key"])) < 0.2

    for how in ("left", "inner", "left_semi", "left_anti"):
        expected_df = skewed_df.join(
            lookup_df.toDF("other", "value"), F.expr("key <=> other"), how
        ).drop("other")
        assert collect_sorted_rows(
            lookup(skewed_df, lookup_df, ["key"], how)
        ) == collect_sorted_rows(expected_df)


def test_all_hot_keys_are_detected_regardless_of_count(spark):
    keys = spark.range(1_500_000).selectExpr("if(id % 5 = 0, -id - 1, id div 5 % 300)")
    assert sorted(hot_values(keys, partitions=200)) == list(range(300))


@pytest.mark.usefixtures("no_broadcast")
def test_feed_validation_uses_at_most_nine_shuffles_without_broadcast(
    spark, awkward_dir
):
    assert (
        get_executed_plan(checks.validate_batch(spark, awkward_dir)).count(
            "- Exchange hashpartitioning"
        )
        <= 9
    )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_does_not_match_unequal_keys_on_hash_collision(spark):
    # Spark's hash functions skip nulls, so the first two rows have the same hash.
    left = spark.createDataFrame([(1, None), (None, 1), (2, 2)], "a int, b int")
    right = spark.createDataFrame(
        [(1, None, "x"), (2, 2, "y")], "a bigint, b bigint, value string"
    )
    assert collect_sorted_rows(lookup(left, right, ["a", "b"])) == [
        (None, 1, None),
        (1, None, "x"),
        (2, 2, "y"),
    ]


@pytest.mark.usefixtures("fixed_partitions")
def test_row_numbering_is_gapless_and_balanced_with_skewed_keys(spark):
    keys = spark.range(20_000).selectExpr("if(id % 100 = 0, id * id * id, -id) AS key")
    numbered_df = with_position(keys, ["key"])
    assert [position for _, position in collect_sorted_rows(numbered_df)] == list(
        range(1, 20_001)
    )
    assert largest_partition_share(numbered_df) < 0.3


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_without_null_safe_equality_sorts_on_raw_join_key(spark):
    keys = spark.sql("SELECT explode(array(1L, NULL)) AS id")
    assert lookup(keys, keys, ["id"], "left_semi").count() == 2
    matched_df = lookup(keys, keys, ["id"], "left_semi", nulls_match=False)
    assert re.search(r"SortMergeJoin \[id#\d+L\]", get_executed_plan(matched_df))
    assert collect_sorted_rows(matched_df, "id") == [(1,)]
