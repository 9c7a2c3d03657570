"""Ingest the feed, raw CSV lines and id-keyed facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.functions.rules import MAX_YEAR
from dimflow.operators import loading
from dimflow.operators.geography import flat_view, member_paths
from dimflow.operators.joins import lookup
from dimflow.operators.report import with_fact_totals
from dimflow.operators.series import with_annotations
from dimflow.plans.reports import REPORT_YEARS
from dimflow.plans.workspace import read_with_new_flag, new_warehouse, working_copy
from dimflow.scratch import scratch_scope
from dimflow.sources.inputs import read_store, read_table
from dimflow.sources.warehouse import Warehouse
from dimflow.tables import (
    BATCH_OUTCOMES,
    COUNTRIES,
    COUNTRY,
    DIMENSIONS,
    DIRECT_FACTS,
    FACT_KEY,
    FACT_REVISIONS,
    FACTS,
    FEED,
    FEED_LINES,
    YEARS,
)


def flat_ingest_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty store and return the flat view."""
    warehouse = new_warehouse(spark)
    jobs.load_feed(warehouse, read_table(spark, data_dir, FEED))
    return flat_view(warehouse.store)


def flat_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the existing store and return the flat view with newly inserted facts flagged."""
    warehouse = working_copy(spark, data_dir)
    write_id = jobs.load_feed(
        warehouse, read_table(spark, data_dir, FEED), last_year=MAX_YEAR
    )
    return flat_view(warehouse.store, read_with_new_flag(warehouse, FACTS, write_id))


def flat_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed batch atomically, in order, and return the outcome per batch."""
    warehouse = working_copy(spark, data_dir)
    jobs.load_batches(warehouse, read_table(spark, data_dir, FEED))
    return BATCH_OUTCOMES.conform(warehouse.store[BATCH_OUTCOMES]).drop("error")


def flat_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load between writes, restart it, then rerun it.

    Return every country after recovery with its original id, if any, and its fact totals.
    """
    initial_store = read_store(spark, data_dir)
    feed = read_table(spark, data_dir, FEED)
    interrupted_warehouse = new_warehouse(spark)
    interrupted_warehouse.reset(initial_store.tables())
    with scratch_scope():
        new_rows = loading.load_flat(interrupted_warehouse.store, feed).added
        interrupted_warehouse.stage(
            {
                interrupted_warehouse.new_write_id(): {
                    dim: new_rows[dim] for dim in DIMENSIONS
                }
            }
        )

    for _attempt in ("restart", "rerun"):
        warehouse = Warehouse(spark, interrupted_warehouse.location)
        jobs.load_feed(warehouse, feed, run_id="drill")

    countries = with_fact_totals(
        member_paths(warehouse.store, COUNTRY), warehouse.store.facts, "country_id"
    )
    stored_ids = initial_store.countries.select(
        "country_id", F.col("country_id").alias("stored_id")
    )
    return countries.join(stored_ids, "country_id", "left").select(
        *COUNTRY.path, "stored_id", "n_facts", "air_total", "sea_total"
    )


def flat_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the flat view with each fact marked inserted, updated or unchanged."""
    warehouse = working_copy(spark, data_dir)
    jobs.upsert_feed(warehouse, read_table(spark, data_dir, FEED))
    store = warehouse.store
    action = F.when(F.col("stored_air").isNull(), "inserted").otherwise("updated")
    actions = store[FACT_REVISIONS].select(*FACT_KEY, action.alias("action"))
    return flat_view(
        store, with_annotations(store.facts, actions).fillna({"action": "unchanged"})
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV lines into an empty store and return the flat view."""
    warehouse = new_warehouse(spark)
    jobs.load_csv(warehouse, read_table(spark, data_dir, FEED_LINES))
    return flat_view(warehouse.store)


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the id-keyed rows and return all facts with `is_new` and `is_leap` flags."""
    warehouse = working_copy(spark, data_dir, [COUNTRIES, YEARS, FACTS])
    write_id = jobs.append_facts(warehouse, read_table(spark, data_dir, DIRECT_FACTS))
    return lookup(
        read_with_new_flag(warehouse, FACTS, write_id), warehouse.store.years, ["year"]
    )


def load_and_report(
    spark: SparkSession, data_dir: str, n: int | None = REPORT_YEARS
) -> DataFrame:
    """Initialize a store, load the feed, then print and return the report for the first `n` years."""
    return jobs.load_and_report(
        new_warehouse(spark), read_table(spark, data_dir, FEED), n
    )
