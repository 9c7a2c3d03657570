"""Process an input table as a stream of deliveries, stopping and resuming the query after each one."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dimflow.operators.geography import flat_view
from dimflow.operators.report import with_fact_totals
from dimflow.operators.series import with_annotations
from dimflow.plans.workspace import new_warehouse, working_copy
from dimflow.sources.inputs import read_table
from dimflow.sources.warehouse import Warehouse
from dimflow.streaming import sinks
from dimflow.streaming.inbox import LandingZone, split_by_row_id
from dimflow.tables import (
    COUNTRIES,
    DAILY_QUALITY,
    DIRECT_FACTS,
    FACT_KEY,
    FACT_SOURCES,
    FACT_VERSIONS,
    FACTS,
    FEED,
    REPORT,
    YEARS,
    Table,
)

DELIVERIES = 3

Sink = Callable[[Warehouse, DataFrame], DataStreamWriter]


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the store, replay the last delivery and return each fact with its source row id."""
    warehouse = working_copy(spark, data_dir)
    deliveries = _split_into_deliveries(spark, data_dir, FEED)
    _process_deliveries(
        warehouse, FEED, [*deliveries, deliveries[-1]], sinks.ingest_feed
    )
    store = warehouse.store
    return flat_view(
        store, with_annotations(store.facts, store[FACT_SOURCES].drop("stream"))
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the id-keyed rows as a stream and return each year's totals and the row id that registered it."""
    warehouse = working_copy(spark, data_dir, [COUNTRIES, YEARS, FACTS])
    existing_years = warehouse.store.years
    _process_deliveries(
        warehouse,
        DIRECT_FACTS,
        _split_into_deliveries(spark, data_dir, DIRECT_FACTS),
        sinks.append_facts,
    )
    store = warehouse.store
    first_rows = (
        store[FACT_SOURCES].groupBy("year").agg(F.min("row_id").alias("registered_by"))
    )
    years = store.years.join(
        first_rows.join(existing_years, "year", "left_anti"), "year", "left"
    )
    return with_fact_totals(years, store.facts, "year")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the id-keyed rows as a stream and return each fact with the row id of its latest version."""
    warehouse = working_copy(spark, data_dir, [COUNTRIES, YEARS, FACTS])
    _process_deliveries(
        warehouse,
        DIRECT_FACTS,
        _split_into_deliveries(spark, data_dir, DIRECT_FACTS),
        sinks.upsert_facts,
    )
    store = warehouse.store
    return store.facts.join(store[FACT_VERSIONS].drop("sent_at"), FACT_KEY, "left")


def stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the report for all years from the streamed feed and return its final state."""
    warehouse = new_warehouse(spark)
    _process_deliveries(
        warehouse,
        FEED,
        _split_into_deliveries(spark, data_dir, FEED),
        sinks.maintain_report,
    )
    return warehouse.store[REPORT]


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed feed rows by date sent and first failed validation rule, and return the final counts."""
    warehouse = new_warehouse(spark)
    _process_deliveries(
        warehouse,
        FEED,
        _split_into_deliveries(spark, data_dir, FEED),
        sinks.monitor_quality,
    )
    return warehouse.store[DAILY_QUALITY]


def _split_into_deliveries(
    spark: SparkSession, data_dir: str, table: Table
) -> list[DataFrame]:
    return split_by_row_id(read_table(spark, data_dir, table), DELIVERIES)


def _process_deliveries(
    warehouse: Warehouse, table: Table, deliveries: Iterable[DataFrame], sink: Sink
) -> None:
    landing_zone = LandingZone(warehouse.spark, f"{warehouse.location}/inbox", table)
    for delivery in deliveries:
        landing_zone.deliver(delivery)
        sinks.run_available_now(sink(warehouse, landing_zone.stream()))
