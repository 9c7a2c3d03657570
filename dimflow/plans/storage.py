"""Initialize, save, read and export the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.functions.measures import total_arrivals
from dimflow.operators import geography, integrity
from dimflow.operators.joins import union_all
from dimflow.plans.workspace import new_warehouse
from dimflow.scratch import materialize, new_location
from dimflow.sources.csv_export import export_manifest, read_export, write_export
from dimflow.sources.inputs import read_store
from dimflow.sources.warehouse import Warehouse
from dimflow.store import Store
from dimflow.tables import FLAT_VIEW


def store_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a saved store and return each relation's column names and row counts before and after."""
    warehouse = _save_store(spark, data_dir)
    counts_before = materialize(
        _describe_tables(warehouse.store).selectExpr(
            "relation", "n_rows AS rows_before"
        )
    )
    jobs.install(warehouse)
    return counts_before.join(
        _describe_tables(warehouse.store).withColumnRenamed("n_rows", "rows_after"),
        "relation",
    )


def store_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the store, then return the control totals of the reloaded data."""
    return integrity.control_totals(_save_store(spark, data_dir).store)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the store and query all facts from the registered flat view with Spark SQL."""
    _save_store(spark, data_dir)
    return spark.sql(f"SELECT * FROM {FLAT_VIEW.name}")


def flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized facts, with names in place of ids and a derived total."""
    return geography.flat_view(read_store(spark, data_dir))


def derived_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts with a `total` column, which is computed on read and never stored."""
    return read_store(spark, data_dir).facts.withColumn("total", total_arrivals())


def export_flat_view(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the flat view as CSV to `location`, read it back and return a per-year manifest."""
    location = location or new_location(spark, "export")
    write_export(flat_view(spark, data_dir), location)
    return export_manifest(read_export(spark, location))


def _save_store(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    jobs.save_store(warehouse, read_store(spark, data_dir))
    return warehouse


def _describe_tables(store: Store) -> DataFrame:
    relations = {**store.tables(), FLAT_VIEW: geography.flat_view(store)}
    return union_all(
        df.agg(
            F.lit(table.name).alias("relation"),
            F.count("*").alias("n_rows"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for table, df in relations.items()
    )
