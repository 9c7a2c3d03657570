"""Helpers for the warehouses that the built-in queries write to."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.scratch import new_location
from dimflow.sources.inputs import read_store
from dimflow.sources.warehouse import WRITE_ID, Warehouse
from dimflow.tables import STORE_TABLES, Table


def new_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Open the warehouse at `location`, or create an empty one at a new shared location if none is given."""
    return Warehouse(spark, location or new_location(spark, "warehouse"))


def working_copy(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = STORE_TABLES
) -> Warehouse:
    """Create a warehouse at a new shared location, seeded with `tables` from `data_dir`."""
    return Warehouse(
        spark,
        new_location(spark, "warehouse"),
        seed=read_store(spark, data_dir).tables(tables),
    )


def read_with_new_flag(warehouse: Warehouse, table: Table, write_id: str) -> DataFrame:
    """Read `table` and add an `is_new` flag that is true for rows written under `write_id`."""
    return warehouse.with_write_id(table).select(
        *table.columns, (F.col(WRITE_ID) == write_id).alias("is_new")
    )
