"""A landing zone directory that receives batches and serves as a streaming file source."""

import uuid
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import files
from dimflow.tables import Table


@dataclass(frozen=True)
class LandingZone:
    """Parquet batches for one input table, each in its own directory under `location`."""

    spark: SparkSession
    location: str
    table: Table

    def deliver(self, df: DataFrame) -> None:
        """Publish `df` atomically, so a running stream never reads a partial batch and row ordering holds."""
        staging_path = files.make_staging_path(self.location)
        self.table.conform(df).write.parquet(staging_path)
        if not files.publish(
            self.spark, staging_path, f"{self.location}/delivery-{uuid.uuid4().hex}"
        ):
            raise OSError(f"Could not publish the delivery in {staging_path}")

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream, using the table's declared schema."""
        reader = self.spark.readStream.schema(self.table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.location)


def split_by_row_id(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog into contiguous `row_id` ranges of roughly equal size, to be delivered in order."""
    quantiles = df.approxQuantile(
        "row_id", [i / n_batches for i in range(1, n_batches)], 0.01
    )
    bounds = [
        None,
        *sorted({int(quantile) for quantile in quantiles if abs(quantile) < 2**63}),
        None,
    ]

    def filter_range(lower: int | None, upper: int | None) -> DataFrame:
        filtered_df = df if lower is None else df.filter(F.col("row_id") > lower)
        return (
            filtered_df
            if upper is None
            else filtered_df.filter(F.col("row_id") <= upper)
        )

    return [filter_range(*pair) for pair in pairwise(bounds)]
