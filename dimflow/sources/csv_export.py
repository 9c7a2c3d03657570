"""Export the flat view as CSV, partitioned by year, preserving all names exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.sources.editions import get_latest_version_path, publish_version
from dimflow.tables import COUNTRY, FLAT_VIEW

# Spark's defaults trim whitespace and escape with backslashes; both would alter names.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark omits partition columns from the data files, so partition by a copy of the year.
_PARTITION_COLUMN = "arrival_year"


def write_export(flat_df: DataFrame, location: str) -> str:
    """Publish `flat_df` as a new version at `location`, superseding the previous one, and return its path."""
    export_df = (
        FLAT_VIEW.conform(flat_df)
        .hint("rebalance", "year")
        .withColumn(_PARTITION_COLUMN, F.col("year"))
    )
    writer = export_df.write.options(**_CSV_OPTIONS, quoteAll=True).partitionBy(
        _PARTITION_COLUMN
    )
    return publish_version(flat_df.sparkSession, location, writer.csv)


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest export at `location` using the flat view schema."""
    reader = spark.read.schema(FLAT_VIEW.schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    # The reader parses empty strings as null. Exported names are never null, so restore them.
    return reader.csv(get_latest_version_path(spark, location)).fillna("", COUNTRY.path)


def export_manifest(flat_df: DataFrame) -> DataFrame:
    """Compute per-year control totals that consumers can use to verify that an export is complete."""
    return flat_df.groupBy("year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("continent", "region").alias("n_regions"),
        F.sum("air").alias("air_total"),
        F.sum("sea").alias("sea_total"),
        F.sum("total").alias("total"),
        F.sum(F.octet_length(F.concat(*COUNTRY.path))).alias("name_bytes"),
    )
