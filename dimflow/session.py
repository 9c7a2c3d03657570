"""SparkSession factory for standalone use. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# A load runs many small query plans. These settings reduce plan construction and codegen overhead
# without affecting results.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Configure resources through `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("dimflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
