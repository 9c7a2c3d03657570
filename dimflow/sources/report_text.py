"""Write a rendered report as a single text file."""

from pyspark.sql import DataFrame

from dimflow.sources.editions import publish_version


def write_report_text(lines_df: DataFrame, location: str) -> str:
    """Publish `lines_df`, sorted by line number, as a new version at `location` and return its path.

    A single partition is enough: a report has a few lines per year and continent, regardless of the fact count.
    """
    sorted_df = lines_df.repartition(1).sortWithinPartitions("line_no").select("line")
    return publish_version(lines_df.sparkSession, location, sorted_df.write.text)
