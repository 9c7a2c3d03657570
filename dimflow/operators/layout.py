"""Render the consolidated report as numbered lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators import report
from dimflow.operators.joins import union_all
from dimflow.store import Store

# The fixed layout of the printed report. Fields are not padded.
SEPARATOR_LINE = "--------------------------------------------"
TITLE = "-------CONSOLIDATED TOURIST REPORT----------"
COLUMN_HEADINGS = "Year---Category--------------Total---Average"
HEADER = (SEPARATOR_LINE, TITLE, SEPARATOR_LINE, COLUMN_HEADINGS, SEPARATOR_LINE)
CONTINENT_LINE = "%s   Continente: %s   %s   %s"
TRANSPORT_LINE = "%s   Transporte:   %s   %s   %s"
FOOTER_LINE = "----------------------------  %s   %s"


def report_lines(store: Store, n_years: int | None) -> DataFrame:
    """Return the report for the first `n_years` years as (line_no, line) rows."""
    return render(report.consolidated_report(store, n_years), n_years)


def render(df: DataFrame, n_years: int | None) -> DataFrame:
    """Format the rows of a report covering `n_years` years, with a header and a separator line after each year.

    The output is empty if `n_years` is below 1. If it is None or the period has no facts, only the header is rendered.
    """
    fields = ["year_label", "label", "total", "average"]
    section = F.col("section")
    lines = (
        F.when(
            section == report.CONTINENT_SECTION,
            F.array(F.format_string(CONTINENT_LINE, *fields)),
        )
        .when(
            section < report.FOOTER_SECTION,
            F.array(F.format_string(TRANSPORT_LINE, *fields)),
        )
        .otherwise(
            F.array(
                F.format_string(FOOTER_LINE, "total", "average"), F.lit(SEPARATOR_LINE)
            )
        )
    )
    body = report.with_year_label(df).select(
        *report.REPORT_SORT_COLUMNS, lines.alias("lines")
    )
    # The header has no year, and nulls sort first.
    header = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("section"), F.lit(list(HEADER)).alias("lines")
    )
    exploded = union_all([body, header]).select(
        *report.REPORT_SORT_COLUMNS, F.posexplode("lines").alias("step", "line")
    )
    numbered = report.with_report_position(
        exploded.withColumn("section", section + F.col("step")), "line_no"
    )
    return numbered.select("line_no", "line").filter(
        F.lit(n_years is None or n_years >= 1)
    )
