"""Build the consolidated report: totals and averages per year, by continent and by transport mode.

All metrics are derived from a small summary with a count and two sums per year and continent, so
a report scans the facts once, and a saved summary can be updated incrementally without rescanning them.
Means are computed per fact: zero-valued facts are included, countries without a fact are not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.measures import fact_totals, rounded_mean, sums
from dimflow.operators.geography import with_continent
from dimflow.store import Store

CONTINENT_SECTION = 1
AIR_SECTION = 2
SEA_SECTION = 3
FOOTER_SECTION = 4

# Labels for each year's total rows, and the placeholder shown instead of the year after its first row.
AIR_LABEL = "Aereo"
SEA_LABEL = "Maritimo"
FOOTER_LABEL = "Total"
SAME_YEAR_LABEL = "----"

REPORT_SORT_COLUMNS = ["year", "section", "label"]

_MAX_YEAR = 2**63 - 1
_SUMMARY_METRICS = ("n_facts", "air_total", "sea_total")


def earliest_year(store: Store) -> DataFrame:
    """Return one row with `first_year`, where reports start: the earliest registered year, even if it has no facts."""
    return store.years.agg(F.min("year").alias("first_year"))


def facts_for_year(store: Store, year: int | Column | None) -> DataFrame:
    return store.facts.filter(F.col("year") == year)


def first_n_years(store: Store, n: int | None) -> DataFrame:
    """Return the facts for `n` calendar years from the earliest registered year, or no rows if `n` is None or below 1.

    The upper bound is a scalar subquery because, unlike a join, it enables partition pruning on year.
    """
    if n is None or n < 1:
        return store.facts.limit(0)
    year_offset = min(n, _MAX_YEAR) - 1
    last_year = store.years.agg(
        F.min(F.least("year", F.lit(_MAX_YEAR - year_offset)) + year_offset)
    ).scalar()
    return store.facts.filter(F.col("year") <= last_year)


def rounded_means(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Compute the `average` of a non-negative integer `value` per group, rounded half up."""
    return df.groupBy(*group_cols).agg(
        rounded_mean(F.sum(value), F.count(value)).alias("average")
    )


def with_fact_totals(members: DataFrame, facts: DataFrame, join_key: str) -> DataFrame:
    """Add each member's fact count and air and sea totals, matched on `join_key` and defaulting to 0."""
    return members.join(
        facts.groupBy(join_key).agg(*fact_totals()), join_key, "left"
    ).fillna(0, _SUMMARY_METRICS)


def transport_summary(store: Store, year: int | Column | None) -> DataFrame:
    """Return one row with each transport mode's total and rounded mean for `year`, all null if there are no facts."""
    return facts_for_year(store, year).agg(*fact_totals()).select(_transport_metrics())


def transport_summaries(store: Store) -> DataFrame:
    """Compute `transport_summary` for every registered year in a single pass."""
    totals = store.facts.groupBy("year").agg(*fact_totals())
    return store.years.join(totals, "year", "left").select(
        "year", *_transport_metrics()
    )


def summarize(store: Store, facts: DataFrame) -> DataFrame:
    """Aggregate stored `facts` by year and continent."""
    return summarize_flat(with_continent(store, facts))


def summarize_flat(flat_rows: DataFrame) -> DataFrame:
    """Aggregate facts that already have a `continent` column by year and continent."""
    return flat_rows.groupBy("year", "continent").agg(*fact_totals())


def merge_summaries(summary: DataFrame, delta_summary: DataFrame) -> DataFrame:
    """Merge the summaries of two disjoint sets of facts."""
    return (
        summary.unionByName(delta_summary)
        .groupBy("year", "continent")
        .agg(*sums(*_SUMMARY_METRICS))
    )


def with_total_and_average(summary: DataFrame) -> DataFrame:
    """Add the `total` and `average` of air plus sea to a summary."""
    return summary.withColumns(_metric_columns(F.col("air_total") + F.col("sea_total")))


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each summary row's `_before` and `_after` fact count, total and average; null where it has no facts."""

    def select_metrics(summary: DataFrame, suffix: str) -> DataFrame:
        metrics = with_total_and_average(summary).select(
            "year", "continent", "n_facts", "total", "average"
        )
        return metrics.toDF(
            "year",
            "continent",
            f"facts_{suffix}",
            f"total_{suffix}",
            f"average_{suffix}",
        )

    return select_metrics(before, "before").join(
        select_metrics(after, "after"), ["year", "continent"], "full"
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the summary rows whose fact count increased, with their metrics before and after."""
    facts_added = F.col("facts_after") - F.coalesce("facts_before", F.lit(0))
    metric_cols = ["total_before", "average_before", "total_after", "average_after"]
    changed_df = compare_summaries(before, after).filter(facts_added > 0)
    return changed_df.select(
        "year", "continent", facts_added.alias("facts_added"), *metric_cols
    )


def year_metrics(facts: DataFrame) -> DataFrame:
    """Return only the air, sea and footer rows of the report, which need no dimension join."""
    return (
        facts.groupBy("year").agg(*fact_totals()).select("year", F.inline(_year_rows()))
    )


def report_from_summary(summary: DataFrame) -> DataFrame:
    """Build each year's report rows: one per continent, plus air, sea and a footer. There are no cross-year totals."""
    # Each summary row contributes to both its continent and its year total. Unlike grouping sets, this form
    # allows a year filter to be pushed down to the scan.
    exploded_df = summary.withColumn(
        "continent", F.explode(F.array("continent", F.lit(None)))
    )
    totals = exploded_df.groupBy("year", "continent").agg(*sums(*_SUMMARY_METRICS))
    metrics = _metric_columns(F.col("air_total") + F.col("sea_total"))
    continent_row = F.array(
        _report_row(CONTINENT_SECTION, F.col("continent"), **metrics)
    )
    return totals.select(
        "year",
        F.inline(F.when(F.isnull("continent"), _year_rows()).otherwise(continent_row)),
    )


def consolidated_report(store: Store, n: int | None) -> DataFrame:
    """Return the report for the first `n` years as (year, section, label, total, average)."""
    return report_from_summary(summarize(store, first_n_years(store, n)))


def with_report_position(report: DataFrame, output_col: str = "position") -> DataFrame:
    """Add 1-based row numbers in display order.

    An unpartitioned window is safe here because the report has only a few rows per year and continent.
    """
    return report.withColumn(
        output_col,
        F.row_number().over(Window.orderBy(*REPORT_SORT_COLUMNS)).cast("long"),
    )


def with_year_label(report: DataFrame) -> DataFrame:
    """Add `year_label`: the year on each year's first row and dashes on the rest."""
    is_first_row = (
        F.row_number().over(Window.partitionBy("year").orderBy("section", "label")) == 1
    )
    label = F.when(is_first_row, F.col("year").cast("string")).otherwise(
        SAME_YEAR_LABEL
    )
    return report.withColumn("year_label", label)


def _metric_columns(total: Column) -> dict[str, Column]:
    return {"total": total, "average": rounded_mean(total, F.col("n_facts"))}


def _transport_metrics() -> list[Column]:
    air = _metric_columns(F.col("air_total"))
    sea = _metric_columns(F.col("sea_total"))
    return [
        air["total"],
        sea["total"],
        air["average"].alias("air_avg"),
        sea["average"].alias("sea_avg"),
    ]


def _report_row(section: int, label: Column, total: Column, average: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        label.alias("label"),
        total.alias("total"),
        average.alias("average"),
    )


def _year_rows() -> Column:
    air = _metric_columns(F.col("air_total"))
    sea = _metric_columns(F.col("sea_total"))
    # The footer sums the two rounded means so that the printed column adds up. It can therefore
    # differ by 1 from the rounded mean of the totals.
    footer = {name: air[name] + sea[name] for name in air}
    return F.array(
        _report_row(AIR_SECTION, F.lit(AIR_LABEL), **air),
        _report_row(SEA_SECTION, F.lit(SEA_LABEL), **sea),
        _report_row(FOOTER_SECTION, F.lit(FOOTER_LABEL), **footer),
    )
