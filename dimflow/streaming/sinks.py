"""Streaming sinks. Each returns a `DataStreamWriter`; the caller sets the trigger and starts the query.

Data for any year can arrive at any time, so there are no watermarks and late rows are never dropped.
The warehouse itself holds the state needed for loading, and each micro-batch is a single commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dimflow.functions import rules
from dimflow.operators import loading, report, validation
from dimflow.operators.joins import prefilter_by_keys
from dimflow.operators.matching import first_per_key
from dimflow.scratch import materialize
from dimflow.sources.warehouse import Warehouse
from dimflow.store import Change, Store, YearScope
from dimflow.tables import (
    COUNTED_KEYS,
    DAILY_QUALITY,
    FACT_SOURCES,
    FACTS,
    FLAT_KEY,
    REPORT,
    STREAMED_ROWS,
    SUMMARY,
)

Statement = Callable[[Store, DataFrame], Change | None]

VALID = "VALID"


def ingest_feed(
    warehouse: Warehouse, feed: DataFrame, name: str = "feed"
) -> DataStreamWriter:
    """Load flat rows as they arrive, recording each fact's source row for lineage."""
    return _build_stream_writer(
        warehouse,
        feed,
        name,
        _with_deduplication(_with_lineage(loading.load_flat, name), name),
    )


def append_facts(
    warehouse: Warehouse, rows: DataFrame, name: str = "facts"
) -> DataStreamWriter:
    """Append id-keyed rows as they arrive, recording each fact's source row for lineage."""
    return _build_stream_writer(
        warehouse,
        rows,
        name,
        _with_deduplication(_with_lineage(loading.append_facts, name), name),
    )


def upsert_facts(
    warehouse: Warehouse, rows: DataFrame, name: str = "revisions"
) -> DataStreamWriter:
    """Upsert id-keyed revisions by event time (`sent_at`), regardless of arrival order."""
    return _build_stream_writer(
        warehouse, rows, name, _with_deduplication(loading.upsert_facts, name)
    )


def maintain_report(
    warehouse: Warehouse, feed: DataFrame, name: str = "report"
) -> DataStreamWriter:
    """Incrementally update the report for all years directly from the feed, without building the dimensions."""
    return _build_stream_writer(warehouse, feed, name, _update_report)


def monitor_quality(
    warehouse: Warehouse, feed: DataFrame, name: str = "quality"
) -> DataStreamWriter:
    """Keep the `daily_quality` table up to date. State is only a few counts per day, so it is never evicted.

    Spark keeps one state store per shuffle partition, and a few partitions are enough here.
    """

    def overwrite_counts(_store: Store, counts_df: DataFrame) -> Change:
        return Change.replace({DAILY_QUALITY: counts_df})

    return _build_stream_writer(
        warehouse, aggregate_daily_quality(feed), name, overwrite_counts
    ).outputMode("complete")


def aggregate_daily_quality(feed: DataFrame) -> DataFrame:
    """Count rows and mismatched totals, grouped by sent date and first violated rule."""
    validation_status = F.coalesce(
        rules.first_violation(rules.FLAT_RULES), F.lit(VALID)
    )
    return (
        feed.dropna(subset="sent_at")
        .groupBy(
            F.col("sent_at").cast("date").alias("sent_day"),
            validation_status.alias("verdict"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(rules.total_mismatch()).alias("n_wrong_total"),
        )
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _build_stream_writer(
    warehouse: Warehouse, stream: DataFrame, name: str, statement: Statement
) -> DataStreamWriter:
    def commit(rows: DataFrame, _batch_id: int) -> None:
        warehouse.run(statement, rows)

    warehouse.refresh()
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.streams_folder}/{name}"
    ).foreachBatch(commit)


def _with_deduplication(statement: Statement, name: str) -> Statement:
    """Wrap `statement` to skip rows that the stream `name` has already processed.

    Row ids are committed atomically with the resulting change. This handles both a micro-batch that
    Spark replays after a failure and a batch that the producer resends under a new file name.
    """

    def run_deduplicated(store: Store, rows: DataFrame) -> Change | None:
        id_stats_df = rows.selectExpr(
            "min(row_id)", "max(row_id)", "count(*) > count(DISTINCT row_id)"
        )
        min_id, max_id, has_duplicates = id_stats_df.first()
        processed_df = store[STREAMED_ROWS].filter(
            (F.col("stream") == name) & F.col("row_id").between(min_id, max_id)
        )
        if has_duplicates or processed_df.count():
            if (
                rows.select("row_id")
                .join(processed_df, "row_id", "left_anti")
                .isEmpty()
            ):
                return None
            rows = materialize(
                rows.join(processed_df, "row_id", "left_anti").distinct()
            )
        return statement(store, rows).then(
            Change.append({STREAMED_ROWS: rows.withColumn("stream", F.lit(name))})
        )

    return run_deduplicated


def _with_lineage(statement: Statement, name: str) -> Statement:
    def run_with_lineage(store: Store, rows: DataFrame) -> Change:
        change = statement(store, rows)
        return change.then(
            Change.append(
                {FACT_SOURCES: change.added[FACTS].withColumn("stream", F.lit(name))}
            )
        )

    return run_with_lineage


def _update_report(store: Store, feed: DataFrame) -> Change:
    """Update the report idempotently by counting each key once. Reads stored keys only for the batch's years."""
    valid_df = validation.valid_rows(feed)
    counted_df = store[COUNTED_KEYS].filter(
        YearScope.named_by(valid_df, store[SUMMARY]).covers_row()
    )
    new_df = materialize(
        first_per_key(valid_df, FLAT_KEY).join(
            prefilter_by_keys(counted_df, feed, "country"), FLAT_KEY, "left_anti"
        )
    )
    summary_df = report.merge_summaries(store[SUMMARY], report.summarize_flat(new_df))
    report_change = Change.replace(
        {SUMMARY: summary_df, REPORT: report.report_from_summary(summary_df)}
    )
    return Change.append({COUNTED_KEYS: new_df}).then(report_change)
