"""Persist a store as plain Parquet directories, with one small manifest per commit listing the active ones.

    <location>/commits/0000000002.json
    <location>/dim_country/write=<id>/
    <location>/fact_arrivals/write=<id>/year=2019/

A statement changes several tables, but Parquet has no transactions. Each statement therefore writes new
directories, which become visible only once its commit file exists. A run that fails earlier has no effect,
readers never see a partial load, and appends never rewrite existing data. Only a reset deletes files,
and only those created by this run; `stale_folders` lists what a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import files
from dimflow.errors import ConcurrentCommit
from dimflow.scratch import scratch_scope
from dimflow.store import Change, Store
from dimflow.tables import (
    FACT_TABLES,
    FACT_VERSIONS,
    FACTS,
    PENDING_REVISIONS,
    TEXT,
    Table,
)
from dimflow.versions import get_latest_versions, apply_latest_revisions

WRITE_ID = "write"


@dataclass(frozen=True)
class _Commit:
    """A commit manifest: the active directories, relative to the location, and the run ids since the last reset."""

    version: int = 0
    last_reset: int = 0
    folders: list[str] = field(default_factory=list)
    run_ids: list[str] = field(default_factory=list)

    def folders_of(self, table: Table) -> list[str]:
        return [
            folder for folder in self.folders if folder.startswith(f"{table.name}/")
        ]


class Warehouse:
    """A store persisted at `location`. `store` is a snapshot of the last commit this instance wrote or read.

    A lock serializes threads and streams that share this instance. Only one process may write at a time.

    `seed` provides the initial tables for a location with no commits. The first commit writes only the
    seed rows it retains, which avoids writing rows that are about to be replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.store = Store.of(spark, seed or {})
        self._seed = seed or {}
        self._head = _Commit()
        self._turn = RLock()
        self.refresh()

    @property
    def version(self) -> int:
        return self._head.version

    @property
    def streams_folder(self) -> str:
        """Root directory for streaming checkpoints. It changes on reset, so all streams restart from scratch."""
        return f"{self.location}/_streams/since-{self._head.last_reset}"

    def refresh(self) -> None:
        """Load the latest commit, including one made by another writer."""
        with self._turn:
            if self.version and not files.exists(
                self.spark, self._commit_path(self.version + 1)
            ):
                return
            if commits := self._children("commits"):
                self._show(
                    _Commit(
                        **json.loads(
                            files.read_text(
                                self.spark, f"{self.location}/{commits[-1]}"
                            )
                        )
                    )
                )

    def with_write_id(self, table: Table) -> DataFrame:
        """Return the committed rows of `table` with their write ids."""
        return self._read(table, self._head, with_write_id=True)

    def run(
        self, statement: Callable[..., Change | None], *args, run_id: str | None = None
    ) -> str | None:
        """Run `statement(store, *args)` on the latest snapshot, commit the change and return its write id.

        Returns None without committing if the statement returns no change or if this `run_id` has
        already been committed, which makes retries idempotent.
        """
        with self._turn, scratch_scope():
            self.refresh()
            change = (
                None if run_id in self._head.run_ids else statement(self.store, *args)
            )
            return None if change is None else self.commit(change, run_id)

    def commit(self, change: Change, run_id: str | None = None) -> str:
        """Commit `change` atomically and return its write id."""
        with self._turn:
            seed_id = self.new_write_id()
            write_id = self.new_write_id()
            seed = {
                table: change.survivors(table, df)
                for table, df in self._seed.items()
                if table not in change.cleared_tables
            }
            staged = self.stage({write_id: change.added, seed_id: seed})

            retained = [
                folder
                for folder in self._head.folders
                if not _is_truncated(folder, change)
            ]
            self._publish(
                folders=retained + staged,
                run_ids=self._head.run_ids + ([run_id] if run_id else []),
            )
            return write_id

    def reset(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite the warehouse with `tables`, discarding all other tables, run ids and streaming progress."""
        with self._turn:
            self.refresh()
            old_paths = [
                f"{self.location}/{path}"
                for table in self._children("")
                for path in self._children(table)
            ]
            self._publish(
                folders=self.stage({self.new_write_id(): tables}),
                run_ids=[],
                last_reset=self.version + 1,
            )
            files.remove_created_folders(self.spark, old_paths)

    def new_write_id(self) -> str:
        return f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def stage(self, writes: Mapping[str, Mapping[Table, DataFrame]]) -> list[str]:
        """Write tables in parallel under their write ids, without committing, and return the directories."""
        jobs = [
            (write_id, *entry)
            for write_id, tables in writes.items()
            for entry in tables.items()
        ]
        with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), *job)
                for job in jobs
            ]
            return [folder for future in futures for folder in future.result()]

    def stale_folders(self) -> list[str]:
        """List directories the latest commit does not reference: superseded data and orphans from failed runs."""
        self.refresh()
        active = set(self._head.folders)
        active_parents = {folder.rsplit("/", 1)[0] for folder in active}
        candidates = []
        for table in self._children(""):
            for write_dir in self._children(table):
                if f"/{WRITE_ID}=" in write_dir:
                    candidates += (
                        self._children(write_dir)
                        if write_dir in active_parents
                        else [write_dir]
                    )
        return [
            f"{self.location}/{folder}" for folder in candidates if folder not in active
        ]

    def _publish(self, **updates) -> None:
        commit = replace(self._head, version=self.version + 1, **updates)
        staging_path = files.make_staging_path(f"{self.location}/commits")
        files.write_text(self.spark, staging_path, json.dumps(asdict(commit), indent=1))
        if not files.publish(
            self.spark, staging_path, self._commit_path(commit.version)
        ):
            raise ConcurrentCommit(
                f"{self.location} already has a commit {commit.version}"
            )
        self._show(commit)

    def _show(self, head: _Commit) -> None:
        self.store = Store(
            lambda table: self._read(table, head, with_write_id=table.is_log)
        )
        self._head, self._seed = head, {}

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:010d}.json"

    def _children(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.location}/{folder}")
        return [f"{folder}/{name}".lstrip("/") for name in names]

    def _write(self, write_id: str, table: Table, df: DataFrame) -> list[str]:
        # Rebalance to control file sizes: it merges small partitions and splits a skewed year across tasks.
        # Log tables are unpartitioned and rarely read, so they write one file per task and avoid the shuffle.
        folder = f"{table.name}/{WRITE_ID}={write_id}"
        partition_cols = ["year"] if table.by_year else []
        output_df = (
            table.conform(df)
            if table.is_log
            else table.conform(df).hint("rebalance", *partition_cols)
        )
        if table is FACTS:
            # Partitioning by year needs a sort anyway, and sorted ids compress well on disk and in later shuffles.
            output_df = output_df.sortWithinPartitions("year", "country_id")
        writer = (
            output_df.write.options(**files.DENSE_PARQUET)
            if table is FACTS or table.is_log
            else output_df.write
        )
        files.write_folder(
            self.spark,
            f"{self.location}/{folder}",
            writer.partitionBy(*partition_cols).parquet,
        )
        return self._children(folder) if table.by_year else [folder]

    def _read(
        self, table: Table, commit: _Commit, with_write_id: bool = False
    ) -> DataFrame:
        if paths := [
            f"{self.location}/{folder}" for folder in commit.folders_of(table)
        ]:
            reader = self.spark.read.schema(table.schema.add(WRITE_ID, TEXT))
            df = reader.option("basePath", f"{self.location}/{table.name}").parquet(
                *paths
            )
        else:
            df = table.empty(self.spark).withColumn(WRITE_ID, F.lit(None).cast(TEXT))
        df = df.select([*table.columns, WRITE_ID] if with_write_id else table.columns)
        if table is FACTS and commit.folders_of(PENDING_REVISIONS):
            return apply_latest_revisions(df, self._read(PENDING_REVISIONS, commit))
        return get_latest_versions(df) if table is FACT_VERSIONS and paths else df


def _is_truncated(folder: str, change: Change) -> bool:
    table_name = folder.partition("/")[0]
    year = folder.partition("/year=")[2]
    if (
        year
        and int(year) in change.cleared_years
        and any(table.name == table_name for table in FACT_TABLES)
    ):
        return True
    return any(table.name == table_name for table in change.cleared_tables)
