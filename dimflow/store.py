"""Core types for operators: a `Store` snapshot to read and a `Change` to apply to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.tables import (
    CONTINENTS,
    COUNTRIES,
    FACT_KEY,
    FACT_METADATA_TABLES,
    FACT_TABLES,
    FACTS,
    PENDING_REVISIONS,
    REGIONS,
    STORE_TABLES,
    YEARS,
    Table,
)
from dimflow.versions import apply_latest_revisions


@dataclass(frozen=True)
class YearScope:
    """The years a statement can affect, used to prune other year partitions from reads and writes."""

    years: frozenset[int]

    @classmethod
    def of(cls, existing_df: DataFrame) -> YearScope:
        """Collect the distinct years in `existing_df`. The result is bounded by the number of year partitions."""
        return cls(
            frozenset(
                row.year for row in existing_df.select("year").distinct().collect()
            )
        )

    @classmethod
    def named_by(cls, incoming_df: DataFrame, existing_df: DataFrame) -> YearScope:
        """Collect only the years in both DataFrames, however many other years `incoming_df` contains."""
        return cls.of(
            incoming_df.select("year")
            .distinct()
            .join(existing_df.select("year"), "year", "left_semi")
        )

    def covers_row(self) -> Column:
        return (
            F.expr(f"year IN ({', '.join(map(str, sorted(self.years)))})")
            if self.years
            else F.lit(False)
        )


@dataclass(frozen=True)
class Change:
    """The deletes and appends that a statement applies to a store, as lazy DataFrames.

    First `cleared_tables` are truncated, and the facts in `cleared_years` are deleted along with their
    metadata. Then `added` is appended. Added rows may have columns beyond their table's schema.
    """

    added: Mapping[Table, DataFrame] = field(default_factory=dict)
    cleared_tables: frozenset[Table] = frozenset()
    cleared_years: frozenset[int] = frozenset()

    @classmethod
    def append(cls, tables: Mapping[Table, DataFrame]) -> Change:
        return cls(tables)

    @classmethod
    def replace(cls, tables: Mapping[Table, DataFrame]) -> Change:
        return cls(
            tables,
            cleared_tables=frozenset(tables)
            | ({PENDING_REVISIONS} if FACTS in tables else set()),
        )

    @classmethod
    def of_all(cls, changes: Iterable[Change]) -> Change:
        return reduce(cls.then, changes, cls())

    def then(self, next_change: Change) -> Change:
        """Return a single change equivalent to this one followed by `next_change`."""
        merged_additions = {
            table: next_change.apply(table, df) for table, df in self.added.items()
        }
        return Change(
            {**next_change.added, **merged_additions},
            self.cleared_tables | next_change.cleared_tables,
            self.cleared_years | next_change.cleared_years,
        )

    def survivors(self, table: Table, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows of `table` that this change does not delete."""
        if table in self.cleared_tables:
            return existing_df.limit(0)
        if table in FACT_TABLES and self.cleared_years:
            return existing_df.filter(~YearScope(self.cleared_years).covers_row())
        return existing_df

    def apply(self, table: Table, existing_df: DataFrame) -> DataFrame:
        """Return the rows of `table` after applying this change."""
        df = self.survivors(table, existing_df)
        if table is FACTS and PENDING_REVISIONS in self.added:
            df = apply_latest_revisions(
                df, PENDING_REVISIONS.conform(self.added[PENDING_REVISIONS])
            )
        return (
            table.conform(df).union(table.conform(self.added[table]))
            if table in self.added
            else df
        )


class Store:
    """An immutable set of tables, each loaded lazily on first access. Unpopulated tables are empty."""

    def __init__(self, read_fn: Callable[[Table], DataFrame]):
        self._read = cache(read_fn)

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[Table, DataFrame]) -> Store:
        return cls(
            lambda table: (
                table.conform(tables[table]) if table in tables else table.empty(spark)
            )
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> Store:
        return cls.of(spark, {})

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def tables(self, tables: Iterable[Table] = STORE_TABLES) -> dict[Table, DataFrame]:
        return {table: self[table] for table in tables}

    def with_tables(self, tables: Mapping[Table, DataFrame]) -> Store:
        return Store(lambda table: tables[table] if table in tables else self[table])

    def after(self, change: Change) -> Store:
        """Return a new store with `change` applied, without writing anything."""
        return Store(lambda table: change.apply(table, self[table]))

    @property
    def continents(self) -> DataFrame:
        return self[CONTINENTS]

    @property
    def regions(self) -> DataFrame:
        return self[REGIONS]

    @property
    def countries(self) -> DataFrame:
        return self[COUNTRIES]

    @property
    def years(self) -> DataFrame:
        return self[YEARS]

    @property
    def facts(self) -> DataFrame:
        return self[FACTS]

    def facts_within(self, scope: YearScope) -> DataFrame:
        return self.facts.filter(scope.covers_row())

    def facts_in_years_of(self, df: DataFrame) -> DataFrame:
        return self.facts_within(YearScope.named_by(df, self.years))

    def replace_facts(
        self,
        scope: YearScope,
        facts_df: DataFrame,
        key_changes_df: DataFrame | None = None,
    ) -> Change:
        """Build a change that overwrites the fact partitions in `scope` with `facts_df`.

        `key_changes_df` holds the keys of deleted or rekeyed facts, with `new_country_id` and `new_year`
        for the latter. These changes cascade to the fact source and version tables.
        """
        added = {FACTS: facts_df}
        for table in FACT_METADATA_TABLES:
            if not (metadata_df := self[table].filter(scope.covers_row())).isEmpty():
                added[table] = (
                    metadata_df
                    if key_changes_df is None
                    else follow(metadata_df, key_changes_df)
                )
        return Change(added, cleared_years=scope.years)


def follow(df: DataFrame, key_changes_df: DataFrame) -> DataFrame:
    """Cascade fact key updates to `df`, or delete matching rows if `key_changes_df` has no `new_*` key columns."""
    new_keys = {
        name: f"new_{name}"
        for name in FACT_KEY
        if f"new_{name}" in key_changes_df.columns
    }
    if not new_keys:
        return df.join(
            key_changes_df,
            [name for name in FACT_KEY if name in key_changes_df.columns],
            "left_anti",
        )
    joined_df = df.join(
        key_changes_df.select(*FACT_KEY, *new_keys.values()), FACT_KEY, "left"
    )
    return joined_df.withColumns(
        {name: F.coalesce(new, name) for name, new in new_keys.items()}
    ).select(df.columns)
