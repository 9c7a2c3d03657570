"""Declared schemas and keys of every table that the library reads or writes.

    dim_continent 1--* dim_region 1--* dim_country 1--* fact_arrivals *--1 dim_year

Parquet enforces neither keys nor NOT NULL, so the constraints are declared here once; the loaders
enforce them and `dimflow.operators.integrity` audits them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
YEAR = LongType()
MEASURE = IntegerType()
SUM = LongType()
REAL = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints.

    A foreign key has the same name as the primary key of one of `parents`. Tables with `by_year` set
    are partitioned by year. Log tables are read with their write id in the `write` column.
    """

    name: str
    types: Mapping[str, DataType] = field(repr=False)
    key: tuple[str, ...] = field(default=(), repr=False)
    natural_key: tuple[str, ...] = field(default=(), repr=False)
    parents: tuple[Table, ...] = field(default=(), repr=False)
    by_year: bool = field(default=False, repr=False)
    is_log: bool = field(default=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in schema order and cast them to their declared types."""
        return df.selectExpr([self._cast(name, name) for name in self.types])

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, in a form that lets the optimizer eliminate joins to it."""
        return (
            spark.range(0)
            .selectExpr([self._cast("NULL", name) for name in self.types])
            .limit(0)
        )

    def _cast(self, expr: str, column: str) -> str:
        return f"CAST({expr} AS {self.types[column].simpleString()}) AS {column}"


# Dimension and fact tables.

CONTINENTS = Table(
    "dim_continent",
    dict(continent_id=ID, continent=TEXT),
    key=("continent_id",),
    natural_key=("continent",),
)
REGIONS = Table(
    "dim_region",
    dict(region_id=ID, continent_id=ID, region=TEXT),
    key=("region_id",),
    natural_key=("continent_id", "region"),
    parents=(CONTINENTS,),
)
COUNTRIES = Table(
    "dim_country",
    dict(country_id=ID, region_id=ID, country=TEXT),
    key=("country_id",),
    natural_key=("region_id", "country"),
    parents=(REGIONS,),
)
YEARS = Table("dim_year", dict(year=YEAR, is_leap=FLAG), key=("year",))
FACTS = Table(
    "fact_arrivals",
    dict(country_id=ID, year=YEAR, air=MEASURE, sea=MEASURE),
    key=("country_id", "year"),
    parents=(COUNTRIES, YEARS),
    by_year=True,
)
DIMENSIONS = (CONTINENTS, REGIONS, COUNTRIES, YEARS)
STORE_TABLES = (*DIMENSIONS, FACTS)

# Inputs.

FLAT_ROW_TYPES = dict(
    country=TEXT,
    total=MEASURE,
    air=MEASURE,
    sea=MEASURE,
    region=TEXT,
    continent=TEXT,
    year=YEAR,
)

FEED = Table(
    "arrival_feed", dict(row_id=ID, batch_id=ID, **FLAT_ROW_TYPES, sent_at=TIMESTAMP)
)
FEED_LINES = Table("feed_lines", dict(line_id=ID, file_name=TEXT, line_text=TEXT))
DIRECT_FACTS = Table("direct_facts", dict(row_id=ID, **FACTS.types, sent_at=TIMESTAMP))
YEAR_MOVES = Table(
    "year_moves",
    dict(move_id=ID, country_id=ID, old_year=YEAR, new_year=YEAR, sent_at=TIMESTAMP),
)
DELETE_REQUESTS = Table(
    "delete_requests",
    dict(
        request_id=ID,
        continent_id=ID,
        region_id=ID,
        country_id=ID,
        year=YEAR,
        sent_at=TIMESTAMP,
    ),
)
MEMBER_RENAMES = Table(
    "member_renames", dict(row_id=ID, relation=TEXT, member_id=ID, name=TEXT)
)
MEMBER_MOVES = Table(
    "member_moves", dict(row_id=ID, relation=TEXT, member_id=ID, parent_id=ID)
)
MEMBER_ENTRIES = Table(
    "member_entries",
    dict(
        row_id=ID, relation=TEXT, continent=TEXT, region=TEXT, country=TEXT, year=YEAR
    ),
)

# Quarantine and log tables, committed atomically with the change they describe.

_log_table = partial(Table, is_log=True)

REJECTED_ROWS = _log_table(
    "rejected_rows", dict(row_id=ID, **FLAT_ROW_TYPES, error=TEXT)
)
REJECTED_FACTS = _log_table(
    "rejected_facts", dict(row_id=ID, **FACTS.types, error=TEXT)
)
MALFORMED_LINES = _log_table("malformed_lines", FEED_LINES.types)
TOTAL_WARNINGS = _log_table(
    "total_warnings", dict(row_id=ID, total=MEASURE, computed_total=SUM)
)
BATCH_OUTCOMES = _log_table(
    "batch_outcomes",
    dict(
        batch_id=ID,
        n_rows=SUM,
        committed=FLAG,
        failed_row_id=ID,
        error=TEXT,
        loaded_total=SUM,
    ),
)
REJECTED_MOVES = _log_table(
    "refused_moves",
    dict(move_id=ID, country_id=ID, old_year=YEAR, new_year=YEAR, error=TEXT),
)
MOVED_FACTS = _log_table(
    "moved_facts", dict(country_id=ID, year=YEAR, original_year=YEAR, n_moves=SUM)
)
FACT_REVISIONS = _log_table(
    "fact_revisions",
    dict(row_id=ID, **FACTS.types, stored_air=MEASURE, stored_sea=MEASURE),
)
FACT_CORRECTIONS = _log_table(
    "fact_corrections",
    dict(
        country_id=ID,
        year=YEAR,
        air_change=SUM,
        sea_change=SUM,
        n_applied=SUM,
        n_refused=SUM,
    ),
)
STATEMENT_OUTCOMES = _log_table(
    "statement_outcomes",
    dict(position=SUM, kind=TEXT, statement_id=ID, sent_at=TIMESTAMP, error=TEXT),
)
RENAME_OUTCOMES = _log_table(
    "rename_outcomes", dict(**MEMBER_RENAMES.types, outcome=TEXT)
)
REPARENT_OUTCOMES = _log_table(
    "reparent_outcomes", dict(**MEMBER_MOVES.types, outcome=TEXT)
)
ENTRY_OUTCOMES = _log_table(
    "entry_outcomes", dict(**MEMBER_ENTRIES.types, outcome=TEXT)
)
MERGE_OUTCOMES = _log_table(
    "merge_outcomes", dict(country_id=ID, country=TEXT, keeper_id=ID, refused=FLAG)
)
CONFLICTING_YEARS = _log_table(
    "clashing_years", dict(keeper_id=ID, year=YEAR, n_facts=SUM)
)

# State that later statements depend on.

LAST_IDS = Table("last_ids", dict(relation=TEXT, last_id=ID))
STREAMED_ROWS = Table("streamed_rows", dict(stream=TEXT, row_id=ID))
FACT_SOURCES = Table(
    "fact_sources", dict(stream=TEXT, row_id=ID, country_id=ID, year=YEAR), by_year=True
)
FACT_VERSIONS = Table(
    "fact_versions",
    dict(country_id=ID, year=YEAR, sent_at=TIMESTAMP, row_id=ID),
    by_year=True,
)
COUNTED_KEYS = Table(
    "counted_keys",
    dict(continent=TEXT, region=TEXT, country=TEXT, year=YEAR),
    by_year=True,
)
STREAM_STATE_TABLES = (STREAMED_ROWS, FACT_SOURCES, FACT_VERSIONS, COUNTED_KEYS)

# Updated measures for existing facts: merged on read, and compacted when their year partition is next rewritten.
PENDING_REVISIONS = Table(
    "pending_revisions",
    dict(**FACT_VERSIONS.types, air=MEASURE, sea=MEASURE),
    by_year=True,
)
# Per-fact metadata. Fact key updates and deletes cascade to these tables.
FACT_METADATA_TABLES = (FACT_SOURCES, FACT_VERSIONS)
FACT_TABLES = (FACTS, PENDING_REVISIONS, *FACT_METADATA_TABLES)

# Derived tables.

FLAT_VIEW = Table("flat_view", {**FLAT_ROW_TYPES, "total": SUM})
SUMMARY = Table(
    "continent_summary",
    dict(year=YEAR, continent=TEXT, n_facts=SUM, air_total=SUM, sea_total=SUM),
)
REPORT = Table(
    "report", dict(year=YEAR, section=IntegerType(), label=TEXT, total=SUM, average=SUM)
)
DAILY_QUALITY = Table(
    "daily_quality",
    dict(sent_day=DateType(), verdict=TEXT, n_rows=SUM, n_wrong_total=SUM),
)
SEGMENTS = Table(
    "segments",
    dict(segment=IntegerType(), n_countries=SUM, air_share=REAL, log_size=REAL),
)
FORECAST_ERRORS = Table(
    "forecast_errors",
    dict(year=YEAR, n_countries=SUM, model_error=REAL, last_total_error=REAL),
)


@dataclass(frozen=True)
class HierarchyLevel:
    """One level of the geographic hierarchy. A member's name is unique only within its parent."""

    name: str
    table: Table
    parent: HierarchyLevel | None = None

    @property
    def id(self) -> str:
        return self.table.key[0]

    @property
    def lineage(self) -> list[HierarchyLevel]:
        """The levels from the root down to this one."""
        return [*self.parent.lineage, self] if self.parent else [self]

    @property
    def path(self) -> list[str]:
        """The name columns that together identify a member."""
        return [level.name for level in self.lineage]


CONTINENT = HierarchyLevel("continent", CONTINENTS)
REGION = HierarchyLevel("region", REGIONS, CONTINENT)
COUNTRY = HierarchyLevel("country", COUNTRIES, REGION)

FACT_KEY = list(FACTS.key)
FLAT_KEY = [*COUNTRY.path, "year"]
