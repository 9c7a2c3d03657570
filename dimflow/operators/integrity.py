"""Audit a store's declared constraints, for tables that were modified outside the loaders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.measures import sums
from dimflow.functions.rules import any_null, any_of
from dimflow.operators.joins import lookup, union_all
from dimflow.store import Store
from dimflow.tables import COUNTRY, STORE_TABLES, SUM, TEXT, YEARS, Table

VIOLATION_COLUMNS = (
    "null_rows",
    "range_rows",
    "repeated_key_rows",
    "repeated_name_rows",
    "orphan_rows",
)
MIN_VALUES = {"year": 1, "air": 0, "sea": 0}


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys shared by two or more rows, with their count in `n_rows`. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter("n_rows > 1")


def missing_parents(store: Store) -> DataFrame:
    """Return each foreign key value missing from its parent table, with the number of rows that reference it."""

    def find_orphan_keys(table: Table, parent: Table) -> DataFrame:
        (key,) = parent.key
        key_counts = (
            store[table]
            .dropna(subset=key)
            .groupBy(key)
            .agg(F.count("*").alias("n_rows"))
        )
        return key_counts.join(store[parent], key, "left_anti").select(
            _relation_column(table),
            F.lit(parent.name).alias("parent"),
            F.col(key).alias("missing_key"),
            "n_rows",
        )

    return union_all(
        find_orphan_keys(table, parent)
        for table in STORE_TABLES
        for parent in table.parents
    )


def audit(store: Store) -> DataFrame:
    """Return one row per table, counting the rows that violate each type of constraint.

    The checks are independent, so a row can count toward several. Every occurrence of a duplicate is counted.
    """
    results = []
    for table in STORE_TABLES:
        checks = [_count_row_violations(store, table)]
        for key, name in [
            (table.key, "repeated_key_rows"),
            (table.natural_key, "repeated_name_rows"),
        ]:
            if key:
                checks.append(
                    find_duplicate_keys(store[table], key).select(
                        F.col("n_rows").alias(name)
                    )
                )
        results += [check.select(_relation_column(table), "*") for check in checks]
    return (
        union_all(results).groupBy("relation").agg(*sums("n_rows", *VIOLATION_COLUMNS))
    )


def _count_row_violations(store: Store, table: Table) -> DataFrame:
    df, orphan_conditions = store[table], []
    for parent in table.parents:
        (key,) = parent.key
        exists_col = f"in_{parent.name}"
        df = lookup(
            df,
            store[parent].select(key).distinct().withColumn(exists_col, F.lit(True)),
            [key],
        )
        orphan_conditions.append(f"{key} IS NOT NULL AND {exists_col} IS NULL")

    range_conditions = [
        f"{name} < {min_value}"
        for name, min_value in MIN_VALUES.items()
        if name in table.columns
    ]
    return df.selectExpr(
        "count(*) AS n_rows",
        f"count_if({any_null(table.columns)}) AS null_rows",
        f"count_if({any_of(range_conditions)}) AS range_rows",
        f"count_if({any_of(orphan_conditions)}) AS orphan_rows",
    )


def control_totals(store: Store) -> DataFrame:
    """Return per-table control totals for reconciling data before and after a copy."""

    def compute_totals(table: Table) -> DataFrame:
        first_column = table.columns[0]
        measures = {
            f"{name}_total": F.col(name)
            for name in ("air", "sea")
            if name in table.columns
        }
        measures.update(
            {
                "name_bytes": F.octet_length(name)
                for name in COUNTRY.path
                if name in table.columns
            }
        )
        totals = store[table].agg(
            F.count("*").alias("n_rows"),
            F.min(first_column).alias("min_key"),
            F.max(first_column).alias("max_key"),
            *[
                F.sum(measures.get(name, F.lit(None).cast(SUM))).alias(name)
                for name in ("name_bytes", "air_total", "sea_total")
            ],
        )
        return totals.select(_relation_column(table), "*")

    return union_all(map(compute_totals, STORE_TABLES))


def unused_members(store: Store) -> DataFrame:
    """Return members that no fact references, directly or indirectly, with their number of direct children."""
    years = store.years.join(store.facts.select("year").distinct(), "year", "left_anti")
    unused = [
        years.select(
            _relation_column(YEARS),
            F.col("year").alias("member_id"),
            F.lit(None).cast(TEXT).alias("name"),
            F.lit(0).alias("n_children"),
        )
    ]

    usage = store.facts.select("country_id").distinct()
    usage = usage.withColumns(
        {"is_used": F.lit(True), "n_children": F.lit(0).cast(SUM)}
    )
    for level in reversed(COUNTRY.lineage):
        members = (
            store[level.table]
            .join(usage, level.id, "left")
            .fillna({"is_used": False, "n_children": 0})
        )
        member_cols = [
            F.col(level.id).alias("member_id"),
            F.col(level.name).alias("name"),
        ]
        unused.append(
            members.filter("NOT is_used").select(
                _relation_column(level.table), *member_cols, "n_children"
            )
        )
        if level.parent:
            usage = members.groupBy(level.parent.id).agg(
                F.bool_or("is_used").alias("is_used"), F.count("*").alias("n_children")
            )
    return union_all(unused)


def _relation_column(table: Table) -> Column:
    return F.lit(table.name).alias("relation")
