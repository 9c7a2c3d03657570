"""Operations that load rows into the store. Every row is validated before anything is written.

A unique, non-null `row_id` defines the arrival order. Inserted facts keep the
`row_id` of their source row, for callers that want to log it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.errors import UNKNOWN_COUNTRY, ConstraintViolation
from dimflow.functions import rules
from dimflow.operators import validation
from dimflow.operators.deleting import delete_members
from dimflow.operators.dimensions import register_country_paths, register_years
from dimflow.operators.joins import lookup, union_all
from dimflow.operators.matching import (
    prune_store_for_feed,
    prune_store_by_ids,
    match_by_id,
    match_rows,
    resolve_country_paths,
    deduplicate_facts,
)
from dimflow.operators.numbering import with_row_id
from dimflow.operators.parsing import MALFORMED, PARSED, parse_lines
from dimflow.scratch import materialize
from dimflow.store import Change, Store, YearScope
from dimflow.tables import (
    FACT_KEY,
    FACT_REVISIONS,
    FACT_VERSIONS,
    FACTS,
    FLAT_ROW_TYPES,
    MALFORMED_LINES,
    PENDING_REVISIONS,
    REJECTED_FACTS,
    REJECTED_ROWS,
    TOTAL_WARNINGS,
    YEARS,
)
from dimflow.versions import get_latest_versions


def load_flat(
    store: Store, feed: DataFrame, strict: bool = False, last_year: int | None = None
) -> Change:
    """Normalize flat rows into dimension members, years and facts.

    Rejected rows create nothing and are quarantined with their first error. With `strict`, the
    first rejected row fails the whole load instead. Years after `last_year`, if given, are also rejected.
    """
    feed = with_row_id(feed)
    row_rules = rules.with_max_year_rule(rules.FLAT_RULES, last_year)
    valid = feed.filter(rules.passes_rules(row_rules)).select("row_id", *FLAT_ROW_TYPES)
    pruned_store = prune_store_for_feed(store, valid)
    # The first valid row of a new country is always accepted, so ids can be assigned before the duplicate key check.
    member_change, countries = register_country_paths(
        store, resolve_country_paths(pruned_store, valid)
    )
    facts, rejected = validation.split_rows(pruned_store, feed, countries, row_rules)
    if strict:
        rejected = _require_no_rejects(rejected)

    appends = {
        FACTS: facts,
        REJECTED_ROWS: rejected,
        TOTAL_WARNINGS: validation.total_warnings(feed),
    }
    return member_change.then(register_years(store, facts)).then(Change.append(appends))


def load_csv(store: Store, lines: DataFrame) -> Change:
    """Load raw CSV lines as flat rows, using `line_id` as the `row_id`. Malformed lines are quarantined."""
    is_malformed = F.col("status") == MALFORMED
    parsed = materialize(
        parse_lines(lines).withColumn(
            "line_text", F.when(is_malformed, F.col("line_text"))
        )
    )
    feed = parsed.filter(F.col("status") == PARSED).select(
        F.col("line_id").alias("row_id"), *FLAT_ROW_TYPES
    )
    return Change.append({MALFORMED_LINES: parsed.filter(is_malformed)}).then(
        load_flat(store, feed)
    )


def append_facts(store: Store, rows: DataFrame, strict: bool = False) -> Change:
    """Append rows that already have a country id, and register the years of the accepted rows."""
    facts, rejected = validation.split_facts(store, with_row_id(rows))
    if strict:
        rejected = _require_no_rejects(rejected)

    return register_years(store, facts).then(
        Change.append({FACTS: facts, REJECTED_FACTS: rejected})
    )


def upsert_flat(store: Store, feed: DataFrame) -> Change:
    """Upsert flat rows: the latest valid row for each key replaces any stored fact.

    Every inserted or updated fact is logged with its previous measures.
    """
    feed = with_row_id(feed)
    valid = validation.valid_rows(feed).select("row_id", *FLAT_ROW_TYPES)
    pruned_store = prune_store_for_feed(store, valid)
    member_change, countries = register_country_paths(
        store, resolve_country_paths(pruned_store, valid)
    )
    latest = match_rows(
        valid, countries, pruned_store.facts, last_row_id=F.max("row_id")
    ).filter("row_id <=> last_row_id")
    changed = latest.filter("NOT is_stored OR air != stored_air OR sea != stored_sea")
    revisions = deduplicate_facts(
        materialize(changed.select(*FACT_REVISIONS.columns, "is_stored", "is_repeated"))
    )

    validated = feed.withColumn("error", rules.first_violation(rules.FLAT_RULES))
    logs = {
        FACT_REVISIONS: revisions,
        REJECTED_ROWS: validated.filter("error IS NOT NULL"),
        TOTAL_WARNINGS: validation.total_warnings(feed),
    }
    return (
        member_change.then(register_years(store, revisions))
        .then(merge_facts(store, revisions, replacing=revisions.filter("is_stored")))
        .then(Change.append(logs))
    )


def upsert_facts(store: Store, rows: DataFrame) -> Change:
    """Upsert id-keyed rows by source timestamp, regardless of arrival order.

    The valid row with the latest `sent_at` is kept for each key; nulls sort earliest and the highest `row_id`
    breaks ties. Applied versions are tracked, so a late-arriving older version never overwrites a newer one.
    Only the years in `rows` are read, and nothing is rewritten: new measures for stored facts are
    appended as pending revisions.
    """
    pruned_store = prune_store_by_ids(
        store, rows.filter(rules.passes_rules(rules.FACT_RULES)), [FACTS, FACT_VERSIONS]
    )
    flagged = lookup(
        rows,
        pruned_store.countries.selectExpr("country_id", "true AS is_known"),
        ["country_id"],
    )
    validated = flagged.withColumn(
        "error",
        rules.first_violation(
            {**rules.FACT_RULES, UNKNOWN_COUNTRY: "is_known IS NULL"}
        ),
    )

    # An applied version takes precedence on a tie, so replaying it is a no-op.
    applied = pruned_store[FACT_VERSIONS].withColumn("is_applied", F.lit(True))
    incoming = PENDING_REVISIONS.conform(validated.filter("error IS NULL")).withColumn(
        "is_applied", F.lit(False)
    )
    revisions = materialize(
        match_by_id(
            pruned_store,
            get_latest_versions(union_all([applied, incoming])).filter(
                "NOT is_applied"
            ),
        )
    )
    appends = {
        FACTS: revisions.filter("NOT is_stored"),
        PENDING_REVISIONS: revisions.filter("is_stored"),
        FACT_VERSIONS: revisions,
        REJECTED_FACTS: validated.filter("error IS NOT NULL"),
    }
    return register_years(store, revisions).then(Change.append(appends))


def restate_years(store: Store, years: DataFrame, feed: DataFrame) -> Change:
    """Delete `years` and their facts, then reload them from `feed`. Other years are unaffected."""
    years = materialize(years.select("year").dropna().distinct())
    deletion = delete_members(store, {YEARS: years})
    rows = lookup(feed, years, ["year"], "left_semi")
    return deletion.then(load_flat(store.after(deletion), rows))


def merge_facts(store: Store, facts: DataFrame, replacing: DataFrame) -> Change:
    """Merge `facts` into the store, rewriting only the years of the keys in `replacing`."""
    scope = YearScope.of(replacing)
    unchanged = store.facts_within(scope).join(
        replacing.select(FACT_KEY), FACT_KEY, "left_anti"
    )
    return store.replace_facts(scope, unchanged.unionByName(FACTS.conform(facts)))


def _require_no_rejects(rejected: DataFrame) -> DataFrame:
    if first_reject := rejected.orderBy("row_id").first():
        raise ConstraintViolation(first_reject.error, f"row {first_reject.row_id}")
    return rejected.limit(0)
