"""Row-level validation rules, defined as SQL predicates keyed by error code.

Rule sets are ordered: the first violation determines the row's error. A predicate that evaluates to
null is not a violation, so a missing value is reported as missing rather than out of range.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow import errors
from dimflow.functions.measures import TOTAL
from dimflow.tables import FACTS, FLAT_KEY

Rules = Mapping[str, str]

# Limits on flat rows: totals must fit in 32 bits, and air arrivals cannot predate powered flight.
MAX_TOTAL = 2147483647
FIRST_AIR_YEAR = 1903
# The maximum year supported by readers that store years as 32-bit integers.
MAX_YEAR = 2147483647

REQUIRED_FLAT_COLUMNS = [*FLAT_KEY, "air", "sea"]


def any_of(predicates: Iterable[str]) -> str:
    return " OR ".join(f"({predicate})" for predicate in predicates) or "false"


def any_null(columns: Iterable[str]) -> str:
    return any_of(f"{name} IS NULL" for name in columns)


# Rules for rows that identify their country by name.
FLAT_RULES: Rules = {
    errors.NEGATIVE_MEASURE: "air < 0 OR sea < 0",
    errors.TOTAL_OVERFLOW: f"{TOTAL} > {MAX_TOTAL}",
    errors.NON_POSITIVE_YEAR: "year < 1",
    errors.AIR_BEFORE_1903: f"year < {FIRST_AIR_YEAR} AND air != 0",
    errors.NULL_REQUIRED: any_null(REQUIRED_FLAT_COLUMNS),
}

# Rules for rows keyed by country id. Only the fact table's own constraints apply.
FACT_RULES: Rules = {
    errors.NON_POSITIVE_YEAR: FLAT_RULES[errors.NON_POSITIVE_YEAR],
    errors.NULL_REQUIRED: any_null(FACTS.columns),
    errors.NEGATIVE_MEASURE: FLAT_RULES[errors.NEGATIVE_MEASURE],
}

# Rules for moving a fact to another year.
MOVE_RULES: Rules = {
    errors.NO_SUCH_FACT: "country_id IS NULL OR old_year IS NULL OR old_year < 1",
    errors.NULL_REQUIRED: "new_year IS NULL",
    errors.NON_POSITIVE_YEAR: "new_year < 1",
    errors.SAME_YEAR: "new_year = old_year",
}


def with_max_year_rule(rules: Rules, max_year: int | None) -> Rules:
    """Return `rules` with a final rule that rejects years after `max_year`, if provided."""
    return (
        rules
        if max_year is None
        else {**rules, errors.YEAR_OUT_OF_RANGE: f"year > {max_year}"}
    )


def violates_any(rules: Rules, *codes: str) -> Column:
    """Return true for rows that violate any of the rules identified by `codes`."""
    return F.expr(any_of(rules[code] for code in codes))


def passes_rules(rules: Rules) -> Column:
    """Return true for valid rows. As a filter, it simplifies to a conjunction that is pushed down to the Parquet scan.

    The result is never null for the rule sets above, because each rejects nulls in every column it checks.
    """
    return ~violates_any(rules, *rules)


def first_violation(rules: Rules) -> Column:
    """Return the error code of the first violated rule, or null for a valid row."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{code}'" for code, predicate in rules.items()
    )
    return F.expr(f"CASE {cases} END")


def all_violations(rules: Rules) -> Column:
    """Return the error codes of all violated rules as an array."""
    return F.array_compact(
        F.array(*[F.when(violates_any(rules, code), code) for code in rules])
    )


def null_columns(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the `columns` that are null."""
    return F.concat_ws(",", *[F.when(F.isnull(name), name) for name in columns])


def total_mismatch() -> Column:
    """Check whether the source total differs from air plus sea. Returns false if any of the three is null."""
    return F.expr(f"(total != {TOTAL}) IS TRUE")


def total_warning() -> Column:
    """Flag total mismatches that trigger a load warning, excluding rows with negative or overflowing measures."""
    return total_mismatch() & ~violates_any(
        FLAT_RULES, errors.NEGATIVE_MEASURE, errors.TOTAL_OVERFLOW
    )
