"""Operations that correct stored facts, mainly by moving them to other years.

Target years are registered, and years left empty stay registered. Only the fact table's own constraints
apply, so air arrivals may move to a year that a flat load would reject.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.errors import DUPLICATE_KEY, UNKNOWN_COUNTRY, ConstraintViolation
from dimflow.functions import rules
from dimflow.operators import timeline
from dimflow.operators.dimensions import register_years
from dimflow.operators.integrity import find_duplicate_keys
from dimflow.operators.joins import lookup, union_all
from dimflow.scratch import materialize
from dimflow.store import Change, Store, YearScope, follow
from dimflow.tables import FACT_KEY, FACTS, MOVED_FACTS, REJECTED_MOVES


def update_facts(
    store: Store, condition: Column, values: Mapping[str, int | Column | None]
) -> Change:
    """Update all facts matching `condition` with `values`, which may be literals or column expressions.

    Raises `ConstraintViolation` if any updated fact would violate a constraint. Keys are checked on the final
    state, so shifting every year by one is allowed.
    """
    matched = store.facts.filter(condition)
    values = {
        name: F.lit(value).cast(FACTS.types[name]) for name, value in values.items()
    }
    updated = matched.withColumns(values)
    scope = YearScope.named_by(matched.unionByName(updated), store.years)
    facts = (
        store.facts_within(scope)
        .filter(~condition.eqNullSafe(True))
        .unionByName(updated)
    )

    violations = [
        updated.withColumn("error", rules.first_violation(rules.FACT_RULES)).filter(
            "error IS NOT NULL"
        )
    ]
    if not values.keys().isdisjoint(FACT_KEY):
        violations.append(
            find_duplicate_keys(facts.filter("year > 0"), FACT_KEY).withColumn(
                "error", F.lit(DUPLICATE_KEY)
            )
        )
    if "country_id" in values:
        orphans = lookup(
            updated.dropna(),
            store.countries.select("country_id"),
            ["country_id"],
            "left_anti",
        )
        violations.append(orphans.withColumn("error", F.lit(UNKNOWN_COUNTRY)))
    if violation := union_all(violations).orderBy(FACT_KEY).first():
        raise ConstraintViolation(
            violation.error, f"country {violation.country_id}, year {violation.year}"
        )
    key_mapping = matched.withColumns(
        {f"new_{name}": values.get(name, F.col(name)) for name in FACT_KEY}
    )
    return register_years(store, updated).then(
        store.replace_facts(scope, facts, key_mapping)
    )


def move_facts(
    store: Store, condition: Column, new_year: int | Column | None
) -> Change:
    """Atomically move all facts matching `condition` to `new_year`."""
    return update_facts(store, condition, {"year": new_year})


def apply_moves(
    store: Store, moves: DataFrame, chunk_size: int = timeline.CHUNK_STEPS
) -> Change:
    """Apply a log of single-fact moves sequentially in `move_id` order, each to the result of the previous ones.

    Duplicate moves are applied once. A rejected move is logged with its reason and changes
    nothing. Every year that a fact moves to is registered, including intermediate years.
    """
    validated = materialize(validate_moves(moves).drop("sent_at"))
    steps = validated.filter("error IS NULL").withColumns(
        {"seq": F.col("move_id"), "year": F.col("new_year")}
    )
    affected_years = steps.select(F.explode(F.array("old_year", "year")).alias("year"))
    replay = timeline.replay_steps(
        store.facts_in_years_of(affected_years), steps, ["country_id"], chunk_size
    )

    key_mapping = replay.journeys.selectExpr(
        "country_id", "old_year AS year", "year AS new_year"
    )
    scope = YearScope.of(key_mapping)
    logs = {
        MOVED_FACTS: replay.journeys.withColumnRenamed("old_year", "original_year"),
        REJECTED_MOVES: union_all([validated, replay.steps]).filter(
            "error IS NOT NULL"
        ),
    }
    return (
        register_years(store, replay.steps.filter("applied"))
        .then(
            store.replace_facts(
                scope, follow(store.facts_within(scope), key_mapping), key_mapping
            )
        )
        .then(Change.append(logs))
    )


def validate_moves(moves: DataFrame) -> DataFrame:
    """Deduplicate `moves` and add an `error` column with the first store-independent rule violation, if any."""
    return moves.distinct().withColumn("error", rules.first_violation(rules.MOVE_RULES))
