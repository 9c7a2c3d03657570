"""Reject documents whose text statistics are outliers for their language and source."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm import mcd
from dimflow.llm.corpus import bind, text_or_empty
from dimflow.operators.joins import lookup
from dimflow.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
CUTOFF_QUANTILE = 0.9999
MIN_GROUP = 10

# Maps each feature expression (transformed to be roughly symmetric) to its minimum spread.
# The spreads reflect variation in typical prose, so very uniform sources do not reject minor deviations.
FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.06,
    "asin(sqrt(n_symbols / greatest(word_chars, 1)))": 0.04,
    "asin(sqrt(n_capitals / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_non_letters / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_dup_lines / greatest(n_lines, 1)))": 0.15,
    "asin(sqrt(n_repeat_words / greatest(n_words, 1)))": 0.15,
}

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
_CORPUS_GROUP = "corpus"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words; `n_capitals` and `n_non_letters` count subsets of them.
    `n_symbols` counts `# * $ % & | < >`. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts words covered by any 8-gram that occurs more than once.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(
                text, F.lit(rf"[^\p{{L}}\p{{M}}{_ASCII_WHITESPACE}]")
            ),
        }
        return F.struct(
            [count.cast("bigint").alias(name) for name, count in fields.items()]
        )

    def tokenize_and_count(text: Column) -> Column:
        words = F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        )
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_ASCII_WHITESPACE}]")
        )
        return bind(
            words,
            lambda words: bind(lines, lambda lines: build_counts(text, words, lines)),
        )

    return bind(text, tokenize_and_count)


def evaluate_quality(
    docs: DataFrame,
    cutoff_quantile: float = CUTOFF_QUANTILE,
    support: float = mcd.SUPPORT,
    min_group_size: int = MIN_GROUP,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics`, `base_failed`, `distance` and `kept` per (doc_id, text, lang, source) row.

    A document fails the base rules if it has fewer than 20 words or more than 30% repeated words. The rest are used
    to fit a robust estimate per language and source, and are `kept` unless their Mahalanobis `distance` exceeds the
    `cutoff_quantile` for normally distributed data. Groups with fewer than `min_group_size` passing documents fall
    back to the language-level estimate, or to the corpus-level estimate if the language is also too small.

    Null or empty text has no words and fails; long text is not truncated. A null language or source is a regular
    group value. Duplicate rows are all counted and returned, tied points share their weight, and ids are only
    passed through. Other columns are ignored, and empty input gives empty output.
    """
    group_keys = [
        _group_key("lang", "source").alias("origin"),
        _group_key("lang").alias("language"),
    ]
    stats = materialize(
        docs.select(
            "doc_id", *group_keys, text_statistics(text_or_empty()).alias("counts")
        )
    )
    points = stats.select("doc_id", "origin", "language", "counts.*").selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
        f"array({', '.join(FEATURES)}) AS vector",
    )
    min_spreads = list(FEATURES.values())
    valid_points = points.filter("NOT base_failed")
    groups = materialize(_select_reference_groups(valid_points, min_group_size))
    fits = mcd.fit_groups(
        materialize(_expand_group_members(valid_points, groups)), min_spreads, support
    )
    scored = mcd.with_distance(lookup(points, groups, ["origin"]), fits, min_spreads)

    cutoff = math.sqrt(mcd.chi_square_quantile(cutoff_quantile, len(min_spreads)))
    passes_checks = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return scored.withColumn("kept", passes_checks).drop(
        "origin", "language", "group", "vector", "n_points"
    )


def _group_key(*columns: str) -> Column:
    """Build a JSON group key. Null fields are included so a null source does not collide with the language-level key."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _select_reference_groups(points: DataFrame, min_group_size: int) -> DataFrame:
    """Map each `origin` to the most specific `group` with enough points: itself, its language, or else the corpus."""
    origin_counts = materialize(
        points.groupBy("origin", "language").agg(F.count("*").alias("n_origin"))
    )
    language_counts = origin_counts.groupBy("language").agg(
        F.sum("n_origin").alias("n_language")
    )
    eligible_groups = [
        F.when(F.col(f"n_{level}") >= min_group_size, F.col(level))
        for level in ("origin", "language")
    ]
    group = F.coalesce(*eligible_groups, F.lit(_CORPUS_GROUP)).alias("group")
    return lookup(origin_counts, language_counts, ["language"]).select("origin", group)


def _expand_group_members(points: DataFrame, groups: DataFrame) -> DataFrame:
    """Explode each point into one (`group`, `vector`) row per reference group it belongs to."""
    candidates = points.select(
        F.explode(F.array("origin", "language", F.lit(_CORPUS_GROUP))).alias("group"),
        "vector",
    )
    return lookup(candidates, groups.select("group").distinct(), ["group"], "left_semi")


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams. A hash check rules out most texts; the rest use an exact sort and compare."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    n_distinct = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    no_duplicates = (F.size(words) <= WINDOW_WORDS) | (
        n_distinct == F.size(words) - WINDOW_WORDS + 1
    )
    return F.when(no_duplicates, 0).otherwise(
        bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
