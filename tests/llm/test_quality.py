import re
from collections import Counter

import numpy as np
import pytest

from dimflow.llm import mcd, quality, queries, queries_sql
from tests.llm.support import (
    assert_matches_sql,
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_mcd_distances(points, regularization_std):
    """Compute reweighted MCD distances using concentration steps on the raw points from multiple random starts."""

    def fit(subset, support_fraction):
        consistency_factor = support_fraction / mcd.chi_square_cdf(
            mcd.chi_square_quantile(support_fraction, 3), 5
        )
        covariance = (
            consistency_factor * np.cov(subset.T, bias=True)
            + np.eye(3) * regularization_std**2
        )
        centered = points - subset.mean(axis=0)
        return np.linalg.det(covariance), (
            centered @ np.linalg.inv(covariance) * centered
        ).sum(axis=1)

    def run_concentration_steps(seed):
        subset = np.random.default_rng(seed).choice(points, 5)
        for _ in range(30):
            determinant, squared_distances = fit(subset, 0.75)
            subset = points[np.argsort(squared_distances)[: len(points) * 3 // 4]]
        return determinant, squared_distances

    _, squared_distances = min(
        map(run_concentration_steps, range(20)), key=lambda result: result[0]
    )
    return np.sqrt(
        fit(points[squared_distances <= mcd.chi_square_quantile(0.975, 3)], 0.975)[1]
    )


def test_chi_square_quantiles_match_published_values():
    assert [mcd.chi_square_quantile(0.975, dof) for dof in (1, 3, 6)] == pytest.approx(
        [5.024, 9.348, 14.449], abs=1e-3
    )


def test_mcd_is_robust_to_20_percent_outliers_and_matches_reference(spark):
    rng, groups = np.random.default_rng(0), {}
    for name, shift in [("a", 0), ("b", 40)]:
        groups[name] = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)) + shift
        groups[name][:100] = rng.normal(size=(100, 3)) + shift + 15
    rows = [
        (name, i, vector.tolist())
        for name, vectors in groups.items()
        for i, vector in enumerate(vectors)
    ]
    points_df = table(spark, rows, "group string, at int, vector array<double>")
    regularization_stds = [0.05] * 3
    distance_rows = (
        mcd.with_distance(
            points_df,
            mcd.fit_groups(points_df, regularization_stds),
            regularization_stds,
        )
        .orderBy("at")
        .collect()
    )

    for name, vectors in groups.items():
        distances = np.array(
            [row.distance for row in distance_rows if row.group == name]
        )
        assert distances == pytest.approx(
            reference_mcd_distances(vectors, 0.05), rel=0.05, abs=0.05
        )
        assert distances[:100].min() > 5 > distances[100:].max()


def test_detects_outliers_per_group_and_edge_case_counts_match_reference(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    # The low-quality text is synthetic.
    rejected = [
        make_tabular_text(0),
        generate_text(1, 80).upper(),
        None,
        "",
        " \n\t",
        generate_text(2, 19),
        "spam " * 50,
        generate_text(3, 12) * 4,
    ]
    rejected += [
        "a b c d e f g h",
        "x " * 9,
        "a\n\n \n \na\na\r\n\xa0\n\xa0\x0bb\x0c\N{EARTH GLOBE EUROPE-AFRICA} <#>",
    ]
    accepted = [(generate_text(seed, 60 + seed), None, None) for seed in range(40)] + [
        (generate_text(0, 100_000), None, None)
    ]
    accepted += [(make_tabular_text(seed), None, "tables") for seed in range(15)]
    accepted += [
        (
            f"{generate_text(4, 9)} {generate_text(5, 400)} {generate_text(4, 9)}",
            "xx",
            None,
        )
    ]
    rows = [(-1 - i, text, None, None) for i, text in enumerate(rejected)]
    rows += [(i, *doc) for i, doc in enumerate(accepted)]
    rows += [(None, generate_text(6, 20), "yy", "same")] * 12 + [
        (-100, make_tabular_text(0), "xx", None)
    ]

    quality_df = quality.evaluate_quality(
        with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    )
    expected = [
        (doc_id, *reference_counts(text or ""), (doc_id or 0) >= 0)
        for doc_id, text, _, _ in rows
    ]
    assert to_multiset(
        quality_df.select("doc_id", *COUNT_COLUMNS, "kept").collect()
    ) == to_multiset(expected)


def test_small_groups_fall_back_from_source_to_language_to_corpus(spark):
    # This synthetic low-quality text is typical for the "tables" language and an outlier elsewhere.
    def make_tabular_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    accepted = [(generate_text(seed, 80), "en", "large") for seed in range(80)]
    accepted += [
        (make_tabular_text(seed), "tables", f"source {seed // 3}") for seed in range(12)
    ]
    rejected = [(generate_text(0, 80), "tables", "stray")]
    for group_key in [("en", "rare"), ("en", None), ("xx", "rare"), (None, None)]:
        accepted += [(generate_text(seed, 80), *group_key) for seed in (100, 101)]
        rejected += [(make_tabular_text(102), *group_key)]
    rejected += [(make_tabular_text(seed), "en", "only junk") for seed in range(3)]

    docs_df = table(
        spark,
        [(doc_id, *doc) for doc_id, doc in enumerate(accepted + rejected)],
        DOCS_SCHEMA,
    )
    actual = (
        quality.evaluate_quality(docs_df)
        .select("doc_id", "base_failed", "kept")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, False, doc_id < len(accepted))
        for doc_id in range(len(accepted + rejected))
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(table(spark, [], DOCS_SCHEMA)).collect() == []


def test_sample_corpus_matches_reference_sql_and_quality_labels(spark, medium_dir):
    quality_df = queries.quality_outliers(spark, medium_dir)
    assert_matches_sql(
        quality_df.drop("kept", "distance"), queries_sql.TEXT_STATISTICS, medium_dir
    )
    accepted_by_id = dict(quality_df.select("doc_id", "kept").collect())
    labels = read_sample_rows(medium_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                accepted_by_id[doc_id]
                for doc_id, is_high_quality in labels
                if is_high_quality
            ]
        )
        > 0.93
    )
    assert (
        np.mean(
            [
                accepted_by_id[doc_id]
                for doc_id, is_high_quality in labels
                if not is_high_quality
            ]
        )
        < 0.2
    )
