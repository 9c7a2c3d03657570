from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from dimflow.plans import insights
from dimflow.tables import FEED
from tests.sequential import SequentialStore
from tests.support import read_tables, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir):
    return {
        "sample": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


@pytest.fixture(scope="module")
def tables(folder):
    return read_tables(folder)


@pytest.fixture(scope="module")
def feed_keys(tables):
    return [
        (continent, region, country, year)
        for _, _, country, _, _, _, region, continent, year, _ in tables[FEED]
    ]


def test_distinct_counts_are_within_five_percent(spark, folder, feed_keys):
    keys = [key for key in feed_keys if None not in key]
    n_rows, n_countries = [
        Counter((key[3], key[0]) for key in keys_to_count)
        for keys_to_count in (keys, set(keys))
    ]
    actual = collect_sorted_rows(insights.approx_distinct_countries(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*group_key, count) for group_key, count in n_rows.items()
    )
    for year, continent, _, estimate in actual:
        assert estimate == pytest.approx(n_countries[year, continent], rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder, tables):
    totals = defaultdict(list)
    for (continent, _, _, year), measures in SequentialStore(tables).facts.items():
        totals[year, continent].append(sum(measures))
    actual = collect_sorted_rows(insights.approx_arrival_quantiles(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*group_key, len(values)) for group_key, values in totals.items()
    )
    for year, continent, n, *estimates in actual:
        values, tolerance = sorted(totals[year, continent]), 0.005 * n + 1
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - q * n) <= tolerance for rank in ranks)


def test_frequent_countries_include_all_heavy_hitters_and_exclude_rare_ones(
    spark, folder, feed_keys
):
    counts = Counter(key[:3] for key in feed_keys if None not in key[:3])
    n = counts.total()
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            insights.approx_frequent_countries(spark, folder)
        )
    }
    assert {
        country_key for country_key, count in counts.items() if count >= 0.01 * n
    } <= set(actual)
    for country_key, (estimate, n_total) in actual.items():
        assert (
            counts[country_key] >= 0.005 * n
            and abs(estimate - counts[country_key]) <= 0.0025 * n
            and n_total == n
        )
