"""All URLs in these tests are synthetic."""

import pytest

from dimflow.llm import queries, queries_sql, urls
from tests.llm.support import (
    assert_matches_sql,
    to_multiset,
    table,
    with_conflicting_columns,
)


def run_url_filter(spark, page_urls, *options):
    pages_df = table(
        spark, [(None, url) for url in page_urls], "page_id bigint, url string"
    )
    return urls.classify_urls(with_conflicting_columns(pages_df), *options)


def test_longest_rule_matching_host_and_path_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/porn", "example.org", "/ES/porn", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://É.example.org:80/es/", "É.example.org:80", "/es/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    classified_df = run_url_filter(
        spark, [case[0] for case in cases], queries.URL_RULES
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == to_multiset(cases)


def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(spark):
    verdicts = {
        "http://a.example/XXX1": "block",
        "http://a.example/?q=p%6Frn": "block",
        "http://a.example/" + "a/" * 300_000 + "warez": "block",
        "http://casino-win.example/": "block",
        "http://casino.example/casino/casino": "allow",
        "http://free.example/cheap": "allow",
        "http://essex.example/adulthood/maxxxi/éporn": "allow",
    }
    assert (
        dict(run_url_filter(spark, verdicts).select("url", "verdict").collect())
        == verdicts
    )


def test_blocks_gambling_and_spam_hosts_and_allows_benign_lookalikes(spark):
    blocked_hosts = [
        "free-bets",
        "free-bet",
        "www.spam-farm",
        "casinos-bonuses",
        "cheap-backlinks",
        "win-lotteries",
    ]
    allowed_hosts = [
        "free-range-farms",
        "alphabets-free",
        "hot-wines",
        "spam-filter",
        "adult-classes-for-adults",
    ]
    verdicts = {
        f"https://{host}.example/": "block" if host in blocked_hosts else "allow"
        for host in blocked_hosts + allowed_hosts
    }
    assert (
        dict(run_url_filter(spark, verdicts).select("url", "verdict").collect())
        == verdicts
    )


def test_blocks_on_tie_handles_empty_input_and_rejects_invalid_rule(spark):
    rules = [urls.Rule("allow", "a.example"), urls.Rule("block", "A.example")]
    assert (
        run_url_filter(spark, ["http://a.example"], rules, urls.Vocabulary((), {}))
        .first()
        .verdict
        == "block"
    )
    assert run_url_filter(spark, []).collect() == []
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [urls.Rule("maybe", "a.example")])


def test_sample_pages_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), queries_sql.URL_VERDICTS, medium_dir
    )
