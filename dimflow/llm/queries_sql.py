"""DuckDB reference SQL that tests compare against, for the results in `queries` that can be expressed in SQL."""

from dimflow.llm.queries import URL_RULES
from dimflow.llm.urls import SOFT_TERMS, STRICT_TERMS, pluralize

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
linked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER equal > 1 AS revisits, min(page_id) OVER equal AS original
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to, true AS intact
FROM linked
"""

TEXT_STATISTICS = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
parts AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)
        AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
),
repeated AS (SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + range) AS n FROM repeated, range(8) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def _matched_terms_sql(terms: list[str]) -> str:
    hits = (
        rf"if(regexp_matches(plain, '(^|\PL)({term}|{pluralize(term)})(\PL|$)'), '{term}', NULL)"
        for term in terms
    )
    return f"list_filter([{', '.join(hits)}], lambda term: term IS NOT NULL)"


URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
parts AS (
    SELECT page_id, coalesce(url, '') AS address, lower(url_decode(address)) AS plain,
           translate(regexp_extract(address, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
ruled AS (
    SELECT *, rule_host || rule_path AS rule, {_matched_terms_sql(sorted(STRICT_TERMS))} AS strict_terms,
           {_matched_terms_sql(sorted(SOFT_TERMS))} AS soft_terms
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
),
weighed AS (SELECT *, list_sum(list_transform(soft_terms, lambda term: (MAP {SOFT_TERMS})[term])) AS weight FROM ruled)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(len(strict_terms) > 0 OR len(soft_terms) > 1 AND weight >= 1.5, 'block', 'allow'))
           AS verdict,
       strict_terms, soft_terms
FROM weighed
"""
