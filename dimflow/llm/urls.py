"""Allow or block pages by their URL: explicit host and path rules first, then a weighted vocabulary."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.arrays import struct_array
from dimflow.llm.corpus import ascii_lower, text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# A single match on one of these terms flags an adult, gambling, pharmacy spam or piracy site.
STRICT_TERMS = (
    "porn",
    "porno",
    "pornography",
    "xxx",
    "hentai",
    "camgirl",
    "livesex",
    "sexcam",
    "onlinecasino",
    "online-casino",
    "freespins",
    "free-spins",
    "buy-viagra",
    "buy-cialis",
    "warez",
)
# Terms that only block in combination, weighted 1 for a strong signal and 0.5 for a supporting signal.
SOFT_TERMS = {
    "adult": 1.0,
    "sex": 1.0,
    "sexy": 1.0,
    "nude": 1.0,
    "erotic": 1.0,
    "escort": 1.0,
    "fetish": 1.0,
    "casino": 1.0,
    "poker": 1.0,
    "slots": 1.0,
    "jackpot": 1.0,
    "betting": 1.0,
    "roulette": 1.0,
    "bet": 1.0,
    "wager": 1.0,
    "gamble": 1.0,
    "gambling": 1.0,
    "bookie": 1.0,
    "bookmaker": 1.0,
    "sportsbook": 1.0,
    "blackjack": 1.0,
    "baccarat": 1.0,
    "bingo": 1.0,
    "lotto": 1.0,
    "lottery": 1.0,
    "sweepstake": 1.0,
    "spam": 1.0,
    "spammer": 1.0,
    "backlink": 1.0,
    "clickbait": 1.0,
    "adware": 1.0,
    "popunder": 1.0,
    "pills": 1.0,
    "viagra": 1.0,
    "cialis": 1.0,
    "payday": 1.0,
    "replica": 1.0,
    "torrent": 1.0,
    "keygen": 1.0,
    "cracked": 1.0,
    "ads": 1.0,
    "x": 0.5,
    "hot": 0.5,
    "webcam": 0.5,
    "dating": 0.5,
    "win": 0.5,
    "bonus": 0.5,
    "cheap": 0.5,
    "free": 0.5,
    "loan": 0.5,
    "click": 0.5,
    "track": 0.5,
    "odds": 0.5,
    "spin": 0.5,
    "prize": 0.5,
    "payout": 0.5,
    "cash": 0.5,
    "farm": 0.5,
    "bulk": 0.5,
}


class Rule(NamedTuple):
    """An allow or block rule for `host` and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any strict term, or by at least `min_soft_terms` distinct soft terms with a total
    weight of at least `min_soft_weight`. A term and its regular plural count as one term.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Add `host`, `path`, the applied `rule`, the matched terms and the `verdict` for each row's `url`.

    The host runs from the first `://` to a `/`, `?` or `#`, with ASCII letters lowercased, and the path from there
    to a `?` or `#`. Both are empty for a null URL or one without `://`. The longest matching rule takes precedence,
    and block rules win ties. If no rule matches, the full URL is checked against the vocabulary; a null or empty
    URL matches no terms and is allowed.

    Rows are classified independently, so duplicates do not affect the result and empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule either allows or blocks; found {sorted(invalid_verdicts)}."
        )
    url, url_pattern = text_or_empty("url"), "://([^/?#]*)([^?#]*)"
    pages = with_struct_fields(pages, _find_terms(url, vocabulary)).withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, url_pattern, 1)),
            "path": F.regexp_extract(url, url_pattern, 2),
        }
    )
    is_blocked = (F.size("strict_terms") > 0) | (
        (F.size("soft_terms") >= vocabulary.min_soft_terms)
        & (F.col("soft_weight") >= vocabulary.min_soft_weight)
    )

    def make_decision(rule: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_exprs = [
        F.when(
            _matches_rule(rule),
            make_decision(rule.host + rule.path, F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
        )
    ]
    return with_struct_fields(
        pages,
        F.coalesce(
            *rule_exprs, make_decision(None, F.when(is_blocked, BLOCK).otherwise(ALLOW))
        ),
    )


def pluralize(term: str) -> str:
    """Return the regular English plural of a lowercase term."""
    if term.endswith(("s", "x", "z", "ch", "sh")):
        return f"{term}es"
    return re.sub("(?<=[^aeiou])y$", "ie", term) + "s"


def _matches_rule(rule: Rule) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    return dotted_host.endswith(ascii_lower(F.lit(f".{rule.host}"))) & F.col(
        "path"
    ).startswith(rule.path)


def _find_terms(url: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of the distinct strict and soft terms in a URL and the total weight of the soft terms."""
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    @F.arrow_udf(
        "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    )
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_terms = _build_term_matcher(strict_terms | weights.keys())
        list_type = pa.list_(pa.string())
        for urls in batches:
            matches = [
                match_terms(unquote(raw_url).lower()) for raw_url in urls.to_pylist()
            ]
            soft_matches = [sorted(terms - strict_terms) for terms in matches]
            yield struct_array(
                strict_terms=pa.array(
                    [sorted(terms & strict_terms) for terms in matches], list_type
                ),
                soft_terms=pa.array(soft_matches, list_type),
                soft_weight=pa.array(
                    [sum(map(weights.get, terms)) for terms in soft_matches],
                    pa.float64(),
                ),
            )

    return find_terms(url)


def _build_term_matcher(terms: set[str]) -> Callable[[str], set[str]]:
    """Build a single-pass Aho-Corasick matcher that ignores matches directly preceded or followed by a letter."""
    automaton = ahocorasick.Automaton()
    term_by_form = {pluralize(term): term for term in sorted(terms)} | {
        term: term for term in terms
    }
    for form, term in term_by_form.items():
        automaton.add_word(form, (term, len(form)))
    automaton.make_automaton()

    def match_terms(text: str) -> set[str]:
        text = f" {text} "
        matches = automaton.iter(text, 1, len(text) - 1) if len(automaton) else ()
        return {
            term
            for end, (term, length) in matches
            if not (text[end - length].isalpha() or text[end + 1].isalpha())
        }

    return match_terms
