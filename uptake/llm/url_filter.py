"""Allow or block URLs using explicit rules, falling back to keyword matching."""

import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.documents import iter_values, temp_column_names

# A single match on one of these terms flags a URL as adult content, piracy or fraud.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "carding",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "warez",
    "xxx",
)
# Weighted gambling, pharma, adult, tracking and spam terms that also occur on legitimate sites.
SOFT_TERMS = {
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "casino": 1.5,
    "jackpot": 1.5,
    "poker": 1.0,
    "slots": 1.0,
    "cialis": 1.5,
    "pharmacy": 1.0,
    "pills": 1.5,
    "viagra": 1.5,
    "adult": 1.5,
    "dating": 1.0,
    "escort": 1.5,
    "nude": 1.5,
    "sex": 1.5,
    "webcam": 0.5,
    "x": 0.5,
    "ads": 1.0,
    "banner": 0.5,
    "click": 0.5,
    "popup": 1.0,
    "track": 1.0,
    "backlinks": 1.5,
    "farm": 0.5,
    "payday": 1.5,
    "replica": 1.0,
    "spam": 1.5,
    "bonus": 0.5,
    "buy": 0.5,
    "cheap": 0.5,
    "free": 0.5,
    "hot": 0.5,
    "win": 0.5,
}


class UrlRule(NamedTuple):
    """Allows or blocks a host and its subdomains, for the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


class Vocabulary(NamedTuple):
    """Blocks on one strict term, or `min_soft_hits` distinct soft terms of enough total weight."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = SOFT_TERMS
    min_soft_hits: int = 2
    min_soft_weight: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Add each `url`'s `host`, `path`, matching `rule`, matched terms and `verdict`.

    The longest matching rule takes precedence, and block overrides allow for otherwise identical
    rules. If no rule matches, the vocabulary determines the verdict. A URL without `://` has an
    empty host and path, but is still searched for terms. A null URL is allowed. Rows are classified
    independently, without a shuffle. The rules are inlined in the query plan, so there should be
    hundreds rather than millions.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule has to allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)

    rule_column, terms_column = temp_column_names(pages, "fitting", "found")
    with_matches = pages.withColumns({"host": host, "path": path}).withColumns(
        {
            rule_column: _longest_matching_rule(rules),
            terms_column: _match_terms(url, vocabulary),
        }
    )
    rule = F.col(rule_column)
    terms = F.col(terms_column)
    is_flagged = (F.size(terms["strict"]) > 0) | (
        (F.size(terms["soft"]) >= vocabulary.min_soft_hits)
        & (terms["weight"] >= vocabulary.min_soft_weight)
    )
    return with_matches.withColumns(
        {
            "rule": rule["text"],
            "verdict": F.coalesce(
                rule["verdict"], F.when(is_flagged, "block").otherwise("allow")
            ),
            "strict_terms": terms["strict"],
            "soft_terms": terms["soft"],
            "soft_weight": terms["weight"],
        }
    ).drop(rule_column, terms_column)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        domain = rule.host.lower()
        host_matches = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        text = F.lit(domain + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(text.alias("text"), verdict.alias("verdict"))
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    no_rule = F.lit(None).cast("struct<text: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_rule)


def _match_terms(url: Column, vocabulary: Vocabulary) -> Column:
    """Return the distinct `strict` and `soft` terms in the decoded URL and the total soft `weight`.

    A term matches only if it has no adjacent letters, so `sex` does not match in `essex`.
    """
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {"strict": terms_type, "soft": terms_type, "weight": pa.float64()}
    )

    def find_terms(
        automaton: ahocorasick.Automaton, raw_url: str
    ) -> tuple[list, list, float]:
        text = f" {unquote(raw_url).lower()} "
        hits = {
            term
            for end, term in (automaton.iter(text) if automaton else ())
            if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
        }
        soft_hits = sorted(hits & weights.keys())
        return (
            sorted(hits & strict_terms),
            soft_hits,
            sum(weights[term] for term in soft_hits),
        )

    @F.arrow_udf("strict array<string>, soft array<string>, weight double")
    def url_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [find_terms(automaton, raw_url) for raw_url in iter_values(urls)],
                result_type,
            )

    return url_terms(url)
