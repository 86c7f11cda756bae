"""Tests for URL rules and the weighted vocabulary. The URLs are synthetic."""

import pytest

from tests.helpers import create_df, get_physical_plan
from tests.llm.corpora import (
    assert_matches_named_sql,
    assert_other_columns_intact,
    with_conflicting_columns,
)
from uptake.llm.queries import URL_RULES, url_verdicts
from uptake.llm.url_filter import UrlRule, Vocabulary, classify_urls
from uptake.sources.tables import read_table

# Maps each URL to its expected (matched rule, verdict).
CASES = {
    "https://WWW.Example.com/en/porn": ("www.example.com/en/", "allow"),
    "https://a.www.example.com/en/": ("www.example.com/en/", "allow"),
    "https://awww.example.com/en/1?q=/x#y": ("example.com/en/", "block"),
    "https://example.com/EN/": ("com/", "allow"),
    "https://myexample.com/en/": ("com/", "allow"),
    "https://example.com?/en/": (None, "allow"),
    "https://example.net:80/es/": (None, "allow"),
    "ftp://net/fr/://com/": ("net/fr/", "block"),
    "http://ÄB.example.org/%50orn": (None, "block"),
    "http://example.org/xxx2": (None, "block"),
    "http://essex.example.org/alphabet/xxxl/tracking": (None, "allow"),
    "http://casino.example.org/casino/casino": (None, "allow"),
    "http://casino-win.example.org/": (None, "block"),
    "http://example.org/free-hot-buy": (None, "allow"),
    "http://example.org/" + "a" * 200_000 + "/cheap_pills": (None, "block"),
    "warez": (None, "block"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def create_pages(spark, *urls):
    return create_df(spark, "page_id bigint, url string", *enumerate(urls))


def test_rule_precedence_word_boundaries_and_soft_term_threshold(spark):
    pages_df = create_pages(spark, *CASES)
    classified_df = classify_urls(
        with_conflicting_columns(pages_df.union(pages_df)), URL_RULES
    )
    rows = classified_df.collect()
    assert len(rows) == 2 * len(CASES)
    assert {row.url: (row.rule, row.verdict) for row in rows} == CASES
    assert_other_columns_intact(rows, replaced=["host"])
    assert_matches_named_sql(
        classify_urls(pages_df, URL_RULES), "fitting_url_rules", pages=pages_df
    )


def test_custom_vocabulary_counts_overlapping_terms(spark):
    vocabulary = Vocabulary(strict=[], soft={"Red": 1, "red-hat": 2, "hat": 4, "at": 8})
    [row] = classify_urls(
        create_pages(spark, "x://red-hat"), vocabulary=vocabulary
    ).collect()
    assert (row.soft_terms, row.soft_weight, row.verdict) == (
        ["hat", "red", "red-hat"],
        7,
        "block",
    )


def test_handles_conflicting_rules_empty_inputs_and_invalid_action(spark):
    rules = [UrlRule("block", "org"), UrlRule("allow", "org")]
    classified_df = classify_urls(
        create_pages(spark, "x://a.org/", "x://porn/"), rules, Vocabulary([], {})
    )
    assert [row.verdict for row in classified_df.orderBy("page_id").collect()] == [
        "block",
        "allow",
    ]
    assert classify_urls(create_pages(spark)).collect() == []
    with pytest.raises(ValueError, match="deny"):
        classify_urls(create_pages(spark), [UrlRule("deny", "org")])


def test_sample_matches_sql_without_reading_html_or_shuffling(spark, sample):
    classified_df = url_verdicts(spark, sample)
    plan = get_physical_plan(classified_df)
    assert (
        "html" not in plan and "Exchange" not in plan and plan.count("url_terms(") == 1
    )
    assert_matches_named_sql(
        classified_df, "fitting_url_rules", pages=read_table(spark, sample, "pages")
    )
