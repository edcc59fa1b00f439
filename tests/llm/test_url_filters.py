"""Tests for URL rules: handwritten cases, the token index, and a brute-force comparison.

All URLs are synthetic.
"""

import random
import re

import pytest

from kindred.llm.queries import SITE_RULES
from kindred.llm.url_filters import (
    index_rules,
    apply_url_rules,
    pattern_rule,
    rule_table,
    site_rule,
)
from tests.helpers import make_df, rows
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
RULES = [*(site_rule(*rule) for rule in SITE_RULES), pattern_rule("block", "^casino^")]
LONG_PATH = "/b" * 100_000 + "/Casino"
CASES = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
    "x://COM/de/://y": ("com", "/de/://y", "com/de/", "block"),
    "http://É\n.com/de/\n": ("É\n.com", "/de/\n", "com/de/", "block"),
    "http://casino-win.com/fr/": ("casino-win.com", "/fr/", "com/fr/", "allow"),
    "http://casino-win.com/en/": ("casino-win.com", "/en/", None, "block"),
    "http://a.net/casinos#casino": ("a.net", "/casinos", None, "allow"),
    f"http://a.net{LONG_PATH}": ("a.net", LONG_PATH, None, "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filters(spark, pages, rules, **kwargs):
    pages_df = with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA))
    return rows(apply_url_rules(pages_df, rule_table(spark, rules), **kwargs))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    assert [
        row[1:5] for row in run_url_filters(spark, enumerate(CASES), RULES)
    ] == list(CASES.values())


def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    parts = ["ad", "Ads", "x", "7", ".", ".", "/", "-"]

    def generate_string(choices, max_parts):
        return "".join(rng.choices(choices, k=rng.randint(2, max_parts)))

    def find_longest_match(url):
        matches = [
            r.name for r in rules if re.search(r.regex.replace(r"\z", r"\Z"), url)
        ]
        return max(matches, key=lambda name: (len(name), name), default=None)

    templates = rng.choices(["{}", "||{}", "{}|"], k=300)
    rules = [
        pattern_rule("block", template.format(generate_string([*parts, "*", "^"], 5)))
        for template in templates
    ]
    urls = [
        generate_string(parts[:6], 4).lower() + "/" + generate_string(parts, 6)
        for _ in range(500)
    ]
    expected = list(map(find_longest_match, urls))
    pages = enumerate(f"http://{url}" for url in urls)
    assert [row[5] for row in run_url_filters(spark, pages, rules)] == expected


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = make_df(
        spark, [("org",)] * 3 + [("example",), ("en",), ("en",)], "token string"
    )
    rules = [
        site_rule("block", "example.org", "/en/1"),
        pattern_rule("block", "track*er"),
    ]
    index_df = index_rules(rule_table(spark, rules), tokens_df).select("name", "token")
    assert rows(index_df) == [("example.org/en/1", "example"), ("track*er", "")]


def test_tied_rules_duplicate_rows_and_null_ids(spark):
    rules = [
        site_rule("allow", "a.org"),
        site_rule("block", "a.org"),
        site_rule("block", "a.org"),
    ]
    pages = [
        (None, "http://a.org/"),
        (None, "http://b.org/"),
        *[(1, "http://a.org/")] * 2,
    ]
    assert [row[4] for row in run_url_filters(spark, pages, rules)] == [
        "block",
        "allow",
        "block",
        "block",
    ]


def test_empty_rules_and_empty_input(spark):
    [unmatched_row] = run_url_filters(spark, [(1, "a://b/")], [], default="block")
    assert unmatched_row == (1, "b", "/", None, "block", None)
    assert run_url_filters(spark, [], RULES) == []


def test_rejects_malformed_site_rule():
    with pytest.raises(ValueError, match="not a host and a path"):
        site_rule("block", "example.org", "es")
