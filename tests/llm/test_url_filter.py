"""Tests for site rules, pattern rules and their token index. All URLs are fictional."""

import random
import re

from lumagrade.llm.queries import URL_RULES
from lumagrade.llm.url_filter import apply_url_rules, build_rule_index

RULES_SCHEMA = "kind string, rule string, verdict string"
PAGES_SCHEMA = "url string, token string, verdict string"
CASES = [
    ("https://A.Com/x?q=/en/#f", "a.com", "/x", "com/", "allow"),
    ("http://com/", "com", "/", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.com:80/", "a.com:80", "/", None, "allow"),
    (
        "http://blog.example.com/en/1",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://blog.example.com/EN/1", "blog.example.com", "/EN/1", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://not-example.com/en/", "not-example.com", "/en/", "com/", "allow"),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("x://É\n.net/fr/\n://y", "É\n.net", "/fr/\n://y", "net/fr/", "block"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    ("http://a.org?u=http://b.net/es/", "a.org", "", None, "allow"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("http://CASINO.org/", "casino.org", "/", "^casino^", "block"),
    ("http://casinos.org/", "casinos.org", "/", None, "allow"),
    (
        "http://a.org/adult-education",
        "a.org",
        "/adult-education",
        "^adult^education^",
        "allow",
    ),
    (
        "http://a.org/" + "cheap/" * 50_000,
        "a.org",
        "/" + "cheap/" * 50_000,
        None,
        "allow",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_site_rule_takes_precedence_with_fallback_to_patterns(spark):
    pages_df = spark.createDataFrame(
        [(case[0], "extra", "stale") for case in CASES * 2], PAGES_SCHEMA
    )
    rules_df = spark.createDataFrame(
        [*URL_RULES, ("site", None, "block"), ("other", "org/", "block")], RULES_SCHEMA
    )
    verdicts_df = (
        apply_url_rules(pages_df, rules_df)
        .filter("token = 'extra'")
        .select("url", "host", "path", "rule", "verdict")
    )
    assert sorted(map(tuple, verdicts_df.collect()), key=str) == sorted(
        CASES * 2, key=str
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert {
        row.verdict
        for row in apply_url_rules(pages_df, rules_df.limit(0), "block").collect()
    } == {"block"}


def test_indexed_lookup_matches_brute_force(spark):
    def match_pattern(pattern, url):
        regex = (
            re.escape(pattern.strip("|"))
            .replace(r"\*", ".*")
            .replace(r"\^", "(?:^|$|[^a-z0-9])")
        )
        return re.search(
            "^" * pattern.startswith("|") + regex + "$" * pattern.endswith("|"),
            url.lower(),
        )

    def generate_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rng = random.Random(0)
    patterns = {
        generate_string("|", 0, 1)
        + generate_string("ab1/.+*^", 3, 7)
        + generate_string("|", 0, 1)
        for _ in range(300)
    }
    urls = {generate_string("aAb1/.+", 0, 9) for _ in range(500)}
    rules_df = spark.createDataFrame(
        [("pattern", pattern, "block") for pattern in patterns], RULES_SCHEMA
    )
    verdicts_df = apply_url_rules(
        spark.createDataFrame([(url, None, None) for url in urls], PAGES_SCHEMA),
        rules_df,
    )
    assert {row.url: row.rule for row in verdicts_df.collect()} == {
        url: max(
            (p for p in patterns if match_pattern(p, url)),
            key=lambda p: (len(p), p),
            default=None,
        )
        for url in urls
    }


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in "com com com shop shop en".split()], "token string"
    )
    rules = [
        ("site", "shop.com/en"),
        ("site", "shop.com/en/"),
        ("pattern", "en/com/*"),
        ("pattern", "en"),
    ]
    index_df = build_rule_index(
        spark.createDataFrame([(*rule, "block") for rule in rules], RULES_SCHEMA),
        tokens_df,
    )
    token_by_rule = {row.rule: row.token for row in index_df.collect()}
    assert token_by_rule == {
        "shop.com/en": "shop",
        "shop.com/en/": "en",
        "en/com/*": "com",
        "en": "",
    }
