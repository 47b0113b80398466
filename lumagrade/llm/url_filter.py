"""Allow or block URLs using any number of rules, evaluating only the regexes that could match.

A *token* is a run of ASCII letters and digits. Each rule is indexed by whichever of its complete tokens
occurs in the fewest URLs, and an equi-join on token finds the candidate rules for each URL. A fixed-size
Bloom filter drops tokens with no indexed rule before the shuffle.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from lumagrade.llm.corpus import stored
from lumagrade.operators.joins import lookup_join, bloom_prefilter

# Fallback join key for rules with no complete token. It is added to every URL's tokens.
_ANY_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the highest-priority matching ``rule``, its ``kind`` and the ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it up to ``?`` or ``#``. ``rules`` has the columns ``kind``, ``rule`` and ``verdict``:

    - A ``site`` rule, such as ``example.com/en/``, matches that path prefix on the host and its subdomains.
    - A ``pattern`` rule matches anywhere in the URL, ignoring case. ``*`` matches any text, ``^`` matches either
      end of the URL or a non-token character, and ``|`` anchors the pattern to the start or end.

    Site rules take precedence over patterns, then longer rules, then ``block`` over ``allow``. If no rule matches,
    the verdict is ``default``. A URL that is null or lacks ``://`` gets an empty host and path. Long URLs are not
    truncated. Every input row is preserved, including duplicates, and the new columns overwrite any with the same
    name. Rules with an unknown kind or a null field are ignored. Empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit("")).alias("url")
    urls = stored(pages.select(url).distinct())
    url_tokens = regexp_extract_all(_ascii_lower("url"), lit("[a-z0-9]+"), 0)
    tokens = urls.withColumn(
        "token", explode(array_union(url_tokens, lit([_ANY_TOKEN])))
    )

    rule_index = stored(build_rule_index(rules, tokens))
    candidates = bloom_prefilter(tokens, rule_index, "token").join(rule_index, "token")
    match_target = when(
        col("kind") == "site", concat(_extract_host(), _extract_path())
    ).otherwise(_ascii_lower("url"))
    top_rule = expr("max(struct(kind, length(rule), verdict, rule)) AS winner")
    best_matches = (
        candidates.filter(regexp_like(match_target, "regex"))
        .groupBy("url")
        .agg(top_rule)
    )

    keyed_pages = pages.drop("host", "path", "rule", "kind", "verdict").select(
        struct("*").alias("whole_row"), url
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    joined = lookup_join(keyed_pages, best_matches, "url", "left")
    return joined.select(
        "whole_row.*",
        _extract_host(),
        _extract_path(),
        "winner.rule",
        "winner.kind",
        verdict,
    )


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex``, keyed by the rule's ``token`` that is least frequent in ``tokens``."""
    key_columns = ["kind", "rule", "verdict"]
    valid_rules = (
        rules.select(*key_columns).dropna().filter("kind IN ('site', 'pattern')")
    )
    is_site = col("kind") == "site"
    has_path = col("rule").contains("/")
    # A token next to a wildcard or an unanchored end may match only part of a URL token.
    prefix = when(~is_site, "*")
    suffix = when(~is_site | has_path, "*")
    padded_rule = concat_ws("", prefix, _ascii_lower("rule"), suffix)
    complete_tokens = regexp_extract_all(
        padded_rule, lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    rule_tokens = valid_rules.withColumn(
        "token", explode_outer(complete_tokens)
    ).fillna({"token": _ANY_TOKEN})

    with_counts = lookup_join(
        rule_tokens,
        bloom_prefilter(tokens, rule_tokens, "token").groupBy("token").count(),
        "token",
        "left",
    )
    indexed_rules = with_counts.groupBy(*key_columns).agg(
        expr("min(struct(coalesce(count, 0), token)).token AS token")
    )
    return indexed_rules.withColumn(
        "regex", when(is_site, _site_regex()).otherwise(_pattern_regex())
    )


def _site_regex() -> Column:
    host, path = (regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2))
    return concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(_ascii_lower(host)),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )


def _pattern_regex() -> Column:
    """Build a pattern rule's regex, using atomic groups between wildcards to prevent catastrophic backtracking."""
    rule = col("rule")
    escaped = _escape_regex(regexp_replace(_ascii_lower(rule), r"\A\||\|\z", ""))
    with_separators = replace(escaped, lit(r"\^"), lit(r"(?:\A|\z|[^a-z0-9])"))
    atomic_groups = replace(with_separators, lit(r"\*"), lit(")(?>.*?"))
    start = when(~rule.startswith("|"), ".*?")
    end = when(rule.endswith("|"), r"\z")
    return concat_ws("", lit(r"(?s)\A(?>"), start, atomic_groups, end, lit(")"))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract("url", "://([^/?#]*)", 1)).alias("host")


def _extract_path() -> Column:
    return regexp_extract("url", "://[^/?#]*([^?#]*)", 1).alias("path")
