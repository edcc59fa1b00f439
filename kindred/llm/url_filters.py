"""URL filtering with allow and block rules, using an inverted index on each rule's rarest token.

A token is a run of ASCII letters and digits. A rule can only match URLs that contain all of its
literal tokens, so it is indexed by just one: the token that occurs in the fewest URLs. URLs are
joined to candidate rules by token, and only those rules' regular expressions are evaluated. Rules
are stored in a DataFrame, so they scale to blocklists of any size.

A rule is matched against the URL without its scheme and fragment, and with its host lower-cased.
"""

import re
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    struct,
    translate,
    when,
)

from kindred.runtime import broadcast_if_small, force_shuffle_join

RULE_SCHEMA = (
    "name string, kind string, verdict string, regex string, tokens array<string>"
)
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
WILDCARDS = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\z)"}
# Added to every URL's tokens, and used as the index key for rules with no literal token.
MATCH_ALL_TOKEN = ""
# Keywords that indicate gambling, adult, pharmaceutical, spam and advertising URLs.
BLOCKED_WORDS = (
    "ads adserver adult bets betting casino pills poker porn spam viagra xxx".split()
)

Verdict = Literal["allow", "block"]


class Rule(NamedTuple):
    """A row of the rule table."""

    name: str
    kind: str
    verdict: Verdict
    regex: str
    tokens: list[str]


def site_rule(verdict: Verdict, host: str, path: str = "/") -> Rule:
    """Build a rule matching URLs on a host or its subdomains whose path starts with ``path``."""
    if not host or re.search("[/?#]", host) or not re.fullmatch("(/[^?#]*)?", path):
        raise ValueError(f"{host!r} and {path!r} are not a host and a path.")
    name = host.encode().lower().decode() + path
    regex = HOST_OR_SUBDOMAIN + re.escape(name) + ("" if path else r"(?:[/?]|\z)")
    return Rule(
        name, "site", verdict, regex, _extract_literal_tokens(f"{host}/{path}*")
    )


def pattern_rule(verdict: Verdict, pattern: str) -> Rule:
    """Build a rule from an Adblock-style pattern, ignoring ASCII case.

    ``*`` matches anything, and ``^`` matches either end of the URL or one non-token character. A
    leading ``||`` anchors the pattern to the start of the host or one of its labels, and a trailing
    ``|`` anchors it to the end.
    """
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = pattern.removeprefix("||").removesuffix("|")
    body_regex = "".join(
        WILDCARDS.get(character) or re.escape(character) for character in body
    )
    regex = (
        "(?is)" + HOST_OR_SUBDOMAIN * host_anchored + body_regex + r"\z" * end_anchored
    )
    tokens = _extract_literal_tokens(
        "*" * (not host_anchored) + body + "*" * (not end_anchored)
    )
    return Rule(pattern, "pattern", verdict, regex, tokens)


def blocked_word_rules() -> list[Rule]:
    """Build rules that block URLs containing any of the ``BLOCKED_WORDS``."""
    return [pattern_rule("block", f"^{word}^") for word in BLOCKED_WORDS]


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert rules to a DataFrame that can be stored or applied."""
    return spark.createDataFrame(list(rules), RULE_SCHEMA)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: Verdict = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` per input row.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise, the
    longest matching pattern applies and is reported in ``pattern``. If nothing matches, the verdict
    is ``default``. Ties in length go to block rules, then to the name that sorts last.

    The host follows the first ``://``. URLs that are null or lack it get an empty host and path.
    URLs are matched in full, regardless of length. Null and duplicate ids pass through, and other
    columns are ignored.
    """
    urls = _parse_urls(pages)
    url_tokens = urls.select(
        "page_id", "address", explode(_tokenize_url(col("address"))).alias("token")
    )
    matches = url_tokens.join(index_rules(rules, url_tokens), "token").filter(
        rlike("address", "regex")
    )
    priority = struct(
        (col("kind") == "site").alias("is_site"), length("name"), "verdict", "name"
    )
    best_matches = (
        matches.groupBy("page_id", "address")
        .agg(F.max(priority))
        .toDF("id", "matched", "best")
    )
    join_condition = col("page_id").eqNullSafe(col("id")) & (
        col("address") == col("matched")
    )
    return urls.join(force_shuffle_join(best_matches), join_condition, "left").select(
        "page_id",
        "host",
        "path",
        when(col("best.is_site"), col("best.name")).alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
        when(~col("best.is_site"), col("best.name")).alias("pattern"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its join key, ``token``: its least frequent token in ``url_tokens``."""
    fields = ["name", "kind", "verdict", "regex"]
    rule_tokens = rules.select(*fields, explode_outer("tokens").alias("token"))
    rule_tokens = rule_tokens.fillna(MATCH_ALL_TOKEN, ["token"])
    matched_tokens = url_tokens.join(
        broadcast_if_small(rule_tokens.select("token").distinct()), "token"
    )
    with_counts = rule_tokens.join(
        force_shuffle_join(matched_tokens.groupBy("token").count()), "token", "left"
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    return broadcast_if_small(
        with_counts.groupBy(*fields).agg(rarest_token.alias("token"))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", n) for n in (1, 2, 3)
    )
    host = translate(host, UPPER_CASE, UPPER_CASE.lower())
    parts = pages.select(
        "page_id", host.alias("host"), path.alias("path"), query.alias("query")
    )
    return parts.selectExpr(
        "page_id", "host", "path", "concat(host, path, query) AS address"
    )


def _tokenize_url(address: Column) -> Column:
    normalised = lower(regexp_replace(address, "[^A-Za-z0-9]+", " "))
    return array_union(split(normalised, " "), array(lit(MATCH_ALL_TOKEN)))


def _extract_literal_tokens(pattern: str) -> list[str]:
    """Return the pattern's tokens, skipping any next to a ``*`` since it could extend them."""
    candidates = re.findall("[A-Za-z0-9*]+", pattern)
    return [token.lower() for token in candidates if "*" not in token]
