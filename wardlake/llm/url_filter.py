"""Allow or block URLs using explicit rules, falling back to host reputation.

Rules and reputation are resolved once per distinct host, so the pages themselves need only one join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    split,
    startswith,
    trim,
    try_divide,
    when,
)

from wardlake.llm.columns import create_literal_df
from wardlake.llm.reputation import compute_host_reputation
from wardlake.llm.urls import get_domain_hierarchy, extract_host, extract_path
from wardlake.operators.frames import compute_once, make_struct
from wardlake.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"

# URL keywords that indicate gambling, adult, drug and advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Matches scripts, styles, comments, tags and character references. Unclosed markup matches to the end of the page.
_HTML_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^>]*+(>|\z)|&#?\w++;"
)


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a rule table (``host``, ``path``, ``verdict``) from a mapping such as ``{"example.org/forum/": "block"}``."""
    if unknown := set(verdicts.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(unknown)}")
    parts = ((*rule.partition("/"), verdict) for rule, verdict in verdicts.items())
    rules = [
        {"host": host, "path": slash + path, "verdict": verdict}
        for host, slash, path, verdict in parts
    ]
    return create_literal_df(spark, rules, "host string, path string, verdict string")


def label_pages(
    pages: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
    spam_words: Sequence[str] = SPAM_WORDS,
    max_symbol_share: float = 0.1,
) -> DataFrame:
    """Generate heuristic labels (``url``, ``is_bad``) for a crawl without manual labels.

    A page is bad if its URL contains a spam word, or if more than ``max_symbol_share`` of its text consists of
    symbols that are rare in prose. Any other page with null or empty text gets a null label. Individual
    labels may be noisy, since only their per-host rates are used.
    """
    raw_pages = pages.select(
        col(url_column).cast("string").alias("url"),
        col(html_column).cast("string").alias("html"),
    )
    texts = compute_once(
        raw_pages, text=regexp_replace("html", _HTML_MARKUP_PATTERN, "")
    )
    symbol_share = try_divide(
        regexp_count("text", lit(r"[!#$%*+=@^_|~]")), length(trim("text"))
    )
    url_words = split(lower(coalesce("url", lit(""))), "[^a-z]+")
    is_spam = arrays_overlap(url_words, lit(list(spam_words)).cast("array<string>"))
    return texts.select(
        "url", (is_spam | (symbol_share > max_symbol_share)).alias("is_bad")
    )


def classify_urls(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``bad_share`` and ``lower_bound``.

    A rule (``host``, ``path``, ``verdict``) matches pages on its host and all subdomains by path prefix.
    The longest rule takes precedence; ties go to blocking rules, then to the last in sort order.
    If no rule matches, a page is blocked if ``url_labels`` (``url``, ``is_bad``) show at the given
    ``confidence`` level that more than ``max_bad_share`` of its host's pages are bad.

    A URL that is null or has no host gets an empty host and is blocked. Rules containing nulls are ignored.
    Duplicate pages are preserved, and duplicate labels are all counted. Other columns are not read.
    """
    url = col(url_column)
    parsed_urls = pages.select(
        col(id_column).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    labelled = url_labels.select(
        extract_host(col("url")).alias("host"), col("is_bad").cast("boolean")
    )
    hosts = compute_host_reputation(
        labelled.union(parsed_urls.select("host", lit(None))),
        confidence,
        public_suffixes,
    )

    best_rule = array_max(
        F.filter("rules", lambda rule: startswith("path", rule["path"]))
    )
    is_bad = (col("lower_bound") > max_bad_share) | (col("host") == "")
    return (
        Lookup(_with_host_rules(hosts, rules))
        .join(parsed_urls, ["host"])
        .withColumn("best", best_rule)
        .select(
            col("id").alias(id_column),
            "host",
            "path",
            col("best.name").alias("rule"),
            coalesce("best.verdict", when(is_bad, BLOCK).otherwise(ALLOW)).alias(
                "verdict"
            ),
            "bad_share",
            "lower_bound",
        )
    )


def _with_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add an array of the ``rules`` for each host and its parent domains. Scales to any number of rules."""
    rule_lookup = Lookup(
        rules.select("host", "path", "verdict")
        .dropna()
        .select(lower("host").alias("name"), _ranked_rule()),
        labels=F.max(size(split("name", r"\."))),
    )
    domains = hosts.withColumn(
        "name",
        explode(get_domain_hierarchy(col("host"), rule_lookup.figures["labels"] or 1)),
    )
    return (
        rule_lookup.join(domains, ["name"], "left")
        .groupBy(*hosts.columns)
        .agg(collect_set("rule").alias("rules"))
    )


def _ranked_rule() -> Column:
    name = concat("host", "path")
    return make_struct(
        length=length(name), verdict=col("verdict"), name=name, path=col("path")
    ).alias("rule")
