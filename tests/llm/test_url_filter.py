"""Tests for URL rule matching and for reputation scores based on host, domain and suffix labels."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wardlake.llm import reputation
from wardlake.llm.queries import url_verdicts
from wardlake.llm.recipe import URL_RULES
from wardlake.llm.url_filter import classify_urls, label_pages, build_rule_table
from wardlake.llm.urls import extract_domain_and_suffix, normalize_host
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

PAGE_SCHEMA = "page_id bigint, url string"
OUTCOME_SCHEMA = "url string, is_bad boolean"


def reference_rule_match(url: str | None) -> tuple:
    """Return the URL's host, path and longest matching rule."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def matches_rule(rule: str) -> bool:
        rule_host, slash, rule_path = rule.partition("/")
        return f".{host}".endswith(f".{rule_host}") and path.startswith(
            slash + rule_path
        )

    return host, path, max(filter(matches_rule, URL_RULES), key=len, default=None)


def make_host_outcomes(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
def test_rules_match_reference_on_edge_case_urls(spark, session_settings):
    hosts = [
        "net",
        "a.NET",
        "example.net",
        "x.Example.net",
        "myexample.net",
        "example.net:80",
        "É.org",
        "",
        ".net",
    ]
    hosts += ["example.com", "planet", "u:p@example.com", "a\n.org", "example.net."]
    paths = [
        "",
        "/",
        "/en/",
        "/en",
        "/EN/1",
        "/de/x?q=/",
        "/fr/#/",
        "?/en/",
        "#://a.net/",
        "/en/" + "x" * 100_000,
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        *(f"HTTP://{host}{path}" for host in hosts for path in paths),
    ]
    rows = [*enumerate(urls), (7, urls[7]), (None, urls[5]), *[(999, urls[30])] * 50]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA)
    ).withColumn("host", lit(1))
    with settings(spark, session_settings):
        actual = collect_sorted_rows(
            classify_urls(
                pages_df,
                create_small_dataframe(spark, [], OUTCOME_SCHEMA),
                build_rule_table(spark, URL_RULES),
            )
        )
    assert [row[:4] for row in actual] == sort_rows(
        (page_id, *reference_rule_match(url)) for page_id, url in rows
    )
    assert all(
        verdict == URL_RULES.get(rule, "allow" if host else "block")
        for _, host, _, rule, verdict, *_ in actual
    )


def score_hosts(spark, hosts, extra_outcomes: list[tuple]) -> dict:
    """Return verdict rows by host, given labels for ten good domains, a bad domain, a bad suffix and any extras."""
    outcomes = [
        outcome
        for n in range(30)
        for outcome in make_host_outcomes(f"h{n % 3}.fine{n // 3}.com", 1, 19)
    ]
    outcomes += [
        outcome
        for n in range(8)
        for outcome in make_host_outcomes(f"h{n}.farm.com", 19, 1)
    ]
    outcomes += [
        outcome
        for n in range(20)
        for outcome in make_host_outcomes(f"junk{n}.zz", 9, 1)
    ]
    labelled_df = create_small_dataframe(
        spark,
        [*outcomes, *extra_outcomes, (None, True), ("http://new.org/", None)],
        OUTCOME_SCHEMA,
    )
    pages_df = create_small_dataframe(
        spark, [(n, f"https://{host}") for n, host in enumerate(hosts)], PAGE_SCHEMA
    )
    rows = classify_urls(
        pages_df, labelled_df, build_rule_table(spark, {"pardoned.farm.com": "allow"})
    ).collect()
    assert all(0 <= row.lower_bound < row.bad_share < 1 for row in rows)
    return {row.host: row for row in rows}


def test_unlabelled_host_falls_back_to_domain_and_suffix_reputation(spark):
    expected = {
        "new.farm.com": "block",
        "pardoned.farm.com": "allow",
        "new.fine1.com": "allow",
        "new.org": "allow",
    }
    rows = score_hosts(spark, [*expected, "new.zz", "new.com"], [])
    assert {host: rows[host].verdict for host in expected} == expected
    assert (
        rows["new.com"].bad_share
        < 0.3
        < rows["new.org"].bad_share
        < 0.7
        < rows["new.zz"].bad_share
    )


def test_host_labels_outweigh_prior_given_enough_pages(spark):
    extra_outcomes = make_host_outcomes(
        "hacked.fine1.com", 3_000, 100
    ) + make_host_outcomes("unlucky.fine2.com", 1, 0)
    expected = {
        "h0.farm.com": "block",
        "user@h0.farm.com.:8080": "block",
        "decent.farm.com": "allow",
        "hacked.fine1.com": "block",
        "h0.fine1.com": "allow",
        "new.fine1.com": "allow",
        "unlucky.fine2.com": "allow",
    }
    rows = score_hosts(
        spark, expected, extra_outcomes + make_host_outcomes("decent.farm.com", 2, 60)
    )
    assert {host: row.verdict for host, row in rows.items()} == expected


@pytest.mark.parametrize("strength", [3, 30])
def test_estimator_recovers_prior_strength(spark, strength):
    rng = np.random.default_rng(strength)
    page_counts = rng.integers(1, 80, 3_000)
    bad_counts = rng.binomial(
        page_counts, rng.beta(0.3 * strength, 0.7 * strength, len(page_counts))
    )
    rows = [
        (random.Random(n).randrange(5), *counts)
        for n, counts in enumerate(np.c_[page_counts, bad_counts].tolist())
    ]
    counts_df = create_small_dataframe(
        spark, rows, "parent int, pages bigint, bad bigint"
    )
    assert reputation._estimate_prior_strength(counts_df, ["parent"]) == pytest.approx(
        strength, rel=0.2
    )


def test_extracts_domain_for_any_suffix_length(spark):
    expected = [
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("a.b.shop.com.", "shop.com", "com"),
        ("localhost", "localhost", "localhost"),
        ("www.me.blogs.example.org", "me.blogs.example.org", "blogs.example.org"),
    ]
    hosts_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "host string"
    )
    assert (
        collect_sorted_rows(
            hosts_df.select(
                "host",
                *extract_domain_and_suffix(
                    normalize_host(col("host")), ["blogs.example.org"]
                ),
            )
        )
        == expected
    )


def test_labels_pages_by_url_and_visible_text(spark):
    pages = [
        (
            "http://a.org/roads",
            "<script>a=b||c*d</script><p class=x>Plain words &#35; here.</p>",
            False,
        ),
        ("http://b.org/", "<p>BUY!! NOW!! $$$</p>", True),
        ("http://best-casino.org/", None, True),
        ("http://c.org/", "<p> </p>", None),
        (None, None, None),
    ]
    labelled_df = label_pages(
        create_small_dataframe(
            spark, [page[:2] for page in pages], "url string, html string"
        )
    )
    assert collect_sorted_rows(labelled_df) == sort_rows(
        (url, is_bad) for url, _, is_bad in pages
    )


def test_empty_input_produces_no_verdicts(spark):
    pages_df = create_small_dataframe(spark, [], f"{PAGE_SCHEMA}, html string")
    assert (
        classify_urls(
            pages_df, label_pages(pages_df), build_rule_table(spark, {})
        ).count()
        == 0
    )


def test_query_applies_rules_without_python_udfs(spark, tables):
    result_df = url_verdicts(spark, tables)
    expected = (
        (page.page_id, *reference_rule_match(page.url))
        for page in load(spark, tables, "pages").collect()
    )
    assert [row[:4] for row in collect_sorted_rows(result_df)] == sort_rows(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
