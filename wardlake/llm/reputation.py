"""Estimate host reputation with hierarchical empirical Bayes, using only built-in Spark functions.

A site's bad-page rate has a beta prior centred on its registered domain's rate. Likewise, a domain's prior is
centred on its suffix's rate, and a suffix's on the crawl-wide rate. Each level's prior strength is estimated
from all its members. Counts are aggregated bottom-up and estimates are shrunk top-down, so a host with few or
no labelled pages mostly inherits its parents' estimates.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, sqrt

from wardlake.llm.urls import extract_domain_and_suffix, normalize_host
from wardlake.operators.lookup import Lookup
from wardlake.session import materialize_narrow

# Prior strength is a pseudo-count of pages. The default applies when a level has no siblings to compare.
LEAST_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
GREATEST_STRENGTH = 1_000.0

_LEVELS = ("crawl", "suffix", "domain", "site")


def compute_host_reputation(
    pages: DataFrame, confidence: float = 0.95, public_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Return the posterior mean ``bad_share`` and its ``lower_bound`` for each distinct ``host`` in ``pages``.

    ``pages`` has one row per page, with a boolean ``is_bad`` that is null for unlabelled pages. The bound is
    one-sided at ``confidence`` and uses the normal approximation to the posterior. If no page is labelled,
    every ``bad_share`` is 0.5.
    """
    host_counts = pages.groupBy("host").agg(
        count("is_bad").alias("pages"), count_if("is_bad").alias("bad")
    )
    domain, suffix = extract_domain_and_suffix(col("site"), public_suffixes)
    sites = host_counts.withColumn("site", normalize_host(col("host")))
    hosts = materialize_narrow(
        sites.withColumns({"domain": domain, "suffix": suffix, "crawl": lit("")})
    )

    effective_counts, levels = hosts, []
    sum_exprs = F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    for depth in range(len(_LEVELS), 1, -1):
        level_keys = _LEVELS[:depth]
        level_counts = materialize_narrow(
            effective_counts.groupBy(*level_keys).agg(*sum_exprs)
        )
        strength = _estimate_prior_strength(level_counts, level_keys[:-1])
        levels.append((level_keys, level_counts, strength))
        # Each member is one draw from its parent, so cap its effective sample size to stop it dominating siblings.
        discount = least(lit(1.0), (strength + 1) / (strength + col("pages")))
        effective_counts = level_counts.withColumns(
            {"pages": col("pages") * discount, "bad": col("bad") * discount}
        )

    crawl_counts = effective_counts.groupBy("crawl").agg(*sum_exprs)
    with_uniform_prior = crawl_counts.withColumns(
        {"mean": lit(0.5), "variance": lit(0.0)}
    )
    estimates = _compute_posterior(with_uniform_prior, _LEVELS[:1], strength=2.0)
    for level_keys, level_counts, strength in reversed(levels):
        estimates = _compute_posterior(
            Lookup(estimates).join(level_counts, level_keys[:-1]), level_keys, strength
        )

    lower_bound = col("mean") - NormalDist().inv_cdf(confidence) * sqrt("variance")
    return (
        Lookup(estimates)
        .join(hosts, _LEVELS)
        .select(
            "host",
            col("mean").alias("bad_share"),
            greatest(lower_bound, lit(0.0)).alias("lower_bound"),
        )
    )


def _estimate_prior_strength(
    level_counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the beta-binomial concentration from the overdispersion among siblings.

    Uses Kleinman's weighted method of moments. The weights saturate so that no single large member dominates.
    """
    page_count = col("pages")
    weight = page_count / (page_count + DEFAULT_STRENGTH)
    bad_share = col("bad") / page_count
    total_weight = F.sum(weight)
    mean = F.sum(weight * bad_share) / total_weight

    def expected_sum_of_squares(sample_size: Column) -> Column:
        return (
            mean
            * (1 - mean)
            * (
                F.sum(weight / sample_size)
                - F.sum(weight**2 / sample_size) / total_weight
            )
        )

    dispersion_by_parent = (
        level_counts.filter(page_count > 0)
        .groupBy(*parent_keys)
        .agg(
            (
                F.sum(weight * bad_share**2)
                - total_weight * mean**2
                - expected_sum_of_squares(page_count)
            ).alias("excess"),
            (
                expected_sum_of_squares(lit(1)) - expected_sum_of_squares(page_count)
            ).alias("most"),
        )
    )
    excess, max_excess = dispersion_by_parent.agg(
        F.sum("excess"), F.sum("most")
    ).first()
    if max_excess is None or max_excess < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, LEAST_STRENGTH), GREATEST_STRENGTH)
        if excess > 0
        else GREATEST_STRENGTH
    )


def _compute_posterior(
    level_counts: DataFrame, level_keys: Sequence[str], strength: float
) -> DataFrame:
    """Update the parent's ``mean`` with each member's counts, propagating its ``variance`` by the prior's weight."""
    posterior_strength = strength + col("pages")
    mean = (strength * col("mean") + col("bad")) / posterior_strength
    variance = mean * (1 - mean) / (posterior_strength + 1) + F.pow(
        strength / posterior_strength, 2
    ) * col("variance")
    return level_counts.select(
        *level_keys, mean.alias("mean"), variance.alias("variance")
    )
