"""Column expressions for parsing URLs and hostnames."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# Common second-level suffixes under country-code TLDs, such as "co.uk" and "com.br".
_COUNTRY_SUFFIX_PATTERN = r"\.(ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}\z"
_IP_ADDRESS_PATTERN = r"^(\d+(\.\d+){3}|\[.*\])\z"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, so that one site does not appear under multiple hostnames."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def get_domain_hierarchy(host: Column, max_labels: int) -> Column:
    """Return ``host`` and its parent domains, limited to those with at most ``max_labels`` labels, shortest first."""
    depths = sequence(lit(1), least(lit(max_labels), size(split(host, r"\."))))
    return transform(depths, lambda depth: _extract_last_labels(host, depth))


def extract_domain_and_suffix(
    host: Column, public_suffixes: Sequence[str] = ()
) -> tuple[Column, Column]:
    """Extract a normalized host's registered domain and public suffix.

    The suffix is the longest match among the TLD, a common two-label country suffix and ``public_suffixes``.
    An IP address is its own domain and has an empty suffix.
    """
    depths = {suffix.count(".") + 1 for suffix in public_suffixes}
    matched_depths = (
        when(substring_index(host, ".", -depth).isin(*public_suffixes), depth)
        for depth in depths
    )
    suffix_depth = greatest(
        lit(1), when(host.rlike(_COUNTRY_SUFFIX_PATTERN), 2), *matched_depths
    )
    is_ip_address = host.rlike(_IP_ADDRESS_PATTERN)
    return (
        when(is_ip_address, host).otherwise(
            _extract_last_labels(host, suffix_depth + 1)
        ),
        when(is_ip_address, "").otherwise(_extract_last_labels(host, suffix_depth)),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )


def _extract_last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)
