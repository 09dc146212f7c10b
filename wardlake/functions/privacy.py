"""Generalize patient quasi-identifiers for de-identification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    lit,
    pmod,
    substring,
    trim,
    when,
    xxhash64,
    year,
)

from wardlake.functions.dates import utc_date
from wardlake.functions.numbers import round_down
from wardlake.functions.parsing import read_date
from wardlake.functions.text import is_full_match

ZIP_PREFIX_LENGTH = 3
BIRTH_BUCKET_YEARS = 5

# Earlier birth years would reveal an age over 89, so the strict profile groups them into this bucket.
OLDEST_BUCKET = 1935

# Three-digit ZIP prefixes with a population of 20,000 or fewer, per the HHS de-identification guidance.
RESTRICTED_ZIP_PREFIXES = (
    "036",
    "059",
    "063",
    "102",
    "203",
    "556",
    "692",
    "790",
    "821",
    "823",
    "830",
    "831",
    "878",
    "879",
    "884",
    "890",
    "893",
)

MAX_SHIFT_DAYS = 365


def zip_prefix(zip_text: Column | str) -> Column:
    """Return the first three characters of a ZIP code, without validation."""
    return substring(zip_text, 1, ZIP_PREFIX_LENGTH)


def valid_zip_prefix(zip_text: Column | str) -> Column:
    """Return the first three digits of a ZIP or ZIP+4 code, or null if it is malformed."""
    value = trim(zip_text)
    return when(is_full_match(value, r"\d{5}(?:-\d{4})?"), zip_prefix(value))


def populous_zip_prefix(zip_text: Column | str) -> Column:
    """Return :func:`valid_zip_prefix`, masking low-population prefixes as ``000``."""
    prefix = valid_zip_prefix(zip_text)
    return when(prefix.isin(*RESTRICTED_ZIP_PREFIXES), "000").otherwise(prefix)


def birth_year_bucket(birthdate_text: Column | str) -> Column:
    """Return the start year of the five-year birth bucket, or null if the date cannot be parsed."""
    return round_down(year(read_date(birthdate_text)), BIRTH_BUCKET_YEARS)


def shift_date(timestamp: Column | str, secret: Column | str) -> Column:
    """Shift the UTC date of ``timestamp`` back by 1 to 365 days. The offset is deterministic per ``secret``."""
    return date_sub(
        utc_date(timestamp),
        (pmod(xxhash64(secret), lit(MAX_SHIFT_DAYS)) + 1).cast("int"),
    )
