"""String matching and normalization helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, rlike, trim, when

# A lowercase UUID: hex digits in groups of 8-4-4-4-12.
UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
UUID_LENGTH = 36


def is_full_match(text: Column | str, pattern: str) -> Column:
    r"""Return whether ``text`` fully matches ``pattern``. Uses ``\z`` because ``$`` allows a trailing newline."""
    return rlike(text, lit(rf"^(?:{pattern})\z"))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``."""
    return lower(trim(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def quoted_name(name: str) -> str:
    """Quote a column name, table name or path as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
