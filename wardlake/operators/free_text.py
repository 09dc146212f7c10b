"""Finding, counting and redacting a patient's own identifiers in the ``description`` of clinical rows.

Dropping the identifier columns is not enough, because staff also type names and numbers into free text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardlake.functions.text import normalize_text
from wardlake.operators.frames import compute_once, make_struct, union_all
from wardlake.operators.key_set import KeySet
from wardlake.operators.phi_scan import IDENTIFIER_PATTERNS
from wardlake.operators.skew import HotKeys, never_broadcast, salted_join
from wardlake.schemas import DIRECT_IDENTIFIERS
from wardlake.session import materialize, materialize_with_metrics

# The patient columns checked for leaks; ``name`` is the first name followed by the last name.
PATIENT_IDENTIFIER_KINDS = ("ssn", "drivers", "address", "birthdate", "name")

# Redaction covers all direct identifiers. Short ones also occur inside harmless words and numbers,
# so they are matched only as whole words.
REDACTED_KINDS = (*DIRECT_IDENTIFIERS, "name")
_WHOLE_WORD_KINDS = (
    "prefix",
    "first",
    "middle",
    "last",
    "suffix",
    "maiden",
    "lat",
    "lon",
)

# Ids with up to this many distinct records are matched by a linear scan of their values; the rest use a join.
MAX_LISTED_RECORDS = 20

MASK = "[***]"

# Matches an email address even after the patient's name within it has been masked.
_EMAIL_PATTERN_TEMPLATE = r"(?:\G|(?<![A-Za-z0-9._-])(?<!{0}))(?:[A-Za-z0-9._-]|{0})++@(?:[A-Za-z0-9-]|{0})++\.[A-Za-z]+"
_ANY_IDENTIFIER_PATTERN = "|".join(
    {
        **IDENTIFIER_PATTERNS,
        "email": _EMAIL_PATTERN_TEMPLATE.format(re.escape(MASK)),
    }.values()
)


def count_identifier_leaks(
    patients: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows whose description contains an identifier of their own patient, by kind."""
    descriptions = union_all(
        df.select(lit(name).alias("table_name"), "patient", "description")
        for name, df in tables.items()
    )
    return (
        with_identifier_matches(descriptions.dropna(), patients)
        .select(
            "table_name", "patient", explode(array_distinct("found.kind")).alias("kind")
        )
        .groupBy("table_name", "patient", "kind")
        .agg(count("*").alias("leaking_rows"))
    )


def redact_descriptions(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Mask the patient's direct identifiers and any text matching an identifier pattern; add a ``redacted`` flag.

    Name parts and coordinates are masked only as whole words. All other text is preserved.
    """
    original = col("description")
    matches = col("found")
    # Descending order puts a value before any of its prefixes, so the longest match is masked.
    patterns = sort_array(
        transform(
            matches, lambda match: struct(match["value"], _redaction_pattern(match))
        ),
        asc=False,
    )
    regex = concat(lit("(?iu)"), array_join(patterns["pattern"], "|"))
    values_masked = when(
        size(matches) > 0, regexp_replace(original, regex, lit(MASK))
    ).otherwise(original)
    masked = regexp_replace(values_masked, _ANY_IDENTIFIER_PATTERN, MASK)
    return (
        compute_once(
            with_identifier_matches(rows, patients, REDACTED_KINDS), _masked=masked
        )
        .withColumns(
            {
                "description": col("_masked"),
                "redacted": ~col("_masked").eqNullSafe(original),
            }
        )
        .select(*rows.columns, "redacted")
    )


def _redaction_pattern(identifier: Column) -> Column:
    escaped = regexp_replace(identifier["value"], r"\p{Punct}", r"\\$0")
    # The dotted capital I is the only letter that lower-cases to two code points.
    any_case = replace(escaped, lit("İ".lower()), lit(f"(?:{'İ'.lower()}|İ)"))
    whole_word = concat(lit(r"(?<![\p{L}\p{N}])"), any_case, lit(r"(?![\p{L}\p{N}])"))
    return (
        when(identifier["kind"].isin(*_WHOLE_WORD_KINDS), whole_word)
        .otherwise(any_case)
        .alias("pattern")
    )


def with_identifier_matches(
    rows: DataFrame,
    patients: DataFrame,
    kinds: Sequence[str] = PATIENT_IDENTIFIER_KINDS,
) -> DataFrame:
    """Add ``found``: the kind and lower-case value of each identifier of the ``patient`` in the description.

    The array is empty or null if nothing matches. Matching ignores case and a value's leading and trailing spaces.
    """
    named_patients = patients.dropna(subset="id").withColumn(
        "name", concat("first", lit(" "), "last")
    )
    identifiers = array(
        *(make_struct(kind=lit(kind), value=normalize_text(kind)) for kind in kinds)
    )
    records = named_patients.select(
        col("id").alias("patient"), identifiers.alias("values")
    )

    record_counts = records.groupBy("patient").agg(
        count_distinct(xxhash64("values")).alias("records")
    )
    shared_ids = KeySet(
        record_counts.filter(col("records") > MAX_LISTED_RECORDS).select("patient")
    )
    hot_keys = HotKeys.find(rows, ["patient"])
    scanned = _match_by_value_scan(
        shared_ids.others(rows), shared_ids.others(records), hot_keys
    )
    if not shared_ids.count:
        return scanned
    return scanned.unionByName(
        _match_by_substring_lookup(
            shared_ids.matching(rows), shared_ids.matching(records), hot_keys
        )
    )


def _match_by_value_scan(
    rows: DataFrame, records: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Match identifiers for ids with few records by scanning each description for each of its patient's values."""

    def occurs_in_text(identifier: Column) -> Column:
        return (identifier["value"] != "") & col("_text").contains(identifier["value"])

    values_by_patient = records.groupBy("patient").agg(
        flatten(collect_set("values")).alias("_values")
    )
    joined = salted_join(
        rows, never_broadcast(values_by_patient), ["patient"], "left", hot_keys
    )
    lowercased = compute_once(joined, _text=lower("description"))
    return lowercased.select(
        *rows.columns, F.filter("_values", occurs_in_text).alias("found")
    )


def _match_by_substring_lookup(
    rows: DataFrame, records: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Match identifiers for ids shared by many people, where comparing every text with every value is too slow.

    Every substring with the same length as one of the id's values is looked up among those values, so the cost
    scales with the number of distinct texts rather than the number of values. Texts are cast to binary
    because bytes can be sliced without scanning the string.
    """
    content = col("content")
    length = col("length")
    text_key = ["patient", "_digest"]
    values = (
        records.select("patient", inline("values"))
        .filter(col("value") != "")
        .distinct()
    )
    identifiers = materialize(values.withColumn("piece", col("value").cast("binary")))
    lengths = identifiers.groupBy("patient").agg(
        collect_set(octet_length("value")).alias("lengths")
    )
    hashed_rows = rows.withColumn("_digest", sha2("description", 256))
    distinct_texts = hashed_rows.select(
        *text_key, lower("description").cast("binary").alias("content")
    ).distinct()
    substrings = (
        salted_join(distinct_texts, never_broadcast(lengths), ["patient"], hot=hot_keys)
        .withColumn("length", explode("lengths"))
        .filter(length <= octet_length(content))
        .withColumn(
            "start", explode(sequence(lit(1), octet_length(content) - length + 1))
        )
        .select(*text_key, substring(content, col("start"), length).alias("piece"))
    )
    join_key = ["patient", "piece"]
    matches, metrics = materialize_with_metrics(
        KeySet(identifiers.select(*join_key)).matching(substrings).distinct()
    )
    matches_by_text = (
        salted_join(
            matches,
            never_broadcast(identifiers),
            join_key,
            hot=HotKeys.find(matches, join_key, metrics["rows"]),
        )
        .groupBy(*text_key)
        .agg(collect_set(struct("kind", "value")).alias("found"))
    )
    return salted_join(
        hashed_rows, never_broadcast(matches_by_text), text_key, "left"
    ).select(*rows.columns, "found")
