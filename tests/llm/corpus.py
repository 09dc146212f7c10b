"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from wardlake.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Synthetic languages, each with its own syllables.
SYLLABLES = {
    "aa": "ka ki ku to ta na ni mo ma shi ro yu".split(),
    "bb": "sch ung ver ein ach ber lich keit zu ö ü pf".split(),
    "cc": "eau ment que oi é è ll aux ier çon vi les".split(),
    "dd": "при ве ост ни ка ло же ть ми ру ско да".split(),
}

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"id node first count row key rate lane entry place number start end words draw".split(),
    *"_record _row _place _number _lane _plan _overlaps _salt _draw a.b".split(),
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate deterministic sentences of synthetic words, some of which occur frequently."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_small_dataframe(
        spark,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return regular documents, then edge cases: nulls in each column, empty and very long texts, and duplicates."""
    rows = [
        (
            n,
            generate_text(n, 40 + n, "aa" if n % 2 else "bb"),
            "aa" if n % 2 else "bb",
            f"s{n % 3}",
        )
        for n in range(30)
    ]
    return [
        *rows,
        rows[3],
        (4, generate_text(99, 30), "aa", "s1"),
        (None, generate_text(98, 50), "aa", "s0"),
        (None, None, None, None),
        (100, None, "aa", "s0"),
        (101, "", None, "s1"),
        (102, " \t\n", "bb", None),
        (103, "12 + 34 = 46 😀", "aa", None),
        (-(2**63), generate_text(97, 20), None, "s2"),
        (2**63 - 1, generate_text(96, 120_000), "aa", "s2"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column, which Spark can neither sort nor hash."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*(col(f"`{name}`") for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [list(row) for row in distinct_rows] == [CONFLICTING_COLUMN_NAMES]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
