"""Detect credentials in text, using regex rules for known formats and a likelihood ratio for random strings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct, when

from wardlake.llm.batches import as_bytes, decode_texts, apply_text_udf
from wardlake.llm.columns import with_struct_fields
from wardlake.llm.secret_model import SecretModel

RANDOM_KIND = "random"
SPANS_TYPE = "array<struct<kind string, start int, end int>>"

Span = tuple[str, int, int]

# Matches the parts of a path or identifier between separators.
_PART_PATTERN = re.compile(r"[^/_-]+")


@dataclass(frozen=True)
class SecretRule:
    """Detects leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    Each span covers that capture group (the part to mask), or the full match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span(0 if self.whole_match else self.group)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Credential assignments, cloud access key ids and long hexadecimal keys.
DEFAULT_SECRET_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, min_length=8, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    text_column: str = "text",
    rules: Sequence[SecretRule] = DEFAULT_SECRET_RULES,
    min_length: int = 16,
    min_bits: float = 12.0,
    min_bits_per_character: float = 0.5,
) -> DataFrame:
    """Add ``secrets``, the (``kind``, ``start``, ``end``) code point spans found in each full text, in a single scan.

    All matches of ``rules`` are reported. Any other token of at least ``min_length`` key characters is reported
    as ``random`` if its log-likelihood ratio meets both thresholds. If the full token does not, such as a path
    containing a key, its highest-scoring segments are tested the same way. Spans may overlap. They are sorted
    by start offset, then by rule order, with ``random`` last.

    Null and empty texts have no spans. All rows are preserved, including duplicates, and an existing
    ``secrets`` column is overwritten.
    """
    candidate_pattern = re.compile(
        rf"([A-Za-z0-9+/_-]{{{min_length},}})(?:={{1,2}}(?![A-Za-z0-9+/_=-]))?"
    )

    def looks_random(token: str) -> bool:
        return len(token) >= min_length and model.log_ratio(token) >= max(
            min_bits, min_bits_per_character * len(token)
        )

    def find_random_spans(match: re.Match) -> Iterator[Span]:
        token, offset = match[1], match.start()
        if looks_random(token):
            yield RANDOM_KIND, *match.span()
            return
        for start, end in _find_high_scoring_segments(token, model, min_bits):
            if looks_random(token[start:end]):
                yield RANDOM_KIND, offset + start, (
                    match.end() if end == len(token) else offset + end
                )

    def find_secret_spans(text: str) -> list[Span]:
        rule_spans = [span for rule in rules for span in rule.spans(text)]
        random_spans = [
            span
            for match in candidate_pattern.finditer(text)
            for span in find_random_spans(match)
        ]
        return sorted(
            [
                *rule_spans,
                *filter(
                    partial(
                        _has_uncovered_chars,
                        _build_coverage_mask(rule_spans, len(text)),
                    ),
                    random_spans,
                ),
            ],
            key=lambda span: span[1],
        )

    return with_struct_fields(
        documents,
        struct(
            apply_text_udf(find_secret_spans, text_column, SPANS_TYPE).alias("secrets")
        ),
    )


def mask_secrets(
    scanned: DataFrame, text_column: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans from :func:`scan_secrets` with ``mask``, merging overlapping spans. Null texts stay null."""

    def mask_batch(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(decode_texts(texts), secrets, strict=True)
        return pa.array(
            [
                mask.join(_split_around_spans(text, spans.as_py() or []))
                for text, spans in pairs
            ],
            pa.string(),
        )

    masked_text = arrow_udf(mask_batch, "string")(as_bytes(text_column), "secrets")
    return scanned.withColumn(
        text_column, when(size("secrets") > 0, masked_text).otherwise(col(text_column))
    )


def _find_high_scoring_segments(
    token: str, model: SecretModel, max_drop: float
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of high-scoring sequences of the token's parts, using an X-drop scan.

    A segment ends at its peak cumulative log-likelihood ratio, once the sum falls to zero or ``max_drop`` bits
    below that peak.
    """
    start = end = 0
    score = best_score = 0.0
    for part in _PART_PATTERN.finditer(token):
        if not best_score:
            start = part.start()
        score += model.log_ratio(part[0])
        if score > best_score:
            best_score, end = score, part.end()
        elif score <= max(0.0, best_score - max_drop):
            if best_score:
                yield start, end
            score = best_score = 0.0
    if best_score:
        yield start, end


def _split_around_spans(text: str, spans: list[dict]) -> Iterator[str]:
    """Yield the text outside the sorted spans. Spark's ``substring`` would rescan from the start for each span."""
    end = 0
    for span in spans:
        if span["start"] >= end:
            yield text[end : span["start"]]
        end = max(end, span["end"])
    yield text[end:]


def _build_coverage_mask(spans: list[Span], length: int) -> bytearray:
    covered = bytearray(length)
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _has_uncovered_chars(covered: bytearray, span: Span) -> bool:
    return covered.find(0, span[1], span[2]) >= 0
