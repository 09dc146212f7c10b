"""Corpus preparation settings shared by the predefined queries and the pipeline."""

from __future__ import annotations

from dataclasses import replace
from itertools import cycle

from pyspark.sql import DataFrame

from wardlake.llm.mixing import MixConfig, list_sources
from wardlake.llm.secret_scan import DEFAULT_SECRET_RULES
from wardlake.llm.url_filter import ALLOW, BLOCK

MIN_COSINE = 0.93
MIN_QUALITY = 0.3
# Reports cover the full assignment, including its keyword, whereas masking redacts only the value.
REPORTED_SECRET_RULES = tuple(
    replace(rule, whole_match=True) for rule in DEFAULT_SECRET_RULES
)
NUM_SHARDS = 24
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

_WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def build_mix_config(documents: DataFrame) -> MixConfig:
    """Target 150% of the total word count, cycling weights 5, 2, 1 over sources in code point order, nulls last."""
    return MixConfig(
        dict(zip(list_sources(documents), cycle(_WEIGHT_CYCLE))),
        scale=1.5,
        max_copies=2,
    )
