"""Deterministic hash-based sampling by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def in_sample(key: Column, fraction: float, seed: int = 0) -> Column:
    """Return whether ``key`` is in the sampled ``fraction`` of all keys. Null keys are never sampled.

    Selection depends only on the key and the seed, unlike ``rand``, which varies with the file
    layout. Samples are nested: each contains every smaller sample drawn with the same seed.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 32)
    return key.isNotNull() & (key_hash < fraction * 2**32)
