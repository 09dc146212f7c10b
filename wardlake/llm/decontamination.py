"""Detect benchmark contamination in documents, even when parts of an item have been reordered.

Seeds (hashed word n-grams) match each document to candidate items that could meet the coverage threshold.
Candidate pairs are scored with greedy string tiling, and a document is contaminated if the tiles cover enough
of an item. The benchmark seed index is broadcast, so the corpus is scanned once and never shuffled. A benchmark
that exceeds the broadcast size limit is split into blocks, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    concat,
    octet_length,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.arrays import expand_ranges
from wardlake.llm.batches import apply_batch_udf, apply_text_udf
from wardlake.llm.columns import unique_column_name, with_struct_fields
from wardlake.llm.sharding import assign_shards
from wardlake.llm.tiling import Tile, find_greedy_tiles
from wardlake.llm.tokens import RollingHash, tokenize_words
from wardlake.session import (
    materialize,
    materialize_with_metrics,
    coalesce_for_row_count,
)

OVERLAPS_TYPE = "array<struct<item_id bigint, coverage double, tiles array<struct<start int, end int>>>>"

# Bytes of benchmark text per broadcast, accurate to within one item. Does not affect results.
BLOCK_BYTES_SETTING = "spark.wardlake.benchmark.blockBytes"
DEFAULT_BLOCK_BYTES = 32 * 1024 * 1024

# Sentinel for gaps: the hash of the empty word, which never occurs in an item.
_GAP_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class OverlapRule:
    """An item matches if tiles of at least ``min_tile_words`` words cover ``min_coverage`` of its words.

    Tiles must also cover ``min_words`` words (or all of a shorter item), as half of a short item is just a phrase.
    """

    min_tile_words: int = 4
    min_coverage: float = 0.5
    min_words: int = 8

    def __post_init__(self) -> None:
        if self.min_tile_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "tiles need at least one word, and the coverage must be above 0 and at most 1"
            )

    def is_met(
        self, num_covered: np.ndarray | int, num_words: np.ndarray | int
    ) -> np.ndarray:
        return (num_covered / num_words >= self.min_coverage) & (
            num_covered >= np.minimum(self.min_words, num_words)
        )


class _BenchmarkIndex(NamedTuple):
    """Index of one block: flat ``tokens`` with offsets in ``bounds``, sorted ``seeds`` with items in ``owners``."""

    ids: list[int | None]
    tokens: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns by matching against ``benchmark`` (``item_id``, ``text``).

    Words are alphanumeric sequences, compared ignoring case and accents. Each overlap has the ``item_id``,
    the ``coverage`` of the item's words, and the ``tiles`` as code point spans in the document. Overlaps are
    sorted by coverage descending, then by ID ascending.

    Null and empty documents are never contaminated. Null items and items shorter than the minimum tile never
    match, and benchmark items are deduplicated. All document rows are preserved, including duplicates, and
    existing columns with the output names are replaced.
    """
    tmp_col = unique_column_name(documents, "overlaps")
    df = _with_overlaps(documents, tmp_col, benchmark, rule, text_column)
    ranked = array_sort(
        transform(tmp_col, lambda x: struct(-x["coverage"], x.alias("overlap")))
    )
    return df.withColumns(
        {"contaminated": F.size(tmp_col) > 0, "overlaps": ranked["overlap"]}
    ).drop(tmp_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the columns unchanged."""
    tmp_col = unique_column_name(documents, "overlaps")
    return (
        _with_overlaps(documents, tmp_col, benchmark, rule, text_column)
        .filter(F.size(tmp_col) == 0)
        .drop(tmp_col)
    )


def _with_overlaps(
    df: DataFrame,
    out_col: str,
    benchmark: DataFrame,
    rule: OverlapRule,
    text_column: str,
) -> DataFrame:
    for block_idx, block in enumerate(_split_benchmark(benchmark)):
        overlaps = _find_overlaps(block, rule, text_column)
        if block_idx:
            # Materialize the previous pass so executors hold only one block in memory at a time.
            df = materialize(df)
            overlaps = concat(out_col, overlaps)
        df = with_struct_fields(df, struct(overlaps.alias(out_col)))
    return df


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    block_bytes = int(
        benchmark.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
    )
    distinct_df = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    ).distinct()
    size = zeroifnull(F.sum(octet_length("text")))
    items_df, metrics = materialize_with_metrics(
        coalesce_for_row_count(distinct_df, benchmark.count()), size=size
    )
    num_blocks = math.ceil(metrics["size"] / block_bytes)
    if num_blocks <= 1:
        return [items_df]
    hashed_df = items_df.withColumn("draw", xxhash64("item_id", "text"))
    sharded_df = materialize(assign_shards(hashed_df, num_blocks, id_column="draw"))
    return [
        sharded_df.filter(col("shard") == block_idx) for block_idx in range(num_blocks)
    ]


def _build_index(block: DataFrame, ngram_size: int) -> _BenchmarkIndex:
    word_hashes = apply_text_udf(
        lambda text: tokenize_words(text).hashes.view(np.int64), "text", "array<bigint>"
    )
    items = block.select("item_id", word_hashes.alias("words")).toArrow()
    token_lists = items["words"].combine_chunks()
    tokens = token_lists.flatten().to_numpy().view(np.uint64)
    lengths = token_lists.value_lengths().to_numpy()
    owners = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    seeds = RollingHash(tokens).windows(ngram_size)
    valid_starts = np.flatnonzero(owners[: len(seeds)] == owners[ngram_size - 1 :])
    order = valid_starts[np.argsort(seeds[valid_starts])]
    return _BenchmarkIndex(
        items["item_id"].to_pylist(),
        tokens,
        np.cumsum([0, *lengths]),
        seeds[order],
        owners[order],
    )


def _find_overlaps(block: DataFrame, rule: OverlapRule, text_column: str) -> Column:
    broadcast_index = block.sparkSession.sparkContext.broadcast(
        tuple(_build_index(block, rule.min_tile_words))
    )

    def find_batch_overlaps(texts: Iterator[str]) -> Iterator[list[tuple]]:
        index = _BenchmarkIndex(*broadcast_index.value)
        return (list(_find_covered_items(text, index, rule)) for text in texts)

    return apply_batch_udf(find_batch_overlaps, text_column, OVERLAPS_TYPE)


def _find_covered_items(
    text: str, index: _BenchmarkIndex, rule: OverlapRule
) -> Iterator[tuple]:
    words = tokenize_words(text)
    ngram_hashes = RollingHash(words.hashes).windows(rule.min_tile_words)
    seed_starts = np.argsort(ngram_hashes)
    seeds = ngram_hashes[seed_starts]
    for item_idx in _find_candidate_items(seeds, index, rule):
        tokens = index.tokens[index.bounds[item_idx] : index.bounds[item_idx + 1]]
        _, matches = expand_ranges(
            *_equal_ranges(
                seeds, np.unique(RollingHash(tokens).windows(rule.min_tile_words))
            )
        )
        tiles = _tile_around_seeds(
            seed_starts[matches], tokens, words.hashes, rule.min_tile_words
        )
        if rule.is_met(num_covered := sum(tile.length for tile in tiles), len(tokens)):
            spans = sorted(
                (int(words.starts[pos]), int(words.ends[pos + length - 1]))
                for _, pos, length in tiles
            )
            yield index.ids[item_idx], num_covered / len(tokens), spans


def _tile_around_seeds(
    seed_starts: np.ndarray, item: np.ndarray, document: np.ndarray, ngram_size: int
) -> list[Tile]:
    """Tile an item against only the document words in matching seeds, since no tile can extend beyond them.

    This avoids a full scan per item when a document contains an entire benchmark.
    """
    matched = np.unique(seed_starts[:, None] + np.arange(ngram_size))
    gaps = np.flatnonzero(np.diff(matched) > 1) + 1
    positions = np.insert(matched, gaps, -1)
    excerpt = np.insert(document[matched], gaps, _GAP_TOKEN)
    return [
        Tile(start, int(positions[i]), length)
        for start, i, length in find_greedy_tiles(item, excerpt, ngram_size)
    ]


def _equal_ranges(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(sorted_array, values, side="left"), np.searchsorted(
        sorted_array, values, side="right"
    )


def _find_candidate_items(
    seeds: np.ndarray, index: _BenchmarkIndex, rule: OverlapRule
) -> np.ndarray:
    """Return the indices of items that could meet ``rule``. Matching seeds give an upper bound on tile coverage."""
    starts, ends = _equal_ranges(index.seeds, seeds)
    if not (has_match := starts < ends).any():
        return starts[:0]
    _, seed_indices = expand_ranges(
        np.unique(starts[has_match]), np.unique(ends[has_match])
    )
    owners, counts = np.unique(index.owners[seed_indices], return_counts=True)
    return owners[
        rule.is_met(
            counts * rule.min_tile_words,
            index.bounds[owners + 1] - index.bounds[owners],
        )
    ]
