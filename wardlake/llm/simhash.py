"""SimHash near-duplicate detection, using an inverted index of fingerprint bytes and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index
therefore keeps a posting list per (position, byte). Matching bytes are counted per pair, and pairs that
reach that threshold become candidates, whose Hamming distance is then verified.

A single index has only 2,048 posting lists, so the number of pairs would be quadratic in the corpus size.
It is therefore sharded into cells of fingerprints that match at several positions, chosen so that every
qualifying pair shares at least one cell. A pair's match count includes the positions fixed by its cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    lpad,
    map_from_arrays,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.arrays import expand_ranges, union_components
from wardlake.llm.batches import as_bytes, apply_text_udf
from wardlake.llm.columns import unique_column_name
from wardlake.llm.components import propagate_min_label
from wardlake.llm.tokens import pieces
from wardlake.operators.frames import alias_columns, make_struct
from wardlake.operators.lookup import Lookup
from wardlake.session import materialize_with_metrics, coalesce_for_row_count

SHINGLE_SEED = 42
MAX_DISTANCE = 4

_BYTE_POSITIONS = range(8)
_ENTRIES_PER_STEP = 1 << 20
_TEXT_BYTES_PER_TASK = 32 * 1024 * 1024


@dataclass(frozen=True)
class _Fingerprints:
    """Materialized row keys (``row``) and fingerprints (``node``) for ``count`` documents."""

    rows: DataFrame
    count: int
    text_bytes: int


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count every time.
    A text shorter than ``shingle_words`` words is a single shingle, and a text without words has fingerprint zero.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in pieces(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), SHINGLE_SEED), "big", signed=True
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_simhash_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 1_024,
) -> DataFrame:
    """Return one row per document with its id, hex ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint zero and are matched
    like any other. Duplicate rows are preserved. Rows with a null id are matched, but never supply the
    component id. Other columns are not read. Cells with more than ``cell_rows`` fingerprints are split,
    which does not affect the result.
    """
    simhashes = _compute_fingerprints(documents, id_column, text_column, shingle_words)
    groups = Lookup(
        _group_fingerprints(simhashes, max_distance, cell_rows).select(
            "node", col("first.id").alias("component_id")
        )
    )
    return groups.join(simhashes.rows.select("row.id", "node"), ["node"]).select(
        col("id").alias(id_column),
        lpad(lower(F.hex("node")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 1_024,
) -> DataFrame:
    """Keep exactly one row per :func:`find_simhash_groups` group, with its columns unchanged.

    The row with the smallest id is kept, with null ids sorting last. Ties between rows with the same id and
    text are broken arbitrarily. Rows that share only an id are each deduplicated by their own text.
    """
    simhashes = _compute_fingerprints(documents, id_column, text_column, shingle_words)
    key_column = unique_column_name(documents, "row")
    keys_to_keep = (
        _group_fingerprints(simhashes, max_distance, cell_rows)
        .select(col("first").alias(key_column))
        .distinct()
    )
    # Duplicates are combined map-side before the only shuffle of the texts. The join reuses its partitioning and order.
    distinct_rows = documents.withColumn(
        key_column, _row_key(id_column, text_column)
    ).dropDuplicates([key_column])
    deduplicated = distinct_rows.join(keys_to_keep, key_column, "left_semi").drop(
        key_column
    )
    return deduplicated.coalesce(1 + simhashes.text_bytes // _TEXT_BYTES_PER_TASK)


def find_near_duplicate_edges(
    simhashes: DataFrame, count: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all near-duplicate fingerprints.

    ``simhashes`` must be materialized and hold ``count`` distinct fingerprints in its ``node`` column.
    Each task reduces its verified pairs to a spanning forest, so the edge count grows only linearly.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    cell_key = ["mask", "key"]

    def assign_cells(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("node", explode(masks).alias("mask"))
        return exploded.select(
            "mask", col("node").bitwiseAND(col("mask")).alias("key"), "node"
        )

    coarse = _coarse_cells(max_distance)
    entries = assign_cells(simhashes, _cell_masks(coarse))
    hot_cells = Lookup(
        coalesce_for_row_count(
            entries.groupBy(*cell_key).count(), count * len(coarse)
        ).filter(col("count") > cell_rows)
    )
    if hot_cells.count:
        finer_masks = map_from_arrays(
            _cell_masks(coarse),
            array(*(_cell_masks(_finer_cells(c, max_distance)) for c in coarse)),
        )
        masks = when(col("count").isNull(), array("mask")).otherwise(
            finer_masks[col("mask")]
        )
        entries = assign_cells(hot_cells.join(entries, cell_key, "left"), masks)
    # A total sort order ensures that a task retried after executor loss produces the same spanning forest.
    by_cell = coalesce_for_row_count(
        entries.repartition(*cell_key), count * len(coarse)
    ).sortWithinPartitions(*cell_key, "node")
    return by_cell.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, and sorts by id with nulls last."""
    return make_struct(
        lacks_id=col(id_column).isNull(), id=col(id_column), text=xxhash64(text_column)
    )


def _compute_fingerprints(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> _Fingerprints:
    simhash = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), text_column, "bigint"
    )
    columns = {
        "row": _row_key(id_column, text_column),
        "node": simhash,
        "size": octet_length(as_bytes(text_column)),
    }
    simhashes, metrics = materialize_with_metrics(
        documents.select(*alias_columns(columns)), size=zeroifnull(F.sum("size"))
    )
    return _Fingerprints(
        coalesce_for_row_count(simhashes, metrics["rows"]),
        metrics["rows"],
        metrics["size"],
    )


def _group_fingerprints(
    simhashes: _Fingerprints, max_distance: int, cell_rows: int
) -> DataFrame:
    """Map each distinct fingerprint (``node``) to the smallest row key in its group (``first``).

    Duplicate fingerprints are combined before the shuffle.
    """
    distinct = simhashes.rows.groupBy("node").agg(F.min("row").alias("first"))
    nodes, metrics = materialize_with_metrics(
        coalesce_for_row_count(distinct, simhashes.count)
    )
    return propagate_min_label(
        nodes,
        find_near_duplicate_edges(nodes, metrics["rows"], max_distance, cell_rows),
    )


def _coarse_cells(max_distance: int) -> list[tuple[int, ...]]:
    """Return sets of about four byte positions, such that any ``max_distance`` differing bytes leave one set unchanged."""
    groups = np.array_split(_BYTE_POSITIONS, max(1, 2 * max_distance))
    subsets = combinations(groups, len(groups) - max_distance)
    return sorted(
        {
            tuple(np.concatenate(subset).tolist())[: 7 - max_distance]
            for subset in subsets
        }
    )


def _finer_cells(fixed: tuple[int, ...], max_distance: int) -> list[tuple[int, ...]]:
    """Return supersets of ``fixed`` that cover all its near-duplicate pairs, leaving one matching byte for the count filter."""
    num_extra = 7 - max_distance - len(fixed)
    unmasked = [position for position in _BYTE_POSITIONS if position not in fixed]
    return [
        (*fixed, *extra)
        for extra in combinations(unmasked[: num_extra + max_distance], num_extra)
    ]


def _cell_masks(cells: list[tuple[int, ...]]) -> Column:
    patterns = (
        bytes(0xFF * (position in fixed) for position in _BYTE_POSITIONS)
        for fixed in cells
    )
    return array(
        *(
            lit(int.from_bytes(bits, "little", signed=True)).cast("bigint")
            for bits in patterns
        )
    )


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for mask, simhashes in _rebatch_by_cell(batches):
        roots = np.arange(len(simhashes))
        for left, right in _count_filter(
            simhashes, mask, len(_BYTE_POSITIONS) - max_distance
        ):
            is_match = (
                np.bitwise_count((simhashes[left] ^ simhashes[right]).view(np.uint64))
                <= max_distance
            )
            union_components(roots, left[is_match], right[is_match])
        has_parent = roots != np.arange(len(simhashes))
        yield pa.record_batch(
            {"a": simhashes[has_parent], "b": simhashes[roots[has_parent]]}
        )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.int64, np.ndarray]]:
    """Regroup sorted batches into fingerprint arrays that share one mask and end on a cell boundary."""
    mask, buffer = np.int64(0), np.zeros(0, np.int64)
    for batch in batches:
        masks = batch["mask"].to_numpy()
        simhashes = batch["node"].to_numpy()
        for next_mask in np.unique(masks):
            if next_mask != mask:
                yield mask, buffer
                mask, buffer = next_mask, buffer[:0]
            buffer = np.concatenate([buffer, simhashes[masks == mask]])
            last_cell_start = np.searchsorted(buffer & mask, buffer[-1] & mask)
            yield mask, buffer[:last_cell_start]
            buffer = buffer[last_cell_start:]
    yield mask, buffer


def _count_filter(
    simhashes: np.ndarray, mask: np.int64, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within each cell that match in at least ``min_matches`` byte positions, in bounded batches."""
    count = len(simhashes)
    unmasked = [
        position for position in _BYTE_POSITIONS if not (mask >> 8 * position) & 0xFF
    ]
    cell_ids = np.unique(simhashes & mask, return_inverse=True)[1]

    # The index has one entry per fingerprint and unmasked position, sorted into posting lists by cell, position and byte.
    terms = np.stack(
        [
            (cell_ids * 8 + position) * 256 + ((simhashes >> 8 * position) & 0xFF)
            for position in unmasked
        ],
        axis=1,
    )
    index = np.argsort(terms, axis=None, kind="stable")
    successors = np.argsort(index).reshape(terms.shape) + 1
    list_ends = np.searchsorted(terms.take(index), terms, side="right")

    batch_ids = np.cumsum((list_ends - successors).sum(axis=1)) // _ENTRIES_PER_STEP
    for probes in np.split(np.arange(count), np.flatnonzero(np.diff(batch_ids)) + 1):
        entry, posting = expand_ranges(
            successors[probes].ravel(), list_ends[probes].ravel()
        )
        pairs, matches = np.unique(
            probes[entry // len(unmasked)] * count + index[posting] // len(unmasked),
            return_counts=True,
        )
        yield np.divmod(
            pairs[len(_BYTE_POSITIONS) - len(unmasked) + matches >= min_matches], count
        )
