"""Split documents into contiguous shards of nearly equal byte size, using global prefix sums in id order.

Documents are range-partitioned by id. A partition's byte offset is the total size of the preceding
partitions, and a running sum within the partition gives each document's offset. Shard boundaries fall at
equal fractions of the total size. There is no single-partition sort, and the texts are shuffled once.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from wardlake.llm.batches import as_bytes
from wardlake.llm.columns import array_literal, unique_column_name
from wardlake.operators.frames import make_struct
from wardlake.session import materialize_with_metrics, coalesce_for_row_count

# Bounded because the job holds a few offsets per partition and per shard.
MAX_PARTITIONS = 65_536
MAX_SHARDS = 1_000_000

_MIN_BIGINT = -(2**63)


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    record_overhead: int = 8,
    partition_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (its zero-based position within the shard).

    The size is the text's UTF-8 byte length (0 if null) plus ``record_overhead``. A document is assigned to
    the shard containing its byte midpoint, so no shard deviates from the target size by more than the largest
    document. Shards can be empty if there are too few documents, or next to a document above the target size.

    The id can be any integer; use a hash for shuffled shards. Null ids sort first. Rows with duplicate ids
    are ordered, and if necessary partitioned, by text hash, and each gets its own slot. Existing columns with
    the output names are overwritten. ``partition_bytes`` does not affect the result. The input is read twice.
    """
    if not 1 <= num_shards <= MAX_SHARDS or record_overhead < 1:
        raise ValueError(
            f"there must be 1 to {MAX_SHARDS} shards, and an overhead of at least one byte"
        )
    text = as_bytes(text_column)
    entry = make_struct(
        id=coalesce(col(id_column).cast("bigint"), lit(_MIN_BIGINT)),
        text=xxhash64(text),
        size=octet_length(text).cast("bigint") + record_overhead,
    )
    entries, metrics = materialize_with_metrics(
        documents.select(entry.alias("entry")), size=F.sum("entry.size")
    )
    entries = coalesce_for_row_count(entries, metrics["rows"])
    total_bytes = metrics["size"] or 1
    layout = _RangeLayout(
        entries, min(MAX_PARTITIONS, math.ceil(total_bytes / partition_bytes))
    )

    def get_shard_id(position: Column) -> Column:
        twice_midpoint = (2 * position["end"] - position["size"]).cast("decimal(20,0)")
        return call_function(
            "div", twice_midpoint * num_shards, lit(2 * total_bytes)
        ).cast("int")

    starts = (
        layout.place(entries, col("entry"), "place")
        .groupBy(get_shard_id(col("place")))
        .agg(F.min("place.row"))
    )
    first_row_by_shard = dict(starts.collect())
    first_rows = array_literal(
        [first_row_by_shard.get(shard) for shard in range(num_shards)], "array<bigint>"
    )

    temp_column = unique_column_name(documents, "place")
    position = col(temp_column)
    slot = position["row"] - first_rows[get_shard_id(position)]
    positioned = layout.place(documents, entry, temp_column)
    return positioned.withColumns(
        {"size": position["size"], "shard": get_shard_id(position), "slot": slot}
    ).drop(temp_column)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to the new directory ``path`` and return the written rows.

    Each shard is a ``shard=N`` partition directory of Parquet files, with file names and rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


class _RangeLayout:
    """Id range partitions with their row and byte offsets, stored as literals so that task retries are deterministic."""

    def __init__(self, entries: DataFrame, num_partitions: int) -> None:
        fractions = array_literal(
            [i / num_partitions for i in range(num_partitions)], "array<double>"
        )
        quantiles = entries.agg(
            percentile_approx("entry.id", fractions, max(1_000, 4 * num_partitions))
        ).first()[0]
        # A skewed id spanning several quantiles gets one boundary per quantile, evenly spaced over the text hash range.
        self._cuts = [
            {"id": boundary_id, "text": _MIN_BIGINT + 2**64 * step // num_splits}
            for boundary_id, num_splits in sorted(Counter(quantiles or []).items())
            for step in range(num_splits)
        ][1:]

        grouped = self._numbered(entries, col("entry"), "number").groupBy("number")
        stats = {
            partition_id: totals
            for partition_id, *totals in grouped.agg(
                count("*"), F.sum("entry.size")
            ).collect()
        }
        ordered_stats = (
            stats.get(partition_id, (0, 0))
            for partition_id in range(len(self._cuts) + 1)
        )
        self._rows_before, self._bytes_before = (
            array_literal(list(accumulate(values, initial=0)), "array<bigint>")
            for values in zip(*ordered_stats, strict=True)
        )

    def place(self, df: DataFrame, entry: Column, name: str) -> DataFrame:
        """Add a struct column ``name`` with each row's ``size``, global ``row`` number and ``end`` byte offset."""
        range_column = unique_column_name(df, "number")
        with_range_id = self._numbered(
            df.withColumn(name, entry), col(name), range_column
        )
        window = (
            Window.partitionBy(range_column)
            .orderBy(name)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        size = col(name)["size"]
        position = make_struct(
            size=size,
            row=self._rows_before[col(range_column)] + row_number().over(window),
            end=self._bytes_before[col(range_column)] + F.sum(size).over(window),
        )
        return (
            with_range_id.repartitionById(len(self._cuts) + 1, range_column)
            .withColumn(name, position)
            .drop(range_column)
        )

    def _numbered(self, df: DataFrame, entry: Column, name: str) -> DataFrame:
        """Add each row's range partition id, found by binary search over the range boundaries."""
        boundaries = array_literal(self._cuts, "array<struct<id bigint, text bigint>>")
        sort_key = make_struct(id=entry["id"], text=entry["text"])
        steps = array_literal(
            [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))],
            "array<int>",
        )

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        return df.withColumn(name, aggregate(steps, lit(0), advance))
