"""Tests that shards are contiguous, balanced and gapless, and preserve every text."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from wardlake.llm.queries import shard_manifest
from wardlake.llm.sharding import assign_shards, write_shards
from wardlake.sources.inputs import load

TEXTS = [generate_text(n, 1 + n * 7 % 90, "cc") for n in range(400)]


def reference_shard_assignments(texts: list[str], num_shards: int) -> list[tuple]:
    """Return (doc_id, size, shard, slot) for each text, assigned in a single sequential pass."""
    sizes = [len(text.encode()) + 8 for text in texts]
    assignments = []
    offset = 0
    shard_counts = Counter()
    for doc_id, size in enumerate(sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((doc_id, size, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    return assignments


@pytest.mark.parametrize(
    ("shards", "partition_bytes"),
    [(7, 10**9), (7, 3_000), (1, 50_000), (1_000, 20_000)],
)
def test_shard_assignments_match_reference(spark, shards, partition_bytes):
    sharded_df = assign_shards(
        make_documents_df(spark, TEXTS).repartition(5),
        shards,
        partition_bytes=partition_bytes,
    )
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "size", "shard", "slot")
    ) == reference_shard_assignments(TEXTS, shards)


def test_shuffles_once_and_avoids_single_partition(spark, tables):
    plan = get_physical_plan(
        assign_shards(load(spark, tables, "documents"), 24, partition_bytes=100_000)
    )
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan


def test_skewed_id_is_spread_across_partitions(spark):
    skewed_df = make_documents_df(spark, TEXTS).withColumn(
        "doc_id", when(col("doc_id") < 50, col("doc_id"))
    )
    rows = (
        assign_shards(skewed_df, 1, partition_bytes=10_000)
        .select("slot", spark_partition_id())
        .collect()
    )
    assert sorted(slot for slot, _ in rows) == list(range(len(TEXTS)))
    assert max(Counter(partition for _, partition in rows).values()) < 0.2 * len(TEXTS)


def test_shard_files_preserve_text_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, TEXTS), 3, partition_bytes=9_000),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ] == TEXTS


def test_assigns_a_slot_to_each_edge_case_row(odd_documents, no_documents, tmp_path):
    sharded_df = assign_shards(
        odd_documents.withColumnRenamed("lang", "SIZE"), 200, partition_bytes=100_000
    )
    rows = (
        sharded_df.select("shard", "slot", "doc_id", "size")
        .orderBy("shard", "slot")
        .collect()
    )
    assert sort_rows(row[2:] for row in rows) == sort_rows(
        (n, len((t or "").encode()) + 8) for n, t, *_ in make_edge_case_rows()
    )
    shard_counts = Counter(row.shard for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard, count in shard_counts.items() for slot in range(count)
    ]
    ids = [row.doc_id for row in rows if row.doc_id is not None]
    assert ids == sorted(ids)
    assert_extra_columns_unchanged(sharded_df)
    assert (
        write_shards(assign_shards(no_documents, 4), str(tmp_path / "none")).count()
        == 0
    )


def test_manifest_has_balanced_shards_and_matching_checksums(spark, tables):
    texts = dict(load(spark, tables, "documents").select("doc_id", "text").collect())
    rows = shard_manifest(spark, tables).collect()
    shard_sizes = Counter()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        n: zlib.crc32(text.encode()) for n, text in texts.items()
    }
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(24)) and len(rows) == len(texts)
    assert all(
        abs(size - shard_sizes.total() / 24) <= max(row.size for row in rows)
        for size in shard_sizes.values()
    )
