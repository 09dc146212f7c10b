"""Tests that each stage drops the bad rows injected for it, keeps the rest, and preserves its input columns."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_unchanged,
    generate_text,
)
from wardlake.operators.frames import create_small_dataframe

ITEM = generate_text(500, 40, "bb")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write synthetic inputs: clean documents 0-89, two that fail language ID, two duplicates and a benchmark leak."""
    rows = [
        (
            n,
            generate_text(n, 300 + n, "aa" if n % 2 else "bb"),
            "aa" if n % 2 else "bb",
            f"s{n % 3}",
        )
        for n in range(90)
    ]
    bad_texts = [
        generate_text(1, 300, "dd"),
        "1 2 3",
        rows[5][1],
        rows[7][1].upper(),
        f"{generate_text(600, 300, 'bb')} {ITEM}",
    ]
    rows += [(100 + n, text, None, "s0") for n, text in enumerate(bad_texts)]
    path = tmp_path_factory.mktemp("tables")
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        str(path / "documents.parquet")
    )
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def run_stages(spark, df, input_dir: str, output_dir: Path) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, input_dir).write.parquet(str(output_dir / name))
        results.append(df := spark.read.parquet(str(output_dir / name)))
    return results


def test_stage_outputs_are_correct_and_reproducible(spark, folder, tmp_path):
    results = run_stages(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder, tmp_path
    )
    known_lang_ids, deduped_ids, clean_ids, mixed_ids, sharded_ids = (
        [row.doc_id for row in df.collect()] for df in results
    )
    assert sorted(known_lang_ids) == [*range(90), 102, 103, 104]
    assert sorted(deduped_ids) == [*range(90), 104]
    assert sorted(clean_ids) == list(range(90))
    source_counts = Counter(doc_id % 3 for doc_id in mixed_ids)
    assert [source_counts[n] for n in range(3)] == pytest.approx([60, 50, 25], abs=2)
    assert (
        sorted(sharded_ids) == sorted(mixed_ids)
        and results[-1].select("shard").distinct().count() == 24
    )
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        results[-1].collect()
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_documents, folder, tmp_path
):
    *filtered_dfs, sharded_df = run_stages(spark, odd_documents, folder, tmp_path)
    assert all(df.schema == odd_documents.schema for df in filtered_dfs)
    assert sharded_df.columns == [*odd_documents.columns, "size", "shard", "slot"]
    assert_extra_columns_unchanged(sharded_df)


def test_empty_input_produces_empty_output(spark, no_documents, folder, tmp_path):
    assert [df.count() for df in run_stages(spark, no_documents, folder, tmp_path)] == [
        0
    ] * 5


def test_runs_without_library_installed_on_executors(folder, tmp_path):
    script = (
        f"import sys; sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r});"
        "import pathlib, corpus_pipeline; from tests.support import local_session;"
        f"assert corpus_pipeline.run(local_session(pathlib.Path.cwd()), {folder!r}).count()"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
    )
