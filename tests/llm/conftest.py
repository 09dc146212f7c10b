"""Shared input fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wardlake.operators.frames import create_small_dataframe


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(
        create_small_dataframe(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    ).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark, odd_documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty") / "documents")
    odd_documents.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")
