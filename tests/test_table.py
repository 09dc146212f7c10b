"""Tests for versioned tables: commits, time travel, merges, schema changes, version expiry and migration."""

import stat
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, read_parquet_as_text
from wardlake.errors import (
    CommitConflictError,
    NotVersionedError,
    SchemaError,
    VerificationError,
)
from wardlake.operators.frames import create_small_dataframe
from wardlake.plans.maintenance import expire_superseded, migrate_table
from wardlake.plans.views import create_role_view
from wardlake.sources.file_sizes import TARGET_SIZE_PROPERTY
from wardlake.sources.table import DELETED, Table


@pytest.fixture
def table(lake):
    return lake.silver("things")


@pytest.fixture
def things(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "id int, name string"
    ).coalesce(1)


def reopen_table(table: Table) -> Table:
    """Open a new Table at the same path to simulate a later session."""
    return Table(table.spark, table.location.path)


def test_merge_upserts_and_deletes_by_key(spark, table, things):
    table.replace(things((1, "a"), (1, "again"), (2, "b"), (3, "c"), (None, "n")))
    table.merge(things((1, "A"), (None, "N"), (4, "D")), ["id"])
    table.merge(
        create_small_dataframe(
            spark, [(2, None, True)], f"id int, name string, {DELETED} boolean"
        ),
        ["id"],
    )

    expected = [(None, "N"), (1, "A"), (3, "c"), (4, "D")]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(only=lambda df: df.filter("id < 3"))) == [
        (1, "A")
    ]
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert "Join" not in get_physical_plan(table.read())


def test_rejects_mismatched_schema_and_merge_keys(table, things):
    table.merge(things((1, "a")), ["id"])
    with pytest.raises(SchemaError, match="has the columns"):
        table.append(things((2, "b")).drop("name"))
    with pytest.raises(SchemaError, match="cannot be merged"):
        table.merge(things((2, "b")), ["name"])


def test_failed_verification_aborts_commit_and_removes_written_data(table, things):
    def fail_verification(written_df, row_count):
        raise VerificationError(f"{row_count} rows: {collect_sorted_rows(written_df)}")

    with pytest.raises(VerificationError, match="1 rows.*faulty"):
        table.replace(things((1, "faulty")), verify=fail_verification)
    assert table.current() is None
    assert "faulty" not in read_parquet_as_text(table.location.path)


def test_slower_concurrent_writer_raises_commit_conflict(table, things):
    def commit_concurrent_write(written_df, row_count):
        reopen_table(table).append(things((2, "fast")))

    with pytest.raises(CommitConflictError):
        table.append(things((1, "slow")), verify=commit_concurrent_write)
    assert collect_sorted_rows(table.read()) == [(2, "fast")]


def test_partition_values_remain_strings_and_support_pruning(table, things):
    table.replace(things((1, "007"), (2, "2020-01"), (3, None)), partition_by=["name"])
    assert collect_sorted_rows(table.read()) == [(1, "007"), (2, "2020-01"), (3, None)]
    assert "PartitionFilters: [isnotnull(name" in get_physical_plan(
        table.read().filter("name = '007'")
    )


def test_expiry_returns_directories_from_other_runs_without_deleting_them(
    table, things
):
    table.replace(things((1, "old")))
    reopened_table = reopen_table(table)
    reopened_table.replace(things((1, "new")))
    [expired_dir] = expire_superseded(reopened_table, timedelta(0))
    assert "old" in read_parquet_as_text(expired_dir)


def test_unversioned_table_requires_migration_and_source_is_unchanged(
    spark, table, things, tmp_path
):
    rows = [(None, None), (1, ""), (1, ""), (2, " A ")]
    source_dir = tmp_path / "plain"
    things(*rows).repartition(3).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    with pytest.raises(NotVersionedError):
        Table(spark, str(source_dir)).append(things((3, "c")))

    assert [migrate_table(str(source_dir), table).number for _ in range(2)] == [1, 1]
    assert collect_sorted_rows(table.read()) == rows
    assert len(table.read().inputFiles()) == 1
    assert sorted(source_dir.iterdir()) == original_files


def test_expiry_preserves_external_files(table, things, tmp_path):
    things((1, "borrowed")).write.parquet(str(tmp_path / "plain"))
    table.borrow(str(tmp_path / "plain"))
    table.merge(things((1, "own")), ["id"])
    assert expire_superseded(table, timedelta(0)) == []
    assert collect_sorted_rows(table.read()) == [(1, "own")]
    assert "borrowed" in read_parquet_as_text(tmp_path / "plain")


def test_restricted_and_quarantine_tables_have_owner_only_permissions(lake):
    for table in (lake.restricted("things"), lake.quarantine("things")):
        table.create_if_missing("id int")
        assert stat.S_IMODE(Path(table.location.path).stat().st_mode) == 0o700


def test_role_view_reflects_table_updates_and_exposes_only_allowed_columns(
    spark, table
):
    schema = "id string, income bigint, healthcare_expenses double, healthcare_coverage double, address string"
    table.replace(create_small_dataframe(spark, [("a", 1, 2.0, 3.0, "hidden")], schema))
    for _ in range(2):
        view = create_role_view(spark, "financials", table.view_name())
    table.append(
        create_small_dataframe(spark, [("b", None, -1.0, None, "hidden")], schema)
    )
    assert collect_sorted_rows(spark.table(view)) == [
        ("a", 1, 2.0, 3.0),
        ("b", None, -1.0, None),
    ]


@pytest.mark.parametrize("target", [30_000, 10**8])
def test_file_sizes_respect_target_size_property(spark, table, target):
    def get_file_sizes() -> list[int]:
        return [
            file.file_size
            for file in table.read()
            .select("_metadata.*")
            .drop("row_index")
            .distinct()
            .collect()
        ]

    df = spark.range(0, 9_000, 1, 2).selectExpr("id", "md5(string(id)) AS name")
    table.create_if_missing(df.schema, properties={TARGET_SIZE_PROPERTY: str(target)})
    table.append(df.filter("id >= 300"))
    table.append(df.filter("id < 300").repartition(40))
    assert max(get_file_sizes()) <= 1.5 * target

    for _ in range(2):
        reopen_table(table).compact()
    assert (
        max(get_file_sizes()) <= 1.5 * target
        and len(get_file_sizes()) <= 1 + 2 * sum(get_file_sizes()) / target
    )
    assert table.current().number == 4 and table.read(2).count() == 8_700
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
