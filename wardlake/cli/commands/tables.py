"""Commands for publishing and maintaining tables."""

from __future__ import annotations

from wardlake.cli.options import Invocation
from wardlake.cli.registry import command
from wardlake.errors import RemovalPendingError
from wardlake.plans import maintenance, views
from wardlake.sources import evolution
from wardlake.sources.inputs import read_table_or_parquet
from wardlake.sources.plain_table import PlainTable


@command("table catalog-table")
def publish_table(call: Invocation) -> None:
    """Register a lake table in the catalog without copying data. The entry tracks the latest commit."""
    call.table.serve_as(call.args.catalog_table)


@command("catalog-table database")
def create_views(call: Invocation) -> None:
    """Create role-based views over the silver patients table, which must already be published to the catalog."""
    views.create_role_views(call.spark, call.args.catalog_table, call.args.database)


@command("table output", "version day")
def export(call: Invocation) -> None:
    """Export a table as plain Parquet, optionally as of a given version or date."""
    version = (
        call.table.version_on(call.args.day) if call.args.day else call.args.version
    )
    df = (
        read_table_or_parquet(call.spark, call.args.table)
        if version is None
        else call.table.read(version)
    )
    df.write.parquet(call.args.output)


@command("source table")
def migrate(call: Invocation) -> None:
    """Copy a plain Parquet table into a versioned table."""
    maintenance.migrate_table(call.args.source, call.table)


@command("table", "drop rename widen add")
def alter(call: Invocation) -> None:
    """Drop, rename, widen and add columns, in that order, without rewriting the table."""
    if call.args.drop:
        evolution.drop_columns(call.table, *call.args.drop)
    for old_name, new_name in call.args.rename:
        evolution.rename_column(call.table, old_name, new_name)
    for name, data_type in call.args.widen:
        evolution.widen_column(call.table, name, data_type)
    for name, data_type in call.args.add:
        evolution.add_column(call.table, name, data_type)


@command("table")
def history(call: Invocation) -> None:
    """List a table's commits."""
    for version in call.table.history():
        print(
            version.number,
            version.committed_at,
            version.change.operation,
            version.change.summary,
            sep="\t",
        )


@command("table")
def compact(call: Invocation) -> None:
    """Compact a table's current version into one directory, using its configured target file size."""
    call.table.compact()


@command("table retention-days")
def expire(call: Invocation) -> None:
    """Expire superseded versions and list the directories pending removal."""
    plain_table = PlainTable(call.spark, call.args.table)
    if folders := maintenance.expire_superseded(
        plain_table if plain_table.current() else call.table, call.retention
    ):
        print(*folders, sep="\n")
        raise RemovalPendingError(folders)
