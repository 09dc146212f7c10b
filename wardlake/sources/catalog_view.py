"""Catalog views over a versioned table's committed data directories, refreshed on every commit."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from wardlake.errors import LakeError
from wardlake.functions.text import quoted_name
from wardlake.sources.commit_log import DELETED, VERSION, Mode, Version
from wardlake.sources.location import Location

logger = logging.getLogger(__name__)


class CatalogViews:
    """Registry of a table's catalog views. View names are stored with the table so that later runs can find them."""

    def __init__(self, register: Location, data: Location) -> None:
        self._register, self._data = register, data

    def add(self, name: str) -> None:
        """Register a view ``name``. Unqualified names resolve to the current database."""
        parts = (
            name.split(".")
            if "." in name
            else [self._data.spark.catalog.currentDatabase(), name]
        )
        if not all(part.isidentifier() for part in parts):
            raise LakeError(f"{name!r} is not a plain catalog name")
        if not self._data.spark.catalog.databaseExists(".".join(parts[:-1])):
            raise LakeError(f"the catalog has no database for {name}")
        if not (entry := self._register / f"{'.'.join(parts)}.json").exists():
            entry.create_json({})

    def names(self) -> list[str]:
        return [
            entry.removesuffix(".json")
            for entry in self._register.names()
            if entry.endswith(".json")
        ]

    def point_at(self, commits: Sequence[Version]) -> None:
        """Create or replace each registered view to read the snapshot defined by ``commits``."""
        spark = self._data.spark
        for name in self.names():
            if spark.catalog.databaseExists(name.rpartition(".")[0]):
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self._rows_of(commits)}")
            else:
                logger.warning(
                    "%s was not updated, because this session's catalog lacks its database",
                    name,
                )

    def _rows_of(self, commits: Sequence[Version]) -> str:
        layout = commits[-1].layout
        from_clause = f"({self._written(commits, commits[-1])}) AS stored"
        if merge_commits := [
            commit
            for commit in commits[1:]
            if commit.mode is Mode.MERGE and commit.folder
        ]:
            key_condition = " AND ".join(
                f"stored.{key} <=> newer.{key}"
                for key in map(quoted_name, layout.merge_keys)
            )
            merge_subquery = f"({self._written(merge_commits, commits[-1])}) AS newer"
            from_clause += f" LEFT ANTI JOIN {merge_subquery} ON {key_condition} AND stored.{VERSION} < newer.{VERSION}"
        columns = ", ".join(
            f"{quoted_name(field.stored_as)} AS {quoted_name(field.name)}"
            for field in layout.fields
        )
        return f"SELECT {columns} FROM {from_clause} WHERE {DELETED} IS NOT TRUE"

    def _written(self, commits: Sequence[Version], latest_version: Version) -> str:
        types = {
            **{field.stored_as: field.type for field in latest_version.layout.fields},
            DELETED: "boolean",
        }

        def build_select(stored_columns: Sequence[str], version_number: int) -> str:
            exprs = {
                name: quoted_name(name) if name in stored_columns else "NULL"
                for name in types
            }
            columns = (
                f"CAST({exprs[name]} AS {type_}) AS {quoted_name(name)}"
                for name, type_ in types.items()
            )
            return f"SELECT {', '.join(columns)}, {version_number} AS {VERSION}"

        queries = []
        for commit in commits:
            if path := (
                (self._data / commit.folder).path if commit.folder else commit.external
            ):
                stored_columns = self._data.spark.read.parquet(path).columns
                source = quoted_name(Location(self._data.spark, path).qualified())
                queries.append(
                    f"{build_select(stored_columns, commit.number)} FROM parquet.{source}"
                )
        return " UNION ALL ".join(queries) or f"{build_select((), 0)} WHERE false"
