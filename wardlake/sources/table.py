"""Versioned tables on plain Parquet, for clusters without a table-format plug-in.

Each change is written to a new directory and becomes visible once it is added to the commit log. Files are
never overwritten, so a failed job leaves the latest version intact and earlier versions stay readable.
Upserts are merge-on-read: only changed rows are stored, and they supersede older rows with the same key.
A table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from wardlake.errors import NotVersionedError, SchemaError, VersionError
from wardlake.sources.catalog_view import CatalogViews
from wardlake.sources.commit_log import (
    DELETED,
    VERSION,
    Change,
    CommitLog,
    Field,
    Layout,
    Mode,
    Version,
)
from wardlake.sources.file_sizes import (
    SIZE_TOLERANCE,
    TARGET_SIZE_PROPERTY,
    FileSizes,
    compute_target_file_count,
)
from wardlake.sources.location import Location

logger = logging.getLogger(__name__)

# Used by merge_in_steps: the zero-based index of the change that a row belongs to.
STEP_COLUMN = "_step"

# Pre-commit validation hook, called with the written rows and the row count. Raising aborts the commit;
# any returned mapping is added to the commit summary.
Verifier = Callable[[DataFrame, int], Mapping[str, Any] | None]
KeyFilter = Callable[[DataFrame], DataFrame]


class Table:
    """A versioned table at ``path``, created on first commit, with owner-only permissions if ``private``."""

    def __init__(self, spark: SparkSession, path: str, private: bool = False) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self._private = private
        self._data = self.location / "data"
        self._log = CommitLog(self.location / "_log")
        self._view = f"table_{uuid.uuid5(uuid.NAMESPACE_URL, self.location.path).hex}"
        self._served = CatalogViews(self._log.folder / "served", self._data)
        self._own_folders: set[str] = set()

    def history(self) -> list[Version]:
        """Return all commits, oldest first, including expired versions."""
        return self._log.versions()

    def current(self) -> Version | None:
        """Return the latest version, if any."""
        return next(reversed(self.history()), None)

    def committed(self, key: str | None) -> Version | None:
        """Return the version committed with this idempotency key, if any."""
        return (
            next((v for v in self.history() if v.change.key == key), None)
            if key
            else None
        )

    def version_on(self, as_of_date: date) -> int:
        """Return the latest version number in effect on ``as_of_date``."""
        version_nums = [
            version.number
            for version in self.history()
            if version.effective_on <= as_of_date
        ]
        if not version_nums:
            raise VersionError(f"{self.location.path} had no version on {as_of_date}")
        return version_nums[-1]

    def oldest_readable(self) -> int:
        """Return the oldest unexpired version number."""
        oldest = self._log.oldest_kept()
        return oldest.number if oldest else 1

    def read(
        self, version: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table at ``version``, which defaults to the latest.

        ``only`` filters on a subset of the merge keys. It is applied before merges are resolved, so
        looking up a few keys does not shuffle the rest of the table.
        """
        commits = self._log.chain(version)
        df = self._reconciled(commits, only)
        if any(commit.mode is Mode.MERGE for commit in commits):
            df = df.filter(~col(DELETED))
        return df.drop(VERSION, DELETED)

    def rows_added_by(self, version: Version) -> DataFrame:
        """Return the rows written by a single append or replace commit."""
        return self.changes([version]).drop(VERSION, DELETED)

    def changes(self, versions: Sequence[Version]) -> DataFrame:
        """Return the rows written by ``versions``, with ``_version`` and the ``_deleted`` tombstone flag."""
        return self._written(versions, versions[-1].layout)

    def view_name(self) -> str:
        """Register a temporary view of the current rows and return its name. This session's commits refresh it."""
        self.read().createOrReplaceTempView(self._view)
        return self._view

    def serve_as(self, name: str) -> None:
        """Publish the current rows as the catalog view ``name``, refreshed by later commits from any run."""
        commits = self._log.chain(None)
        self._served.add(name)
        self._served.point_at(commits)

    def stored_rows(self) -> DataFrame:
        """Return the non-tombstone rows in all data files, including rows not visible in any version."""
        layout = self._log.chain(None)[-1].layout
        reader = self.spark.read.schema(_build_storage_schema(layout)).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(
            *((self._data / folder).path for folder in self._stored_folders())
        )
        return (
            _project_logical_columns(df, layout)
            .filter(~col(DELETED))
            .drop(VERSION, DELETED)
        )

    def create_if_missing(
        self,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> Table:
        """Commit an empty initial version if none exists, and return the table."""
        if not self.current():
            fields = _get_data_fields(self.spark.read.schema(schema).parquet())
            layout = Layout(fields, (), tuple(partition_by), dict(properties or {}))
            self._commit(
                self._draft(self._next_number(), Mode.REPLACE, Change("create"), layout)
            )
        return self

    def replace(
        self,
        df: DataFrame,
        change: Change | None = None,
        *,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        verify: Verifier | None = None,
    ) -> Version:
        """Create the table, or replace its rows, schema and properties."""
        layout = Layout(
            _get_data_fields(df), (), tuple(partition_by), dict(properties or {})
        )
        return self._write(
            df, Mode.REPLACE, change or Change("replace"), layout, verify
        )

    def rewrite(
        self, df: DataFrame, change: Change, *, verify: Verifier | None = None
    ) -> Version:
        """Replace all rows, keeping the table's schema, partitioning and properties."""
        return self._write(df, Mode.REPLACE, change, self._layout_for(df), verify)

    def append(
        self,
        df: DataFrame,
        change: Change | None = None,
        *,
        verify: Verifier | None = None,
    ) -> Version:
        """Append ``df`` to the table."""
        return self._write(
            df, Mode.APPEND, change or Change("append"), self._layout_for(df), verify
        )

    def merge(
        self, df: DataFrame, keys: Sequence[str], change: Change | None = None
    ) -> Version:
        """Upsert ``df``, replacing all existing rows that match on ``keys`` using null-safe equality."""
        return self._write(
            df, Mode.MERGE, change or Change("merge"), self._layout_for(df, keys), None
        )

    def can_delete_by(self, key: str) -> bool:
        """Return whether :meth:`delete` accepts this column, which requires that there are no other merge keys."""
        layout = self._log.chain(None)[-1].layout
        return [
            field.name
            for field in layout.fields
            if field.stored_as in layout.merge_keys
        ] in ([], [key])

    def delete(self, keys_df: DataFrame, change: Change) -> Version:
        """Soft-delete rows matching ``keys_df`` by writing tombstones. Version expiry drops the rows later."""
        non_keys = (
            field
            for field in self._log.chain(None)[-1].layout.fields
            if field.name not in keys_df.columns
        )
        tombstones = keys_df.withColumns(
            {**{f.name: lit(None).cast(f.type) for f in non_keys}, DELETED: lit(True)}
        )
        return self.merge(tombstones, keys_df.columns, change)

    def merge_in_steps(
        self, df: DataFrame, keys: Sequence[str], changes: Sequence[Change]
    ) -> None:
        """Commit one merge per entry in ``changes``, writing all their rows in a single Spark job."""
        layout = self._layout_for(df, keys)
        first_version = self._next_number()
        write_folder = f"_write={uuid.uuid4()}"
        versioned_df = (
            _stored(df, layout)
            .withColumn(VERSION, col(STEP_COLUMN) + first_version)
            .drop(STEP_COLUMN)
        )
        versioned_df.hint("rebalance", VERSION).write.partitionBy(VERSION).parquet(
            (self._data / write_folder).path
        )
        written = {
            f"{write_folder}/{name}"
            for name in (self._data / write_folder).names()
            if name.startswith(VERSION)
        }
        self._own_folders |= written
        for version_num, change in enumerate(changes, start=first_version):
            folder = f"{write_folder}/{VERSION}={version_num}"
            self._commit(
                self._draft(
                    version_num,
                    Mode.MERGE,
                    change,
                    layout,
                    folder if folder in written else None,
                )
            )

    def borrow(self, path: str) -> Version:
        """Initialize the table as a zero-copy clone of plain Parquet files, which are never modified or deleted."""
        change = Change("borrow", key=f"borrow:{path}")
        if existing_version := self.committed(change.key):
            return existing_version
        layout = Layout(_get_data_fields(self.spark.read.parquet(path)))
        draft = self._draft(self._next_number(), Mode.REPLACE, change, layout)
        return self._commit(dataclasses.replace(draft, external=path))

    def alter(self, fields: Sequence[Field], change: Change) -> Version:
        """Commit a schema change without rewriting any data files."""
        layout = dataclasses.replace(
            self._log.chain(None)[-1].layout, fields=tuple(fields)
        )
        missing_columns = {*layout.merge_keys, *layout.partition_by} - {
            field.stored_as for field in fields
        }
        if missing_columns:
            raise SchemaError(
                f"cannot drop key or partition columns: {sorted(missing_columns)}"
            )
        return self._commit(
            self._draft(self._next_number(), Mode.ALTER, change, layout)
        )

    def compact(self) -> None:
        """Rewrite the current rows into one directory, using the table's target file size if set.

        Does nothing if the table is already compact.
        """
        commits = self._log.chain(None)
        folders = [self._data / commit.folder for commit in commits if commit.folder]
        target_size = _get_target_file_size(commits[-1].layout)
        is_compact = len(folders) <= 1
        if (
            is_compact
            and folders
            and target_size
            and commits[-1].change.operation != "compact"
        ):
            sizes = FileSizes.measure(folders[0], target_size)
            is_compact = not (sizes.row_limit or sizes.are_too_many)
        if not is_compact:
            num_files = target_size and compute_target_file_count(
                sum(folder.size() for folder in folders), target_size
            )
            self._write(
                self.read(),
                Mode.REPLACE,
                Change("compact"),
                commits[-1].layout,
                None,
                num_files,
            )

    def fold_recent(self, max_folders: int) -> None:
        """Compact the newest directories once there are more than ``max_folders``, skipping large older ones.

        A directory is included only if it has at most twice as many rows as all newer ones combined, so each
        row is rewritten a logarithmic number of times, however long a stream runs.
        """
        commits = self._log.chain(None)
        if sum(commit.folder is not None for commit in commits) <= max_folders:
            return
        recent = [commits.pop()]
        while commits[1:] and commits[-1].mode is recent[0].mode:
            if len(recent) > 1 and commits[-1].written_rows > 2 * sum(
                commit.written_rows for commit in recent
            ):
                break
            recent.insert(0, commits.pop())
        first, layout = recent[0], recent[-1].layout
        if len(recent) == 1 or first.mode not in (Mode.APPEND, Mode.MERGE):
            self.compact()
            return
        version_num = self._next_number()
        folder, count = self._write_folder(
            self._reconciled(recent).drop(VERSION), version_num, layout
        )
        draft = self._draft(
            version_num,
            first.mode,
            Change("compact", summary={"written_rows": count}),
            layout,
            folder,
        )
        self._commit(
            dataclasses.replace(draft, folds_from=first.folds_from or first.number)
        )

    def expire_before(self, version_num: int) -> list[str]:
        """Expire versions before ``version_num`` and :meth:`release` the data that only they reference.

        The oldest retained version is rewritten first if its files still contain deleted rows or dropped
        columns. Versions that were compacted into the same later directory can only expire together.
        """
        for commit in reversed(self.history()):
            if commit.folds_from and commit.folds_from <= version_num < commit.number:
                version_num = commit.folds_from - 1
        if version_num > self.oldest_readable():
            commits = self._log.chain(version_num)
            oldest = commits[-1]
            if any(c.mode in (Mode.MERGE, Mode.ALTER) for c in commits):
                folder, _ = self._write_folder(
                    self.read(version_num), version_num, oldest.layout
                )
                oldest = dataclasses.replace(oldest, mode=Mode.REPLACE, folder=folder)
            self._log.expire_before(oldest)
        self._update_views()
        return self.release()

    def release(self) -> list[str]:
        """Delete directories written by this instance that no readable version references.

        Unreferenced directories from other runs are left in place and returned for the storage owner to delete.
        """
        oldest_version = self.oldest_readable()
        referenced = {
            commit.folder
            for commit in self._log.chain(oldest_version)
            + self.history()[oldest_version:]
        }
        for folder in self._own_folders - referenced:
            self._discard(folder)
        return [
            (self._data / folder).path
            for folder in self._stored_folders()
            if folder not in referenced
        ]

    def _stored_folders(self) -> list[str]:
        paths = (
            f"{parent}/{name}"
            for parent in self._data.names()
            for name in (self._data / parent).names()
        )
        return [folder for folder in paths if not folder.endswith("_SUCCESS")]

    def _reconciled(
        self, commits: Sequence[Version], only: KeyFilter | None = None
    ) -> DataFrame:
        """Resolve merges across ``commits``, dropping superseded rows but keeping the latest tombstones."""
        layout = commits[-1].layout

        def read_filtered(selected_commits: Sequence[Version]) -> DataFrame:
            written_df = self._written(selected_commits, layout)
            return only(written_df) if only else written_df

        df = read_filtered(commits)
        if merges := [
            commit
            for commit in commits[1:]
            if commit.mode is Mode.MERGE and commit.folder
        ]:
            keys = [
                field.name
                for field in layout.fields
                if field.stored_as in layout.merge_keys
            ]
            join_conditions = [
                col(f"rows.{key}").eqNullSafe(col(f"newer.{key}")) for key in keys
            ]
            join_conditions.append(col(f"rows.{VERSION}") < col(f"newer.{VERSION}"))
            # Neither side is aggregated, so Spark's skew join optimization can split a hot key in the older rows.
            df = df.alias("rows").join(
                read_filtered(merges).alias("newer"), join_conditions, "left_anti"
            )
        return df

    def _write(
        self,
        df: DataFrame,
        mode: Mode,
        change: Change,
        layout: Layout,
        verify: Verifier | None,
        num_files: int | None = None,
    ) -> Version:
        if existing_version := self.committed(change.key):
            self._update_views()
            return existing_version
        version_num = self._next_number()
        folder, count = self._write_folder(df, version_num, layout, num_files)
        summary = {**change.summary, "written_rows": count}
        if verify:
            staged_df = self.rows_added_by(
                self._draft(version_num, mode, change, layout, folder)
            )
            try:
                summary.update(verify(staged_df, count) or {})
            except Exception:
                self._discard(folder)
                raise
        change = dataclasses.replace(change, summary=summary)
        return self._commit(self._draft(version_num, mode, change, layout, folder))

    def _write_folder(
        self,
        df: DataFrame,
        version_num: int,
        layout: Layout,
        num_files: int | None = None,
    ) -> tuple[str | None, int]:
        """Write ``df`` to an uncommitted directory in about ``num_files`` files. Empty output is discarded.

        The compression ratio is only known after writing, so files that miss the table's
        target size are resized by rewriting them to a new directory.
        """
        folder, count = self._write_files(
            _stored(df, layout), version_num, layout, num_files, None
        )
        target_size = _get_target_file_size(layout)
        while (
            folder
            and target_size
            and (
                num_files or (self._data / folder).size() > SIZE_TOLERANCE * target_size
            )
        ):
            sizes = FileSizes.measure(self._data / folder, target_size)
            can_compact = num_files and sizes.are_too_many and not layout.partition_by
            if not (sizes.row_limit or can_compact):
                break
            # Stop compacting once any file has had to be split, so that the loop terminates.
            num_files = (
                None
                if sizes.row_limit
                else compute_target_file_count(sizes.total, target_size)
            )
            written_df = self.spark.read.schema(_build_storage_schema(layout)).parquet(
                (self._data / folder).path
            )
            new_folder, _ = self._write_files(
                written_df.drop("_write", VERSION),
                version_num,
                layout,
                num_files,
                sizes.row_limit,
            )
            self._discard(folder)
            folder = new_folder
        return folder, count

    def _write_files(
        self,
        df: DataFrame,
        version_num: int,
        layout: Layout,
        num_files: int | None,
        row_limit: int | None,
    ) -> tuple[str | None, int]:
        folder = f"_write={uuid.uuid4()}/{VERSION}={version_num}"
        self._own_folders.add(folder)
        if num_files:
            df = (
                df.hint("rebalance", *layout.partition_by)
                if layout.partition_by
                else df.repartition(num_files)
            )
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
            *layout.partition_by
        )
        (
            writer.option("maxRecordsPerFile", row_limit) if row_limit else writer
        ).parquet((self._data / folder).path)
        if count := observation.get["rows"]:
            return folder, count
        self._discard(folder)
        return None, 0

    def _discard(self, folder: str | None) -> None:
        if folder in self._own_folders:
            (self._data / folder).remove()
            self._own_folders.remove(folder)

    def _next_number(self) -> int:
        if not self._log.folder.exists():
            if self.location.names():
                raise NotVersionedError(
                    f"{self.location.path} holds a plain table; migrate it first"
                )
            self.location.make_folder(self._private)
            self._log.folder.make_folder()
        return len(self.history()) + 1

    def _draft(
        self,
        version_num: int,
        mode: Mode,
        change: Change,
        layout: Layout,
        folder: str | None = None,
    ) -> Version:
        now, previous = datetime.now(UTC), self.current()
        return Version(
            version_num,
            max(now, previous.committed_at) if previous else now,
            mode,
            change,
            layout,
            folder,
        )

    def _commit(self, version: Version) -> Version:
        self._log.add(version)
        change = version.change
        logger.info(
            "%s is at version %d: %s %s",
            self.location.path,
            version.number,
            change.operation,
            change.summary,
        )
        self._update_views()
        return version

    def _update_views(self) -> None:
        if self.spark.catalog.tableExists(self._view):
            self.view_name()
        if self._served.names():
            self._served.point_at(self._log.chain(None))

    def _layout_for(self, df: DataFrame, keys: Sequence[str] = ()) -> Layout:
        """Validate the schema of ``df`` and the merge ``keys`` against the table, and return the layout to write."""
        current = self.current()
        layout = current.layout if current else Layout(_get_data_fields(df))
        actual, expected = (
            {f.name: f.type for f in fields}
            for fields in (_get_data_fields(df), layout.fields)
        )
        if actual != expected:
            raise SchemaError(
                f"{self.location.path} has the columns {expected}, not {actual}"
            )
        if not keys:
            return layout
        merge_keys = tuple(
            field.stored_as for field in layout.fields if field.name in keys
        )
        if len(merge_keys) != len(keys) or layout.merge_keys not in ((), merge_keys):
            raise SchemaError(f"{self.location.path} cannot be merged by {list(keys)}")
        return dataclasses.replace(layout, merge_keys=merge_keys)

    def _written(self, commits: Sequence[Version], layout: Layout) -> DataFrame:
        """Read all rows written by ``commits`` using ``layout``. Columns missing from older files are null."""
        schema = _build_storage_schema(layout)
        folders = [
            (self._data / commit.folder).path for commit in commits if commit.folder
        ]
        read_options = {"basePath": self._data.path} if folders else {}
        df = self.spark.read.schema(schema).options(**read_options).parquet(*folders)
        if commits[0].external:
            external_df = self.spark.read.schema(schema).parquet(commits[0].external)
            external_df = external_df.withColumn(VERSION, lit(commits[0].number))
            df = external_df.unionByName(df) if folders else external_df
        return _project_logical_columns(df, layout)


def build_step_column(values: Sequence, column: str) -> Column:
    """Build ``STEP_COLUMN`` as the zero-based index of ``column`` in ``values``, which has one value per change."""
    return (array_position(lit(list(values)), col(column)) - 1).alias(STEP_COLUMN)


def _get_data_fields(df: DataFrame) -> tuple[Field, ...]:
    return tuple(
        Field(name, type_, name)
        for name, type_ in df.dtypes
        if name not in (DELETED, STEP_COLUMN)
    )


def _get_target_file_size(layout: Layout) -> int | None:
    return (
        int(layout.properties[TARGET_SIZE_PROPERTY])
        if TARGET_SIZE_PROPERTY in layout.properties
        else None
    )


def _build_storage_schema(layout: Layout) -> str:
    columns = [f"`{field.stored_as}` {field.type}" for field in layout.fields]
    return ", ".join(
        [*columns, f"{DELETED} boolean", "_write string", f"{VERSION} int"]
    )


def _project_logical_columns(df: DataFrame, layout: Layout) -> DataFrame:
    columns = [f"`{field.stored_as}` AS `{field.name}`" for field in layout.fields]
    return df.selectExpr(*columns, VERSION, f"{DELETED} <=> true AS {DELETED}")


def _stored(df: DataFrame, layout: Layout) -> DataFrame:
    metadata_columns = [name for name in (DELETED, STEP_COLUMN) if name in df.columns]
    return df.selectExpr(
        *(f"`{field.name}` AS `{field.stored_as}`" for field in layout.fields),
        *metadata_columns,
    )
