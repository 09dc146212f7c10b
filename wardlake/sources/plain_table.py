"""Plain Parquet tables that any tool can read: a directory containing only the current rows.

New data is written and verified in a staging directory, then swapped in with two renames. The previous
directory is kept as a backup, since this library only deletes data written by the same run. On an
object store, where a rename is a copy, readers may see an incomplete directory during the swap.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wardlake.errors import VersionError
from wardlake.functions.text import quoted_name
from wardlake.sources.commit_log import Change, Field, Layout, Mode, Version
from wardlake.sources.location import Location
from wardlake.sources.table import Verifier

# Parquet readers ignore names that start with an underscore.
_RECEIPT, _ASIDE = "_commit.json", "_aside"
_NEXT, _REPLACED = "next", "replaced-"


class PlainTable:
    """An overwrite-only Parquet table at ``path``, with owner-only permissions if ``private``."""

    def __init__(self, spark: SparkSession, path: str, private: bool = False) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        parent, _, name = self.location.path.rpartition("/")
        self._aside = Location(spark, parent) / _ASIDE / name
        self._private = private
        self._own_numbers: set[int] = set()

    def current(self) -> Version | None:
        """Return the current version, if any, first completing a swap interrupted between its two renames."""
        self._finish_swap()
        commit_file = self.location / _RECEIPT
        return (
            Version.from_json(commit_file.read_json()) if commit_file.exists() else None
        )

    def committed(self, key: str | None) -> Version | None:
        """Return the current version if it was committed with this idempotency key."""
        current = self.current()
        return current if key and current and current.change.key == key else None

    def read(self) -> DataFrame:
        """Read the current rows. Unlike with a versioned table, the next overwrite invalidates the DataFrame."""
        if not (current := self.current()):
            raise VersionError(f"nothing has been published to {self.location.path}")
        return self._rows_in(self.location, current.layout)

    def replace(
        self,
        df: DataFrame,
        change: Change | None = None,
        *,
        partition_by: Sequence[str] = (),
        verify: Verifier | None = None,
    ) -> Version:
        """Overwrite the table with ``df``. If the job fails, the previous data remains readable."""
        change = change or Change("replace")
        if existing_version := self.committed(change.key):
            return existing_version
        previous = self.current()
        layout = Layout(
            tuple(Field(name, type_, name) for name, type_ in df.dtypes),
            (),
            tuple(partition_by),
        )
        staging = self._aside / f"draft-{uuid.uuid4()}"
        observation = Observation()
        self._aside.make_folder(self._private)
        try:
            df.observe(observation, count("*").alias("rows")).write.partitionBy(
                *partition_by
            ).parquet(staging.path)
            summary = {**change.summary, "written_rows": observation.get["rows"]}
            if verify:
                summary.update(
                    verify(self._rows_in(staging, layout), observation.get["rows"])
                    or {}
                )
        except Exception:
            staging.remove()
            raise
        version_num = previous.number + 1 if previous else 1
        change = dataclasses.replace(change, summary=summary)
        version = Version(version_num, datetime.now(UTC), Mode.REPLACE, change, layout)
        (staging / _RECEIPT).create_json(dataclasses.asdict(version))
        staging.make_folder(self._private)
        self._swap_in(staging, previous)
        self._own_numbers.add(version_num)
        return version

    def rewrite(
        self, df: DataFrame, change: Change, *, verify: Verifier | None = None
    ) -> Version:
        """Replace all rows, keeping the partitioning."""
        return self.replace(
            df, change, partition_by=self.current().layout.partition_by, verify=verify
        )

    def release(self, retention: timedelta = timedelta(0)) -> list[str]:
        """Return backup and staging paths for the storage owner to delete, except backups within ``retention``."""
        self.current()
        cutoff_name = _format_backup_name(datetime.now(UTC) - retention)
        deletable = (
            name
            for name in self._aside.names()
            if not (name.startswith(_REPLACED) and name > cutoff_name)
        )
        return [(self._aside / name).path for name in deletable]

    def _swap_in(self, staging: Location, previous: Version | None) -> None:
        pending = self._aside / _NEXT
        backup = self._aside / _format_backup_name(datetime.now(UTC))
        if pending.exists():
            pending.move_to(self._aside / f"abandoned-{uuid.uuid4()}")
        staging.move_to(pending)
        if self.location.exists():
            self.location.move_to(backup)
        self._finish_swap()
        if previous and previous.number in self._own_numbers:
            backup.remove()

    def _finish_swap(self) -> None:
        if not self.location.exists() and (self._aside / _NEXT).exists():
            # A concurrent reader may complete the swap first.
            with suppress(FileExistsError):
                (self._aside / _NEXT).move_to(self.location)

    def _rows_in(self, folder: Location, layout: Layout) -> DataFrame:
        schema = ", ".join(
            f"{quoted_name(field.name)} {field.type}" for field in layout.fields
        )
        return (
            self.spark.read.schema(schema)
            .parquet(folder.path)
            .select(*(field.name for field in layout.fields))
        )


def _format_backup_name(timestamp: datetime) -> str:
    return f"{_REPLACED}{timestamp:%Y%m%d_%H%M%S_%f}"
