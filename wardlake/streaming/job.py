"""Shared streaming infrastructure for applying each micro-batch to the lake exactly once.

Spark's checkpoint tracks the files in each batch, and an interrupted batch is replayed on restart.
Every commit carries the batch's idempotency key, so a replay skips writes that were already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from wardlake.session import new_scratch_path
from wardlake.sources.commit_log import Change
from wardlake.sources.lake import Lake
from wardlake.sources.location import Location
from wardlake.sources.table import Table
from wardlake.streaming.journal import Journal

# Late records are never dropped, so state is not bounded by a watermark and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_TABLE_FOLDERS = 32


@dataclass(frozen=True)
class Batch:
    """A micro-batch: its ``rows``, row count (``size``) and an idempotency ``key`` that is stable across replays."""

    rows: DataFrame
    size: int
    key: str

    @property
    def change(self) -> Change:
        """The commit metadata that makes this batch's writes idempotent."""
        return Change("stream", self.key)


@dataclass(frozen=True)
class Rollup:
    """Partial results combined on read, so a batch can replace some without reading the others."""

    parts: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.combine(self.parts.read())


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies ``rows`` to the lake in micro-batches to update ``result``.

    The checkpoint is stored in the lake and tied to the job's tables: neither may be reset without the
    other. Tables in ``compacted`` are compacted as small directories accumulate. If ``journal`` is set,
    each batch is appended to it unchanged before being processed.
    """

    name: str
    lake: Lake
    rows: DataFrame
    apply: Callable[[Batch], object]
    result: Table | Rollup
    compacted: Sequence[Table] = ()
    output_mode: str = "append"
    journal: Journal | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing any ``trigger`` options to Spark."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        writer = writer.trigger(**trigger) if trigger else writer
        checkpoint = self.lake.root / "restricted" / "checkpoints" / self.name
        checkpoint.make_folder(private=True)

        # A query copies the session config on start, so the caller's config can be restored immediately.
        conf = self.rows.sparkSession.conf
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.start(checkpointLocation=checkpoint.path)
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._stored(batch_df, f"{self.name}:{batch_id}") as batch:
            if batch.size:
                self.apply(batch)
        for table in self.compacted:
            table.fold_recent(MAX_TABLE_FOLDERS)

    @contextmanager
    def _stored(self, batch_df: DataFrame, key: str) -> Iterator[Batch]:
        """Materialize the batch to storage, so repeated reads do not recompute it or its state."""
        if self.journal:
            yield Batch(*self.journal.append(batch_df, Change("stream", key)), key)
            return
        spark = self.lake.spark
        staging = Location(spark, new_scratch_path(spark))
        observation = Observation()
        try:
            batch_df.observe(observation, count("*").alias("rows")).write.parquet(
                staging.path
            )
            yield Batch(
                spark.read.schema(batch_df.schema).parquet(staging.path),
                observation.get["rows"],
                key,
            )
        finally:
            staging.remove()
