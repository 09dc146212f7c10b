"""Jobs that process the storage access audit trail."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.access_log import (
    StorageConfig,
    find_invalid_files,
    storage_events,
)
from wardlake.operators.access_reports import (
    compute_daily_totals,
    get_latest_storage_events,
)
from wardlake.operators.key_set import KeySet
from wardlake.sources.commit_log import Version
from wardlake.sources.lake import Lake

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrailStatus:
    """Audit trail summary: the log file count, the storage event count and the ``latest`` events."""

    log_files: int
    storage_events: int
    latest: DataFrame

    @property
    def active(self) -> bool:
        """Whether any storage access was logged."""
        return self.storage_events > 0


def check_trail(log_files: DataFrame, storage_config: StorageConfig) -> TrailStatus:
    """Verify that storage access is being logged, and warn if it is not."""
    totals = (
        compute_daily_totals(log_files, storage_config)
        .agg(F.sum("log_files"), F.sum("storage_events"))
        .fillna(0)
        .first()
    )
    status = TrailStatus(*totals, get_latest_storage_events(log_files, storage_config))
    if status.active:
        logger.info(
            "the trail is active: %d storage events in %d files",
            status.storage_events,
            status.log_files,
        )
    else:
        logger.warning(
            "no storage events in %d log files; check what the trail records",
            status.log_files,
        )
    return status


def load_storage_events(
    log_files: DataFrame, lake: Lake, storage_config: StorageConfig
) -> Version:
    """Overwrite the flattened storage events table, partitioned by day, and the invalid log files table.

    A file that produced an event is valid, so only files without events are parsed again.
    """
    table = lake.audit("storage_events")
    version = table.replace(
        storage_events(log_files, storage_config).hint("rebalance", "log_date"),
        partition_by=["log_date"],
    )
    paths_without_events = KeySet(
        log_files.select("file_path").join(
            table.read().select("file_path").distinct(), "file_path", "anti"
        )
    )
    lake.audit("invalid_log_files").replace(
        find_invalid_files(paths_without_events.matching(log_files))
    )
    return version
