"""Event history for streaming jobs, partitioned by time so each batch reads only the partitions it needs.

The history is stored in a table instead of Spark's state store so that erasure requests can delete its rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlake.sources.commit_log import Change
from wardlake.sources.table import Table

PERIOD_COLUMN = "period"


class Journal:
    """An append-only ``table`` partitioned by the integer ``period`` column."""

    def __init__(self, table: Table, schema: StructType) -> None:
        self.table = table.create_if_missing(schema, partition_by=[PERIOD_COLUMN])

    def append(self, df: DataFrame, change: Change) -> tuple[DataFrame, int]:
        """Append ``df`` using the idempotency key of ``change``, and return the stored rows and their count."""
        version = self.table.append(df.hint("rebalance", PERIOD_COLUMN), change)
        return self.table.rows_added_by(version), version.written_rows

    def read(self, periods: Collection[int]) -> DataFrame:
        """Read the rows for the given periods, pruning all other partitions."""
        return self.table.read().filter(col(PERIOD_COLUMN).isin(sorted(periods)))
