"""Parquet file size statistics, measured against a table's target file size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, when, zeroifnull

from wardlake.sources.location import Location

TARGET_SIZE_PROPERTY = "write.target-file-size-bytes"

# Files larger than this multiple of the target size must be split.
SIZE_TOLERANCE = 1.5


@dataclass(frozen=True)
class FileSizes:
    """A directory's file count and ``total`` bytes. ``row_limit`` is the row cap that would split oversized files."""

    target: int
    files: int
    total: int
    row_limit: int | None

    @classmethod
    def measure(cls, directory: Location, target_bytes: int) -> FileSizes:
        """Collect statistics from file footers only. Single-row files cannot be split, so are never oversized."""
        file_size = col("file_size")
        row_count = col("count")
        files_df = (
            directory.spark.read.parquet(directory.path)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
        )
        target_row_count = greatest(
            floor(row_count * (target_bytes / file_size)), lit(1)
        )
        row_limit = F.min(
            when(
                (file_size > SIZE_TOLERANCE * target_bytes) & (row_count > 1),
                target_row_count,
            )
        )
        return cls(
            target_bytes,
            *files_df.agg(count("*"), zeroifnull(F.sum(file_size)), row_limit).first(),
        )

    @property
    def are_too_many(self) -> bool:
        """Whether files average less than half the target size, allowing for one remainder file."""
        return self.files > 1 + 2 * self.total / self.target


def compute_target_file_count(total_bytes: int, target_bytes: int) -> int:
    """Return the number of files needed to store ``total_bytes`` at the target file size."""
    return max(1, math.ceil(total_bytes / target_bytes))
