"""Joining a lookup table of unknown size to a large table: a broadcast join if small, otherwise a salted join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull
from pyspark.sql.types import NumericType

from wardlake.operators.skew import HotKeys, never_broadcast, salted_join
from wardlake.session import materialize_with_metrics, coalesce_for_row_count

MAX_BROADCAST_SETTING = "spark.wardlake.lookup.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY, _BYTES_PER_NUMBER = 48, 8


class Lookup:
    """A lookup table materialized in shared scratch space, with its row count, size and any extra ``metrics``.

    The table is broadcast if it fits within ``spark.wardlake.lookup.maxBroadcastBytes``, which avoids
    shuffling the other side of a join. The limit affects only the query plan, never the results.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        self.rows, self.figures = materialize_with_metrics(
            rows, size=zeroifnull(F.sum(_estimate_row_bytes(rows))), **metrics
        )
        self.count: int = self.figures["rows"]
        max_broadcast_bytes = int(
            rows.sparkSession.conf.get(
                MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )
        self.is_small: bool = self.figures["size"] <= max_broadcast_bytes

    def join(
        self,
        fact_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join to ``fact_df``, matching its ``on`` columns to the lookup's leading columns by position.

        If the hot keys of ``fact_df`` are known, pass them as ``hot`` to skip hot key detection when the
        lookup is large.
        """
        lookup_df = self.rows.toDF(*on, *self.rows.columns[len(on) :])
        if self.is_small:
            return fact_df.join(
                broadcast(coalesce_for_row_count(lookup_df, self.count)), list(on), how
            )
        return salted_join(fact_df, never_broadcast(lookup_df), on, how, hot)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    non_numeric_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    fixed_bytes = _BYTES_PER_ENTRY + _BYTES_PER_NUMBER * (
        len(rows.columns) - len(non_numeric_columns)
    )
    return sum(
        (
            zeroifnull(octet_length(col(name).cast("string")))
            for name in non_numeric_columns
        ),
        lit(fixed_bytes),
    )
