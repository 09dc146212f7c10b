"""Block list of erased patient ids. Every job that ingests patients checks it to prevent their re-ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlake.operators.frames import union_all
from wardlake.sources.commit_log import Change
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table


def block_list(lake: Lake) -> Table:
    """Return the table of blocked source ids, which may contain duplicate ``id`` values."""
    return lake.restricted("blocked_ids")


def block(ids: DataFrame, lake: Lake, run_id: str | None = None) -> None:
    """Append each ``id`` that is not already on the block list."""
    new_ids = exclude_blocked_ids(ids.select("id").dropna().distinct(), lake)
    block_list(lake).append(new_ids, Change("block", run_id))


def exclude_blocked_ids(df: DataFrame, lake: Lake) -> DataFrame:
    """Return the rows whose ``id`` is not on the block list."""
    table = block_list(lake)
    return (
        df.join(table.read(), "id", "left_anti").select(*df.columns)
        if table.current()
        else df
    )


def add_blocked_id_requests(requests: DataFrame | None, lake: Lake) -> DataFrame | None:
    """Union any erasure ``requests`` with an undated request per blocked id. Return None if neither exists."""
    request_dfs = [] if requests is None else [requests]
    if block_list(lake).current():
        request_dfs.append(
            block_list(lake).read().withColumn("requested_on", lit(None).cast("date"))
        )
    return union_all(request_dfs) if request_dfs else None
