"""Jobs that process right-to-erasure requests.

Rows are removed in two steps: a commit deletes them logically, and expiry releases their data files. This
library deletes only files written by the same run. While other files remain, the erasure is reported as pending.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    right,
    sha2,
    to_json,
    transform,
    zeroifnull,
)

from wardlake.errors import RemovalPendingError, VerificationError
from wardlake.functions.text import UUID_LENGTH
from wardlake.operators.frames import union_all
from wardlake.operators.key_set import KeySet
from wardlake.plans.block_list import block
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.holdings import (
    SOURCE_ID_DATASETS,
    CROSSWALK_DATASET,
    FieldExtractor,
    PatientDataset,
    get_source_id_datasets,
    get_token_datasets,
    get_existing_datasets,
    find_unregistered_tables,
)
from wardlake.plans.maintenance import expire_superseded
from wardlake.plans.profiling import redact_raw_values, list_profile_tables
from wardlake.session import run_concurrently, materialize
from wardlake.sources.commit_log import Change
from wardlake.sources.evolution import align_columns
from wardlake.sources.lake import Lake, new_run_id
from wardlake.sources.plain_table import PlainTable
from wardlake.sources.table import Table

logger = logging.getLogger(__name__)

# Erasure log statuses. COMPLETE: no file contains the rows. RETAINED: earlier versions contain them until
# retention expires. PENDING: released folders contain them until the storage owner deletes those folders.
COMPLETE = "complete"
RETAINED = "retained"
PENDING = "pending"


def hard_delete_ids(
    table: Table | PlainTable,
    ids: KeySet,
    id_selector: str | FieldExtractor = "id",
    deleted_count: int | None = None,
) -> int:
    """Rewrite the table without the rows matching ``ids``. Record the deleted count in the history and return it.

    The new files are checked for the ids before they are committed. A table with no matching rows
    is left unchanged. Pass a freshly computed ``deleted_count`` to avoid an extra table scan.
    """
    deleted_df, retained_df = _split_by_ids(table.read(), ids, id_selector)
    deleted_count = deleted_df.count() if deleted_count is None else deleted_count

    def verify_ids_deleted(written_df: DataFrame, _: int) -> None:
        if remaining_count := ids.matching(
            _extract_candidate_ids(written_df, id_selector), "id"
        ).count():
            raise VerificationError(
                f"{remaining_count} erased ids would remain in {table.location.path}"
            )

    if deleted_count:
        table.rewrite(
            retained_df,
            Change("erase", summary={"deleted_rows": deleted_count}),
            verify=verify_ids_deleted,
        )
    return deleted_count


def write_delete_markers(
    table: Table,
    id_counts_df: DataFrame,
    commit_key: str | None = None,
    effective_on: date | None = None,
) -> int:
    """Commit one delete marker per id in ``id_counts_df``, and return the sum of its per-id row ``count`` column."""
    if deleted_count := id_counts_df.agg(zeroifnull(F.sum("count"))).first()[0]:
        table.delete(
            id_counts_df.drop("count"),
            Change("erase", commit_key, effective_on, {"deleted_rows": deleted_count}),
        )
    return deleted_count


def erase_requested_ids(table: Table, requests: DataFrame, retention: timedelta) -> int:
    """Erase the requested ids from one table, expire versions past ``retention``, and return the deleted row count.

    Raises ``RemovalPendingError`` while released folders written by other runs remain.
    """
    deleted_count = _erase_from_table(
        table, KeySet(requests.select("id")), "id", retention
    )
    if pending_folders := expire_superseded(table, retention):
        raise RemovalPendingError(pending_folders)
    return deleted_count


def erase_everywhere(
    requests: DataFrame,
    lake: Lake,
    retention: timedelta = timedelta(0),
    run_id: str | None = None,
) -> DataFrame:
    """Erase and block the requesting patients in every table of the lake, and return the logged certificate.

    A request may specify a source id or a token. Row counts are stored before anything is deleted, so a
    run resumed with the same ``run_id`` logs the original counts. The crosswalk is erased
    last, because a resumed run needs it to look up the tokens.

    While released folders written by other runs remain, the erasure is logged as pending, with those folders
    in the log's history, and ``RemovalPendingError`` is raised. Resume the run once they are deleted.
    """
    run_id = run_id or new_run_id()
    if unregistered_tables := find_unregistered_tables(lake):
        logger.warning(
            "erasure does not cover these tables, which must be rebuilt or checked by hand: %s",
            unregistered_tables,
        )

    requests = requests.select("id", "requested_on")
    crosswalk = Crosswalk(lake)
    if crosswalk.table.current():
        detokenized_df = (
            requests.withColumnRenamed("id", "token")
            .distinct()
            .join(crosswalk.lookup("id", "token"), "token")
        )
        requests = requests.unionByName(detokenized_df.drop("token"))
    ids = KeySet(requests.select("id"))

    plans_table = lake.restricted("erasure_plans")
    is_resumed = plans_table.committed(run_id) is not None
    plan_version, _ = run_concurrently(
        lake.spark,
        partial(
            plans_table.append,
            _build_erasure_certificate(requests, ids, lake),
            Change("plan", run_id),
        ),
        partial(block, ids.keys, lake, run_id),
    )
    certificate_df = plans_table.rows_added_by(plan_version)
    count_columns = [
        dataset.figure
        for dataset in SOURCE_ID_DATASETS
        if dataset.figure and isinstance(dataset.where, str)
    ]
    row_counts = (
        {}
        if is_resumed
        else certificate_df.agg(*(F.sum(name).alias(name) for name in count_columns))
        .first()
        .asDict()
    )

    def erase_dataset(
        dataset: PatientDataset, table: Table | PlainTable, keys: KeySet
    ) -> list[str]:
        _erase_from_table(
            table, keys, dataset.where, retention, row_counts.get(dataset.figure)
        )
        return expire_superseded(table, retention)

    def redact_profile(profile: Table) -> list[str]:
        redact_raw_values(profile, run_id)
        return expire_superseded(profile, retention)

    tasks = [
        partial(erase_dataset, *target, ids)
        for target in get_existing_datasets(lake, get_source_id_datasets(lake))
    ]
    tasks += [
        partial(redact_profile, profile)
        for profile in list_profile_tables(lake)
        if ids.count
    ]
    if tokenized_targets := get_existing_datasets(lake, get_token_datasets(lake)):
        tokens = _expand_ids_with_tokens(ids, crosswalk)
        tasks += [
            partial(erase_dataset, *target, tokens) for target in tokenized_targets
        ]
    pending_folders = [
        folder
        for released_folders in run_concurrently(lake.spark, *tasks)
        for folder in released_folders
    ]
    if crosswalk.table.current():
        pending_folders += erase_dataset(CROSSWALK_DATASET, crosswalk.table, ids)

    status = PENDING if pending_folders else RETAINED if retention else COMPLETE
    audit_columns = {
        "run_id": lit(run_id),
        "erased_at": current_timestamp(),
        "status": lit(status),
    }
    log_table = lake.restricted("erasure_log")
    change = Change("log", f"{run_id}:{status}", summary={"folders": pending_folders})
    log_version = log_table.append(
        align_columns(log_table, certificate_df.withColumns(audit_columns)), change
    )
    if pending_folders:
        raise RemovalPendingError(pending_folders)
    return log_table.rows_added_by(log_version).drop(*audit_columns)


def _erase_from_table(
    table: Table | PlainTable,
    ids: KeySet,
    id_selector: str | FieldExtractor,
    retention: timedelta,
    deleted_count: int | None = None,
) -> int:
    """Erase ``ids``, preferring delete markers if old versions are retained. Expiry applies them all in one rewrite."""
    if (
        retention
        and isinstance(table, Table)
        and isinstance(id_selector, str)
        and table.can_delete_by(id_selector)
    ):
        return write_delete_markers(
            table,
            materialize(
                ids.matching(table.read(), id_selector).groupBy(id_selector).count()
            ),
        )
    return hard_delete_ids(table, ids, id_selector, deleted_count)


def _build_erasure_certificate(
    requests: DataFrame, ids: KeySet, lake: Lake
) -> DataFrame:
    reported_datasets = [dataset for dataset in SOURCE_ID_DATASETS if dataset.figure]
    matched_dfs = (
        ids.matching(_extract_candidate_ids(table.read(), dataset.where)).withColumn(
            "figure", lit(dataset.figure)
        )
        for dataset, table in get_existing_datasets(lake, reported_datasets)
    )
    requested_df = requests.select(
        "id", "requested_on", lit(None).cast("string").alias("figure")
    )
    count_exprs = [
        count_if(col("figure") == dataset.figure).alias(dataset.figure)
        for dataset in reported_datasets
    ]
    return (
        union_all([requested_df, *matched_dfs])
        .groupBy("id")
        .agg(F.min("requested_on").alias("requested_on"), *count_exprs)
    )


def _expand_ids_with_tokens(ids: KeySet, crosswalk: Crosswalk) -> KeySet:
    if not crosswalk.table.current():
        return ids
    return KeySet(
        ids.keys.union(ids.matching(crosswalk.lookup("id", "token")).select("token"))
    )


def _extract_candidate_ids(
    df: DataFrame, id_selector: str | FieldExtractor, *passthrough_columns: str
) -> DataFrame:
    """Return one row per candidate ``id`` in each input row."""
    if isinstance(id_selector, str):
        return df.select(col(id_selector).alias("id"), *passthrough_columns)
    suffixes = transform(id_selector(df), lambda field: right(field, lit(UUID_LENGTH)))
    return df.select(
        explode(array_distinct(suffixes)).alias("id"), *passthrough_columns
    )


def _split_by_ids(
    df: DataFrame, ids: KeySet, id_selector: str | FieldExtractor
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that contain one of the ids and rows that do not."""
    if isinstance(id_selector, str):
        return ids.matching(df, id_selector), ids.others(df, id_selector)
    # Concatenated records have no key, so use a hash of their fields as a surrogate key.
    keyed_df = df.withColumn("_digest", sha2(to_json(id_selector(df)), 256))
    matched_keys = KeySet(
        ids.matching(
            _extract_candidate_ids(keyed_df, id_selector, "_digest"), "id"
        ).select("_digest")
    )
    return matched_keys.matching(keyed_df).drop("_digest"), matched_keys.others(
        keyed_df
    ).drop("_digest")
