"""Process erasure requests from low-cost soft delete to physical purge, across runs that may be months apart."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from wardlake.operators.key_set import KeySet
from wardlake.plans.erasure import write_delete_markers
from wardlake.sources.commit_log import Change
from wardlake.sources.table import Table

_REGISTER_SCHEMA = "id string, handled_on date, deleted_rows bigint, purged_on date"


@dataclass(frozen=True)
class TablePurger:
    """Erase rows by ``id`` from a ``table`` whose superseded versions are kept for ``retention``.

    The ``register`` table tracks one row per processed request.
    """

    table: Table
    register: Table
    retention: timedelta

    def delete_and_expire(self, requests: DataFrame, run_date: date) -> list[str]:
        """Write delete markers for new requests and expire versions superseded before the retention window.

        Returns the released directories written by other runs. Idempotent for a given ``run_date``.
        """
        register = self.register.create_if_missing(_REGISTER_SCHEMA)
        commit_key = f"delete:{run_date}"
        if not register.committed(commit_key):
            new_ids = KeySet(
                requests.select("id")
                .distinct()
                .join(register.read(), "id", "left_anti")
            )
            row_counts = new_ids.keys.join(
                new_ids.matching(self.table.read()).groupBy("id").count(), "id", "left"
            )
            entries = row_counts.select(
                "id", lit(run_date), zeroifnull("count"), lit(None).cast("date")
            )
            register.merge(
                entries.toDF(*register.read().columns),
                ["id"],
                Change("handle", commit_key, run_date),
            )
        deletes = register.rows_added_by(register.committed(commit_key)).filter(
            col("deleted_rows") > 0
        )
        write_delete_markers(
            self.table,
            deletes.select("id", col("deleted_rows").alias("count")),
            commit_key,
            run_date,
        )

        past_retention = (
            v.number
            for v in self.table.history()
            if run_date - v.effective_on > self.retention
        )
        return self.table.expire_before(max(past_retention, default=1))

    def certify(self, run_date: date) -> DataFrame:
        """Scan all of the table's files, record which deleted ids are physically purged, and return the register.

        The ``status`` column is ``not_found`` if the id had no rows, ``pending`` while any file still
        contains them, and ``purged`` from the first run that finds none.
        """
        pending = self.register.read().filter(
            (col("deleted_rows") > 0) & col("purged_on").isNull()
        )
        if (pending_ids := KeySet(pending.select("id"))).count:
            stored_ids = KeySet(
                pending_ids.matching(self.table.stored_rows().select("id"))
            )
            if stored_ids.count < pending_ids.count:
                purged = stored_ids.others(pending).withColumn(
                    "purged_on", lit(run_date)
                )
                self.register.merge(
                    purged, ["id"], Change("certify", effective_on=run_date)
                )
        status = when(col("deleted_rows") == 0, "not_found").when(
            col("purged_on").isNull(), "pending"
        )
        return self.register.read().withColumn("status", status.otherwise("purged"))
