"""End-to-end lakehouse refresh from the raw extracts through the silver, checks, consent, views and gold stages."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.errors import LakeError
from wardlake.operators.frames import union_all
from wardlake.plans.consent import publish_dimension
from wardlake.plans.gold import publish_readmission_summary
from wardlake.plans.quality import check_table
from wardlake.plans.silver import publish_patients
from wardlake.plans.views import create_role_views, register_patient_views
from wardlake.rules import PHI_AUDIT, SILVER_RULES
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake, new_run_id

logger = logging.getLogger(__name__)

STAGES = ("silver", "checks", "consent", "views", "gold")
_CHECK_SUITES = {"quality_rules": SILVER_RULES, "phi_audit": PHI_AUDIT}


@dataclass(frozen=True)
class RefreshPipeline:
    """A pipeline run over the given inputs. A new ``RefreshPipeline`` with the same ``run_id`` resumes it.

    A marker file records each completed stage. Within a stage, every commit is keyed by the run id, so
    retrying an interrupted stage does not append duplicates. Unless ``warn_only`` is set, new silver
    rows are validated before they are committed. Role views are session-scoped unless a catalog
    ``database`` is given, in which case they are registered there along with the silver patients.
    """

    patients: DataFrame
    encounters: DataFrame
    erasure_requests: DataFrame
    lake: Lake
    run_id: str = field(default_factory=new_run_id)
    warn_only: bool = False
    database: str | None = None

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``stop_after``, and return their names."""
        actions = (self._silver, self._checks, self._consent, self._views, self._gold)
        executed_stages = []
        for stage, action in zip(
            STAGES[: STAGES.index(stop_after) + 1], actions, strict=False
        ):
            marker = self.lake.root / "audit" / "runs" / self.run_id / f"{stage}.json"
            if marker.exists():
                continue
            logger.info("run %s: starting the %s stage", self.run_id, stage)
            action()
            marker.create_json({"finished_at": datetime.now(UTC)})
            executed_stages.append(stage)
        return executed_stages

    def totals(self) -> DataFrame:
        """Return the ``total`` for each ``metric`` of a completed run, computed from its output tables."""
        silver = self.lake.silver("patients")
        gold = self.lake.gold("readmission_summary")
        version = silver.committed(self.run_id)
        if not (version and gold.committed(self.run_id)):
            raise LakeError(f"run {self.run_id} has not finished")
        views = create_role_views(self.lake.spark, silver.view_name())
        dfs_to_count = {
            "quarantine_rows": self.lake.quarantine("patients")
            .read()
            .filter(col("run_id") == self.run_id),
            "consent_rows": self.lake.silver("dim_patient_consent").read(),
            **{
                f"{role}_rows": self.lake.spark.table(view)
                for role, view in views.items()
            },
        }
        metric_dfs = [
            *(
                df.agg(F.count("*").alias(metric))
                for metric, df in dfs_to_count.items()
            ),
            silver.read().agg(
                F.count("*").alias("silver_rows"),
                lit(version.change.summary["erased_rows"]).alias("erased_rows"),
            ),
            gold.read().agg(
                F.sum("total_encounters").alias("gold_encounters"),
                F.sum("readmissions_30d").alias("gold_readmissions"),
            ),
        ]
        return union_all(
            df.unpivot([], None, "metric", "total") for df in metric_dfs
        ).fillna(0)

    def _silver(self) -> None:
        validator = None if self.warn_only else self._check
        requests = self.erasure_requests
        publish_patients(
            self.patients,
            self.lake,
            erasure_requests=requests,
            inspect=validator,
            run_id=self.run_id,
        )

    def _checks(self) -> None:
        silver = self.lake.silver("patients")
        version = silver.committed(self.run_id)
        if not version.change.summary.get("inspected"):
            self._check(silver.read(), version.committed_at)

    def _check(self, df: DataFrame, written_at: datetime | None = None) -> None:
        """Run all check suites. Reports older than ``written_at`` come from a failed attempt and are not reused."""
        audit_tables, written_at = [
            self.lake.audit(suite) for suite in _CHECK_SUITES
        ], written_at or datetime.now(UTC)
        used_ids = {
            v.change.key
            for table in audit_tables
            for v in table.history()
            if v.committed_at < written_at
        }
        candidate_ids = (
            f"{self.run_id}_{attempt}" if attempt > 1 else self.run_id
            for attempt in count(1)
        )
        attempt_id = next(
            candidate for candidate in candidate_ids if candidate not in used_ids
        )
        source = self.lake.silver("patients").location.path
        run_suite = partial(
            check_table, df, lake=self.lake, source=source, run_id=attempt_id
        )
        tasks = (
            partial(run_suite, checks, suite=suite)
            for suite, checks in _CHECK_SUITES.items()
        )
        for report in run_concurrently(self.lake.spark, *tasks):
            if not self.warn_only:
                report.enforce()
            elif report.failed:
                logger.warning(
                    "going on despite failed checks: %s", ", ".join(report.failed)
                )

    def _consent(self) -> None:
        publish_dimension(
            self.lake.silver("patients"),
            self.lake.silver("dim_patient_consent"),
            run_id=self.run_id,
        )

    def _views(self) -> None:
        silver = self.lake.silver("patients")
        create_role_views(self.lake.spark, silver.view_name())
        if self.database:
            register_patient_views(silver, self.database)

    def _gold(self) -> None:
        publish_readmission_summary(self.encounters, self.lake, self.run_id)
