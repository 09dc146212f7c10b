"""Commands for consent and erasure."""

from __future__ import annotations

from datetime import UTC, datetime

from wardlake.cli.options import Invocation
from wardlake.cli.registry import command
from wardlake.errors import RemovalPendingError
from wardlake.operators.erasure_scope import expand_requests_to_linked_ids
from wardlake.operators.patient_rows import get_well_formed_rows
from wardlake.plans import consent, erasure
from wardlake.plans.purge import TablePurger
from wardlake.sources.lake import new_run_id
from wardlake.sources.table import Table


@command("table dimension", "erasure-share")
def consent_dimension(call: Invocation) -> None:
    """Create or replace the consent dimension of a silver patient table."""
    consent.publish_dimension(
        call.table, Table(call.spark, call.args.dimension), call.args.erasure_share
    )


@command("patients consent-events erasure-requests lake", "run-id")
def merge_consent(call: Invocation) -> None:
    """Merge consent events and erasure requests into the consent register."""
    consent.register_patients(get_well_formed_rows(call.read("patients")), call.lake)
    events_df = call.read("consent-events")
    requests_df = call.read("erasure-requests")
    consent.merge_consent(
        events_df, requests_df, call.lake, call.args.run_id or new_run_id()
    )


@command("table erasure-requests", "retention-days")
def erase(call: Invocation) -> None:
    """Erase the requested IDs from one table."""
    erasure.erase_requested_ids(
        call.table, call.read("erasure-requests"), call.retention
    )


@command("table register erasure-requests retention-days", "day")
def purge(call: Invocation) -> None:
    """Write tombstones for newly requested IDs in one table and certify which earlier IDs are physically deleted."""
    purger = TablePurger(
        call.table, Table(call.spark, call.args.register), call.retention
    )
    run_date = call.args.day or datetime.now(UTC).date()
    pending_dirs = purger.delete_and_expire(call.read("erasure-requests"), run_date)
    purger.certify(run_date).groupBy("status").count().show()
    if pending_dirs:
        raise RemovalPendingError(pending_dirs)


@command("erasure-requests lake", "patients retention-days run-id")
def erase_everywhere(call: Invocation) -> None:
    """Apply erasure requests across the lake, including linked IDs if the patient extract is provided."""
    requests_df = call.read("erasure-requests")
    if call.args.patients:
        requests_df = expand_requests_to_linked_ids(
            requests_df, get_well_formed_rows(call.read("patients"))
        )
    erasure.erase_everywhere(requests_df, call.lake, call.retention, call.args.run_id)
