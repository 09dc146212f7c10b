"""Commands for publishing silver and gold tables."""

from __future__ import annotations

from datetime import timedelta

from wardlake.cli.options import Invocation
from wardlake.cli.registry import command
from wardlake.errors import LakeError
from wardlake.models.return_risk import train_and_score
from wardlake.operators.deidentify import PROFILES
from wardlake.operators.free_text import redact_descriptions
from wardlake.operators.patient_rows import get_well_formed_rows
from wardlake.operators.readmission import READMISSION_DAYS
from wardlake.plans import gold, silver
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.delivery_gate import publish_checked_deliveries
from wardlake.plans.refresh import RefreshPipeline
from wardlake.queries.readmissions import SUBTOTAL_ATTRIBUTES
from wardlake.rules import AUDITS
from wardlake.sources.lake import new_run_id


@command(
    "patients encounters erasure-requests lake", "run-id warn-only database stop-after"
)
def refresh(call: Invocation) -> None:
    """Refresh the lakehouse from raw extracts by running the silver, checks, consent, views and gold stages."""
    input_dfs = [
        call.read(name) for name in ("patients", "encounters", "erasure-requests")
    ]
    pipeline = RefreshPipeline(
        *input_dfs,
        call.lake,
        call.args.run_id or new_run_id(),
        call.args.warn_only,
        call.args.database,
    )
    pipeline.run(call.args.stop_after)


@command("patients lake", "updates")
def mint_tokens(call: Invocation) -> None:
    """Generate missing tokens for patients in the extract and updates, then verify the crosswalk."""
    ids_df = get_well_formed_rows(call.read("patients")).select("id")
    crosswalk = Crosswalk(call.lake)
    crosswalk.extend(
        ids_df.union(call.read("updates").select("id")) if call.args.updates else ids_df
    )
    crosswalk.verify()


@command("patients lake", "erasure-requests profile gate run-id")
def deidentify_patients(call: Invocation) -> None:
    """Replace the silver patient table with the de-identified extract."""
    silver.publish_patients(
        call.read("patients"),
        call.lake,
        PROFILES[call.args.profile],
        erasure_requests=call.read("erasure-requests"),
        gate=AUDITS.get(call.args.gate, ()),
        run_id=call.args.run_id,
    )


@command("encounters lake", "run-id")
def deidentify_encounters(call: Invocation) -> None:
    """Replace the silver encounter table, using the silver patient tokens."""
    silver.publish_encounters(call.read("encounters"), call.lake, call.args.run_id)


@command("encounters lake", "run-id")
def shift_dates(call: Invocation) -> None:
    """Replace the date-shifted encounter table, using a secret day offset per patient."""
    silver.publish_shifted_encounters(
        call.read("encounters"), call.lake, call.args.run_id
    )


@command("updates lake", "run-id")
def publish_updates(call: Invocation) -> None:
    """Upsert each patient's latest update into silver without validating the deliveries."""
    silver.publish_updates(call.read("updates"), call.lake, call.args.run_id)


@command("lake", "encounters conditions claims input patients run-id")
def tokenize_tables(call: Invocation) -> None:
    """Copy tables with the patient column tokenized, redacting descriptions if the patient extract is provided."""
    extracts = {
        name: call.read(name) for name in ("encounters", "conditions", "claims")
    }
    tables = {name: df for name, df in extracts.items() if df is not None}
    tables |= {
        name: df.toDF(*map(str.lower, df.columns))
        for name, df in call.further_inputs().items()
    }
    if not tables:
        raise LakeError("name at least one table to tokenise")
    if call.args.patients:
        patients_df = get_well_formed_rows(call.read("patients"))
        for name in [
            name for name, df in tables.items() if "description" in df.columns
        ]:
            tables[name] = redact_descriptions(tables[name], patients_df).drop(
                "redacted"
            )
    silver.tokenize_tables(tables, call.lake, call.args.run_id)


@command("updates lake", "erasure-requests")
def publish_deliveries(call: Invocation) -> None:
    """Merge deliveries that pass the data quality rules into silver and withhold those that fail."""
    results_df = publish_checked_deliveries(
        call.read("updates"), call.lake, call.read("erasure-requests")
    )
    results_df.orderBy("delivered_on", ascending=False).show(truncate=False)


@command("encounters lake")
def readmission_summary(call: Invocation) -> None:
    """Replace the gold summary of 30-day readmissions per demographic group."""
    gold.publish_readmission_summary(call.read("encounters"), call.lake)


@command("patients encounters consent-events erasure-requests lake")
def consented_summary(call: Invocation) -> None:
    """Replace the gold readmission rates for patients who have not opted out."""
    patients_df = get_well_formed_rows(call.read("patients"))
    encounters_df = call.read("encounters")
    events_df = call.read("consent-events")
    requests_df = call.read("erasure-requests")
    gold.publish_consented_summary(
        encounters_df, patients_df, events_df, requests_df, call.lake
    )


@command("patients encounters lake")
def protected_subtotals(call: Invocation) -> None:
    """Replace the gold readmission subtotals, applying small-cell and complementary suppression."""
    patients_df = get_well_formed_rows(call.read("patients"))
    gold.publish_protected_subtotals(
        call.read("encounters"), patients_df, SUBTOTAL_ATTRIBUTES, call.lake
    )


@command("encounters lake", "day")
def monthly_readmissions(call: Invocation) -> None:
    """Update the monthly gold counts with encounters that landed by the given date (default: all encounters)."""
    gold.update_monthly_counts(
        call.read("encounters"), call.lake.gold("monthly_readmissions"), call.args.day
    )


@command("patients encounters day lake")
def score_risk(call: Invocation) -> None:
    """Score readmission risk for discharges on or after the given date, using a new model trained on earlier ones."""
    patients_df = get_well_formed_rows(call.read("patients"))
    encounters_df = call.read("encounters")
    model_dir = call.lake.root / "models" / "return_risk" / new_run_id()
    train_before = call.args.day - timedelta(days=READMISSION_DAYS)
    scored_df = train_and_score(
        encounters_df, patients_df, model_dir, train_before, call.args.day
    )
    call.lake.restricted("discharge_risks").replace(scored_df)
