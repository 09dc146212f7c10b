"""Commands for ingesting delivered files and records into the lake."""

from __future__ import annotations

from wardlake.cli.options import INPUT_OPTIONS, Invocation
from wardlake.cli.registry import command
from wardlake.errors import LakeError
from wardlake.operators.access_log import StorageConfig
from wardlake.operators.patient_lines import reconcile_files, recover_trailing_records
from wardlake.operators.patient_rows import get_well_formed_rows
from wardlake.plans import access, deliveries, ingest
from wardlake.sources.catalog import register_csv_tables
from wardlake.sources.inputs import (
    read_access_log,
    read_landing_stream,
    read_lines,
    read_numbered_lines,
)
from wardlake.streaming.index import STREAMS


@command("lines lake", "run-id")
def load_patients(call: Invocation) -> None:
    """Load patient CSV files into a columnar table, and quarantine lines with too many fields."""
    ingest.load_patient_lines(
        read_lines(call.spark, call.args.lines), call.lake, call.args.run_id
    )


@command("lines lake")
def reconcile_lines(call: Invocation) -> None:
    """Reconcile line counts for patient CSV files and recover complete records from concatenated lines."""
    lines_df = read_numbered_lines(call.spark, call.args.lines)
    call.lake.audit("file_reconciliation").replace(reconcile_files(lines_df))
    call.lake.restricted("recovered_patients").replace(
        recover_trailing_records(lines_df)
    )


@command("encounters lake", "run-id")
def load_encounters(call: Invocation) -> None:
    """Load raw encounters into a typed table with one current row per encounter."""
    ingest.load_typed_encounters(call.read("encounters"), call.lake, call.args.run_id)


@command("logs lake")
def load_access_log(call: Invocation) -> None:
    """Flatten the audit log files into a table of storage events."""
    access.load_storage_events(
        read_access_log(call.spark, call.args.logs),
        call.lake,
        StorageConfig.configured(call.spark),
    )


@command("lake", "patients encounters conditions claims input")
def crawl(call: Invocation) -> None:
    """Infer the schemas of the given raw tables and store them as the catalog."""
    extracts = {
        INPUT_OPTIONS[name]: call.read(name)
        for name in ("patients", "encounters", "conditions", "claims")
    }
    tables = {
        name: df for name, df in extracts.items() if df is not None
    } | call.further_inputs()
    if not tables:
        raise LakeError("name at least one table to crawl")
    ingest.crawl_tables(tables, call.lake)


@command("raw database")
def crawl_folder(call: Invocation) -> None:
    """Register a directory's CSV tables in the catalog without copying the data."""
    for name, df in register_csv_tables(
        call.spark, call.args.raw, call.args.database
    ).items():
        print(name, *df.columns, sep="\t")


@command("updates lake", "patients erasure-requests")
def apply_deliveries(call: Invocation) -> None:
    """Merge new deliveries into the restricted patient table, optionally initializing it from a base extract."""
    if call.args.patients:
        deliveries.initialize_patient_table(
            get_well_formed_rows(call.read("patients")), call.lake
        )
    deliveries.apply_deliveries(
        call.read("updates"), call.lake, call.read("erasure-requests")
    )


@command("day patients updates lake")
def retract_delivery(call: Invocation) -> None:
    """Roll back one day's delivery in the restricted patient table, preserving all other deliveries and erasures."""
    deliveries.retract(
        call.args.day,
        get_well_formed_rows(call.read("patients")),
        call.read("updates"),
        call.lake,
    )


@command("job landing lake", "as-delivered every")
def stream(call: Invocation) -> None:
    """Process files that have landed since the job's last run, either once or on a recurring trigger."""
    job_factory, input_names = STREAMS[call.args.job]
    streams = [
        read_landing_stream(
            call.spark, f"{call.args.landing}/{name}", name, call.args.as_delivered
        )
        for name in input_names
    ]
    job = job_factory(*streams, call.lake)
    if call.args.every:
        job.start(processingTime=call.args.every).awaitTermination()
    else:
        job.catch_up()
