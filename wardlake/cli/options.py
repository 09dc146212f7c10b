"""Shared CLI options and accessors for the inputs and tables they reference."""

from __future__ import annotations

import argparse
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.deidentify import PROFILES
from wardlake.plans.refresh import STAGES
from wardlake.queries.index import QUERIES
from wardlake.rules import AUDITS
from wardlake.sources.inputs import INPUT_FORMATS, read_input, read_with_source_schema
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table
from wardlake.streaming.index import STREAMS

# Maps each path option to its input dataset.
INPUT_OPTIONS = {
    "patients": "raw_patients",
    "updates": "patient_updates",
    "encounters": "raw_encounters",
    "conditions": "raw_conditions",
    "claims": "raw_claims",
    "consent-events": "consent_events",
    "erasure-requests": "erasure_requests",
}

# argparse settings for a repeatable option that takes two values.
_PAIR_OPTION_KWARGS = {"nargs": 2, "action": "append", "default": []}


def _parse_named_source(text: str) -> tuple[str, str]:
    name, _, source = text.partition("=")
    if not (name.isidentifier() and source):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=SOURCE")
    return name, source


OPTIONS = {
    **{
        option: {"metavar": "SOURCE", "help": f"files or table of {name}"}
        for option, name in INPUT_OPTIONS.items()
    },
    "input": {
        "metavar": "NAME=SOURCE",
        "type": _parse_named_source,
        "action": "append",
        "help": "any further table",
    },
    "raw": {
        "metavar": "PATH",
        "help": "folder with one subfolder of header CSV files per table",
    },
    "format": {
        "choices": INPUT_FORMATS,
        "default": "parquet",
        "help": "inputs are such files, or catalog tables",
    },
    "multi-line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "lines": {"metavar": "PATH", "help": "patient CSV files, to be read line by line"},
    "logs": {
        "metavar": "PATH",
        "help": "folder above the yyyy/MM/dd folders of gzipped audit logs",
    },
    "lake": {
        "metavar": "PATH",
        "help": "root folder of the lake, to which all output goes",
    },
    "table": {"metavar": "PATH", "help": "location of the table"},
    "dimension": {
        "metavar": "PATH",
        "help": "location of the dimension, normally LAKE/silver/dim_patient_consent",
    },
    "source": {"metavar": "PATH", "help": "location of a plain Parquet table"},
    "output": {"metavar": "PATH", "help": "new folder for the result as plain Parquet"},
    "run-id": {"help": "id of the run; give that of a stopped run to resume it"},
    "profile": {
        "choices": PROFILES,
        "default": "standard",
        "help": "how far to de-identify",
    },
    "erasure-share": {
        "type": float,
        "default": 0.0,
        "help": "share of rows to mark for an erasure rehearsal",
    },
    "database": {"help": "catalog database that keeps the tables and views"},
    "catalog-table": {"metavar": "NAME", "help": "name of a table in the catalog"},
    "register": {
        "metavar": "PATH",
        "help": "location of the handled requests, such as LAKE/restricted/purge_register",
    },
    "checks": {
        "choices": AUDITS,
        "default": "core",
        "help": "how thorough the audit is",
    },
    "gate": {
        "choices": AUDITS,
        "help": "audit that the new version must pass before readers see it",
    },
    "first-rows": {"type": int, "default": 5_000, "help": "number of lines to profile"},
    "examples": {
        "type": int,
        "default": 0,
        "help": "offending values to report for each failed check",
    },
    "day": {"type": date.fromisoformat, "help": "a day as yyyy-mm-dd"},
    "version": {"type": int, "help": "number of a table version"},
    "drop": {"nargs": "+", "metavar": "COLUMN", "help": "columns to drop"},
    "rename": {
        **_PAIR_OPTION_KWARGS,
        "metavar": ("OLD", "NEW"),
        "help": "column to rename",
    },
    "widen": {
        **_PAIR_OPTION_KWARGS,
        "metavar": ("COLUMN", "TYPE"),
        "help": "column to give a wider type",
    },
    "add": {
        **_PAIR_OPTION_KWARGS,
        "metavar": ("COLUMN", "TYPE"),
        "help": "column to add",
    },
    "retention-days": {
        "type": int,
        "default": 0,
        "help": "how long superseded versions stay readable",
    },
    "warn-only": {"action": "store_true", "help": "go on when checks fail"},
    "stop-after": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "last stage to run",
    },
    "job": {"choices": STREAMS, "help": "the streaming job"},
    "landing": {
        "metavar": "PATH",
        "help": "folder with one subfolder of Parquet files per input",
    },
    "as-delivered": {
        "action": "store_true",
        "help": "CSV and gzipped JSON files land instead of Parquet",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running with this trigger interval, e.g. '5 minutes'",
    },
    "name": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "data": {"metavar": "PATH", "help": "folder of input tables, each as NAME.parquet"},
}


@dataclass
class Invocation:
    """The Spark session and parsed arguments for a single command run."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @cached_property
    def table(self) -> Table:
        return Table(self.spark, self.args.table)

    @property
    def retention(self) -> timedelta:
        return timedelta(days=self.args.retention_days)

    def read(self, option: str) -> DataFrame | None:
        """Read the input for a path option, or return None if the option was omitted."""
        path = getattr(self.args, option.replace("-", "_"))
        return path and read_input(
            self.spark,
            path,
            INPUT_OPTIONS[option],
            self.args.format,
            self.args.multi_line,
        )

    def further_inputs(self) -> dict[str, DataFrame]:
        """Read the additional tables passed with ``--input``, keyed by name."""
        sources = self.args.input or []
        read_options = (self.args.format, self.args.multi_line)
        return {
            name: read_with_source_schema(self.spark, source, *read_options)
            for name, source in sources
        }
