"""Generate empty and skewed variants of the test tables. All injected data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES, make_source_id

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2021-02-30T10:00:00Z",
    "2021-03-01T24:00:00Z",
    "2021-03-01",
    " 2021-03-01 23:59:59 ",
    "2021-03-01T23:59:59.999999Z",
    "2021-03-02T00:00:00.000001+00:00",
    "2021-03-01T19:00:00-05:00",
    "1969-12-31T23:59:59.5Z",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12 ",
    "+7",
    "1.",
    ".5",
    "-0",
    "1e3",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1\n",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "É",
    "é",
    "a,b",
    "line\nbreak",
    "\U0001f9ea",
    "\uffee",
]
EDGE_CASE_VALUES = {
    "raw_patients": {
        "birthdate": [None, "", " 1930-02-28 ", "2001-02-29", "0000-01-01"],
        "income": [*EDGE_CASE_NUMBERS, "9223372036854775808"],
        "lat": EDGE_CASE_NUMBERS,
        "gender": EDGE_CASE_STRINGS,
        "zip": EDGE_CASE_STRINGS,
        "col31": [""],
    },
    "raw_encounters": {
        "id": [None, ""],
        "start": EDGE_CASE_TIMESTAMPS,
        "stop": EDGE_CASE_TIMESTAMPS,
        "total_claim_cost": EDGE_CASE_NUMBERS,
        "encounterclass": EDGE_CASE_STRINGS,
        "organization": EDGE_CASE_STRINGS,
    },
    "raw_claims": {
        "billed_at": EDGE_CASE_TIMESTAMPS,
        "amount": EDGE_CASE_NUMBERS,
        "payer": EDGE_CASE_STRINGS,
    },
    "released_patients": {
        "healthcare_expenses": [math.nan, math.inf, 0.0, -5.0, None],
        "healthcare_coverage": [math.nan, -math.inf, None],
        "birth_year_bucket": [None, -7, 1961],
        "zip": [*EDGE_CASE_STRINGS, "021\n"],
    },
}
EDGE_CASE_JSON_BODIES = [
    "",
    "null",
    "[]",
    "{}",
    '{"Records": null}',
    '{"Records": {}}',
    '{"Records": []} trailing',
    "{'Records': []}",
    '{"Records": [null, 7, {"eventSource": "storage.cloud.example", "userIdentity": "?", "bytesOut": []},'
    ' {"eventSource": "storage.cloud.example", "eventName": "Get\\u004fbject"}]}',
]
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    '"Id",x',
    ",",
    '"",""',
    'a,"b,""c""",\\',
    "," * 27,
    "," * 28,
    "x" + ",y" * 60,
    '"' + "," * 40 + '"',
    f"Id,BIRTH{make_source_id(1)}" + "," * 27,
]


def write_empty_tables(source: Path, target: Path) -> None:
    """Write empty tables with the schemas in ``source``."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )


def write_skewed_tables(source: Path, target: Path) -> None:
    """Copy the source tables, adding a hot key on a third of the rows, many exact duplicates and edge-case values."""
    rng = random.Random(7)
    source_tables = {name: pq.read_table(source / f"{name}.parquet") for name in TABLES}
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    hot_patient = next(
        row
        for row in tables["raw_patients"]
        if row["id"] and row["drivers"] and not row["col28"]
    )
    hot_id = hot_patient["id"]
    address = {column: hot_patient[column] for column in ("address", "city")}

    def sample_one_third(name: str) -> list[dict]:
        return rng.sample(tables[name], len(tables[name]) // 3)

    def update_sampled_rows(name: str, **values) -> None:
        for row in sample_one_third(name):
            row.update(values)

    for name in ("raw_encounters", "raw_conditions", "raw_claims"):
        update_sampled_rows(name, patient=hot_id)
    for name in ("raw_patients", "released_patients"):
        update_sampled_rows(name, id=hot_id)
        update_sampled_rows(name, **address)
    for row in tables["consent_events"]:
        row["patient"] = hot_id if row["event_id"] % 3 == 0 else row["patient"]
    for row in sample_one_third("released_patients"):
        row["drivers"] = rng.choice(tables["raw_patients"])["drivers"]
    for row in sample_one_third("raw_conditions"):
        leaked_pii = rng.choice(tables["raw_patients"])
        row["description"] = (
            f"Sent to {leaked_pii['address']} for {leaked_pii['first']} {leaked_pii['last']}".upper()
        )

    hot_encounter = next(
        row
        for row in tables["raw_encounters"]
        if row["id"] and row["patient"] == hot_id
    )
    tables["raw_encounters"] += [
        dict(hot_encounter) for _ in sample_one_third("raw_encounters")
    ]
    for name in ("raw_conditions", "raw_claims"):
        update_sampled_rows(name, patient=hot_id, encounter=hot_encounter["id"])

    for name, columns in EDGE_CASE_VALUES.items():
        for column, values in columns.items():
            for value in values * (1 + len(tables[name]) // 300):
                rng.choice(tables[name])[column] = value
    for index, body in enumerate(EDGE_CASE_JSON_BODIES):
        last_row = tables["access_log_files"][-1]
        tables["access_log_files"].append(
            {**last_row, "file_path": f"trail-logs/odd/{index}.json.gz", "body": body}
        )
    for text in EDGE_CASE_CSV_LINES:
        last_row = max(tables["patient_lines"], key=lambda line: line["line_id"])
        tables["patient_lines"].append(
            {**last_row, "line_id": last_row["line_id"] + 1, "line_text": text}
        )

    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            target / f"{name}.parquet",
        )
