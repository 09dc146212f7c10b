"""Generate synthetic low-cardinality tables with frequent ties, duplicates and boundary cases."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES, make_source_id

ROW_COUNT = 160
PATIENT_IDS = [make_source_id(index) for index in range(14)]
VISIT_IDS = [f"visit-{index}" for index in range(5)]
DAYS = [
    date(2025, 4, 30) + timedelta(offset)
    for offset in (-800, -365, 0, 1, 30, 31, 61, 62, 93)
]
TIMES = [
    f"{day}T{time}"
    for day in DAYS
    for time in ("00:00:00Z", "00:00:01", "23:59:59Z", "19:00:00-05:00")
]
DELIVERY_DAYS = [
    date(2026, 2, 4) + timedelta(offset) for offset in (-20, -1, 0, 1, 15, 30)
]
OBJECTS = [
    "raw/a",
    "raw/b",
    "quarantine/a",
    "top",
    *(f"work/{index}" for index in range(14)),
]

# Candidate values per column. Unlisted columns use their first three distinct source values, or null.
COLUMN_DOMAINS = {
    "id": [*PATIENT_IDS, None],
    "patient": [*PATIENT_IDS[:9], "stranger", None],
    "encounter": [*VISIT_IDS, "unknown", None],
    **dict.fromkeys(["start", "stop", "billed_at"], [*TIMES, "soon", None]),
    **dict.fromkeys(
        ["ssn", "passport"], [None] * 300 + ["1", " 2", "2", "000-00-0000"]
    ),
    **{f"col{index}": [None] * 80 + [f"x{PATIENT_IDS[0]}"] for index in range(28, 36)},
    "drivers": [None] * 40 + ["d1", "D1 ", "D2", "D3", ""],
    "description": ["born d1 or 2", "D3", "", None],
    "encounterclass": ["inpatient", " Inpatient", "emergency", None],
    "gender": ["F"] * 9 + ["M", "M", "", None],
    "race": ["other"] * 5 + ["white", None],
    "ethnicity": ["hispanic"] * 5 + [None],
    "birth_year_bucket": [1955, 1960, 1960, 1975, None],
    "consent_date": [*DAYS, None],
    "loaded_on": DAYS,
    "delivered_on": DELIVERY_DAYS,
    "requested_on": [*DELIVERY_DAYS, date(2026, 2, 10), date(2027, 1, 1), None],
    "received_at": [datetime(2024, 1, 1), datetime(2026, 1, 1)],
    "delivered_at": [datetime(2026, 3, day, 23, 59) for day in (26, 29, 30)],
}


def write_dense_tables(source: Path, target: Path, seed: int = 0) -> None:
    """Write random tables with the schemas in ``source``. The CSV lines and the catalog are copied unchanged."""
    rng = random.Random(seed)
    for table_name in TABLES:
        table = pq.read_table(source / f"{table_name}.parquet")
        if table_name not in ("patient_lines", "catalog_columns"):
            table = pa.Table.from_pylist(
                _generate_rows(table_name, table, rng), table.schema
            )
        pq.write_table(table, target / f"{table_name}.parquet")


def _generate_rows(table_name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    domains = {
        c: COLUMN_DOMAINS.get(c) or [*table[c].unique().to_pylist()[:3], None]
        for c in table.column_names
    }
    if table_name in ("raw_encounters", "raw_claims"):
        domains["id"] = [*VISIT_IDS, None]

    rows = []
    for row_id in rng.sample(
        range(ROW_COUNT), 7 if table_name == "erasure_requests" else ROW_COUNT
    ):
        row = {column: rng.choice(values) for column, values in domains.items()}
        row |= {column: row_id for column in ("update_id", "event_id") if column in row}
        if table_name == "access_log_files":
            row["file_path"] = (
                f"trail-logs/{row['delivered_at']:%Y/%m/%d}/{row_id}.json.gz"
            )
            row["body"] = json.dumps(
                {
                    "Records": [
                        _make_record(rng.randrange(900))
                        for _ in range(rng.randrange(6))
                    ]
                }
            )
        rows.append(row)
    return (
        rows
        if table_name == "access_log_files"
        else rows + rng.sample(rows, len(rows) // 5)
    )


def _make_record(seed: int) -> dict:
    """Build an access log record. The same seed produces the same record, simulating a redelivery."""
    choice = random.Random(seed).choice
    time_offset = timedelta(
        minutes=choice(range(0, 4_000, 15)), seconds=choice([0, 0, 1])
    )
    return {
        "eventID": choice([str(seed), str(seed), "shared", None]),
        "eventTime": choice(
            [f"{datetime(2026, 3, 27) + time_offset:%Y-%m-%dT%H:%M:%SZ}"] * 9
            + ["soon", None]
        ),
        "eventSource": choice(["storage.cloud.example"] * 6 + ["other", None]),
        "eventName": choice(["GetObject", "CopyObject", "", None]),
        "userIdentity": choice(
            [
                {"arn": "test:user/analyst-1"},
                {"arn": "test:role/job"},
                {"arn": ""},
                {},
                None,
            ]
        ),
        "requestParameters": {
            "bucketName": choice(["care-lake"] * 6 + ["elsewhere", None]),
            "key": choice([*OBJECTS, None]),
            "copySource": f"care-lake/{choice(OBJECTS)}",
        },
        "errorCode": choice([None] * 4 + ["AccessDenied", "NoSuchKey"]),
        "bytesOut": choice([None, 0, 7]),
    }
