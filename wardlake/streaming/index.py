"""Registry that maps each streaming job name to its builder function and inputs."""

from wardlake.streaming.access import hourly_counts, working_sessions
from wardlake.streaming.encounters import (
    claim_matching,
    quality_monitor,
    readmission_counts,
)
from wardlake.streaming.patients import deidentify_lines, live_patients

STREAMS = {
    "deidentify-lines": (deidentify_lines, ["patient_lines"]),
    "live-patients": (live_patients, ["patient_updates", "erasure_requests"]),
    "readmission-counts": (readmission_counts, ["raw_encounters"]),
    "quality-monitor": (quality_monitor, ["raw_encounters"]),
    "claim-matching": (claim_matching, ["raw_claims", "raw_encounters"]),
    "hourly-counts": (hourly_counts, ["access_log_files"]),
    "working-sessions": (working_sessions, ["access_log_files"]),
}
