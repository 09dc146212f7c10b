"""Parse audit log files, each a JSON document ``{"Records": [...]}``, into flat records.

All transformations support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    posexplode,
    sha2,
    struct,
    to_date,
    to_json,
    transform,
    unhex,
    when,
)

from wardlake.functions.text import null_to_empty
from wardlake.operators.frames import compute_once

LOG_FILE_SUFFIX = ".json.gz"
ACCESS_DENIED = "AccessDenied"

RECORD_SCHEMA = """struct<
    eventID: string, eventTime: string, eventSource: string, eventName: string,
    userIdentity: struct<arn: string>, sourceIPAddress: string,
    requestParameters: struct<bucketName: string, key: string, copySource: string>,
    errorCode: string, bytesOut: bigint>"""

# Maps each flattened column name to its field path in the record.
RECORD_FIELDS = {
    "event_id": "eventID",
    "time": "eventTime",
    "event_source": "eventSource",
    "event": "eventName",
    "principal": "userIdentity.arn",
    "source_ip": "sourceIPAddress",
    "bucket": "requestParameters.bucketName",
    "object_key": "requestParameters.key",
    "copy_source": "requestParameters.copySource",
    "error_code": "errorCode",
    "bytes_out": "bytesOut",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


@dataclass(frozen=True)
class StorageConfig:
    """Settings that identify the data lake's storage in the audit log.

    ``source`` is the storage service's ``eventSource``. Protected health information (PHI) is stored under
    ``phi_prefixes`` in ``bucket``. Principals whose name contains ``analyst_marker`` may query their view
    but must not access files directly.
    """

    source: str = "storage.cloud.example"
    bucket: str = "care-lake"
    phi_prefixes: tuple[str, ...] = ("raw/", "quarantine/")
    analyst_marker: str = ":user/analyst-"

    @classmethod
    def configured(cls, spark: SparkSession) -> StorageConfig:
        """The storage named by ``spark.wardlake.storage.source`` and ``spark.wardlake.storage.bucket``."""
        return cls(
            source=spark.conf.get("spark.wardlake.storage.source", cls.source),
            bucket=spark.conf.get("spark.wardlake.storage.bucket", cls.bucket),
        )

    def is_phi_key(self, key: Column) -> Column:
        """Check whether an object key in the lake's bucket is under a PHI prefix."""
        return reduce(or_, (key.startswith(prefix) for prefix in self.phi_prefixes))

    def is_phi_object(self, object_path: Column) -> Column:
        """Check whether a ``bucket/key`` path is in the lake's bucket and under a PHI prefix."""
        return reduce(
            or_,
            (
                object_path.startswith(f"{self.bucket}/{prefix}")
                for prefix in self.phi_prefixes
            ),
        )


def log_files(files: DataFrame) -> DataFrame:
    """Filter to log files, excluding digests and incomplete uploads, and add ``log_date``."""
    logs = files.filter(col("file_path").endswith(LOG_FILE_SUFFIX))
    return logs.withColumn("log_date", to_date("delivered_at"))


def parse_log_files(files: DataFrame) -> DataFrame:
    """Return one row per log file with ``file_path``, ``log_date`` and ``records`` (null for invalid files).

    Documents that do not match the schema fall back to per-record parsing, so a single field with an
    unexpected type does not invalidate the whole file.
    """
    fallback_records = transform(
        _parse_records_array("string"),
        lambda record_json: from_json(record_json, RECORD_SCHEMA),
    )
    records = coalesce(_parse_records_array(RECORD_SCHEMA), fallback_records)
    return compute_once(log_files(files), records=records).select(
        "file_path", "log_date", "records"
    )


def _parse_records_array(element_type: str) -> Column:
    # Spark stops parsing after the first JSON value. Wrap the body in an envelope ending in a sentinel
    # field to detect truncated JSON and trailing content.
    envelope = concat(lit('{"body":'), col("body"), lit(',"complete":true}'))
    schema = (
        f"body struct<Records: array<{element_type}>>, complete boolean, fault string"
    )
    parsed = array(from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    valid = F.filter(
        parsed, lambda document: document["complete"] & document["fault"].isNull()
    )
    return get(valid, 0)["body"]["Records"]


def parse_log_records(files: DataFrame) -> DataFrame:
    """Return one row per record with its file metadata, 1-based ``record_no`` in the file and ``RECORD_FIELDS``."""
    exploded_df = parse_log_files(files).select(
        "file_path", "log_date", posexplode("records").alias("at", "record")
    )
    return exploded_df.selectExpr(
        "file_path",
        "at + 1 AS record_no",
        "log_date",
        *(f"record.{field} AS {name}" for name, field in RECORD_FIELDS.items()),
    )


def get_storage_records(files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Return the log records emitted by the storage service."""
    return parse_log_records(files).filter(col("event_source") == storage.source)


def deduplicate_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate records by event id and ``columns``, returning only ``columns``.

    Redeliveries cannot be detected without an event id, so such records are keyed by file and position.
    """
    return records.select(*_dedup_key(), *columns).distinct().select(*columns)


def with_dedup_digest(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and a ``digest`` shared by records that :func:`deduplicate_records` treats as duplicates."""
    digest = unhex(sha2(to_json(struct(*_dedup_key(), *columns)), 256))
    return records.select(digest.alias("digest"), *columns)


def _dedup_key() -> tuple[Column, Column]:
    fallback_key = when(
        col("event_id").isNull(), concat_ws(":", "record_no", "file_path")
    )
    return col("event_id"), fallback_key.alias("place")


def storage_events(files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Return flattened storage events, including redelivered duplicates."""
    return get_storage_records(files, storage).select(
        "file_path",
        "record_no",
        "log_date",
        "time",
        "event",
        null_to_empty("bucket").alias("bucket"),
        null_to_empty("principal").alias("principal"),
        "object_key",
        "error_code",
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return log files that contain malformed JSON or have no ``Records`` array."""
    return parse_log_files(files).filter(col("records").isNull()).drop("records")
