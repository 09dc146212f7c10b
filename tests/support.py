"""Helpers for building small inputs and comparing results. All test data is synthetic."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import takewhile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.functions.text import UUID_PATTERN
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.lookup import MAX_BROADCAST_SETTING
from wardlake.operators.skew import MIN_HOT_ROWS_SETTING
from wardlake.schemas import INPUT_SCHEMAS
from wardlake.session import CHECKPOINT_SETTING, build_session
from wardlake.sources.lake import Lake

TABLES = (*INPUT_SCHEMAS, "released_patients")

# Force small tables through the large-data code paths, in a time zone far from UTC.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: 20,
    MAX_BROADCAST_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def local_session(work_dir: Path) -> SparkSession:
    """Create a local Spark session with its checkpoint and warehouse directories under ``work_dir``."""
    conf = {
        CHECKPOINT_SETTING: str(work_dir / "checkpoints"),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # At this scale, writing checksum files and formatting query plans costs more than processing the data.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wardlake-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataSet:
    """A directory of input tables with an isolated Spark session and a DuckDB view named after each table."""

    def __init__(
        self, spark: SparkSession, path: Path, session_settings: dict | None = None
    ) -> None:
        # Import lazily so that processes that only need a Spark session don't require DuckDB.
        import duckdb

        self.path = str(path)
        self.spark = spark.newSession()
        for name, value in (session_settings or {}).items():
            self.spark.conf.set(name, str(value))
        self.connection = duckdb.connect()
        for name in TABLES:
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'"
            )

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> pa.Table:
        """Run a Spark query, register its output in DuckDB as ``result``, and return it as an Arrow table."""
        result = query(self.spark, self.path).toArrow()
        naive_utc_fields = [
            f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
            for f in result.schema
        ]
        self.connection.register("result", result.cast(pa.schema(naive_utc_fields)))
        return result

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self.connection.sql(statement))

    def rows(self, statement: str) -> list[tuple]:
        return collect_sorted_rows(self.sql(statement))

    def value(self, statement: str):
        return self.rows(statement)[0][0]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def reopen_lake(lake: Lake) -> Lake:
    """Reopen the lake with only its persisted state, as a later run would."""
    return Lake(lake.spark, lake.root.path)


def make_source_id(number: int) -> str:
    """Return a patient ID in the source system's UUID format."""
    return str(uuid.UUID(int=number))


def is_token(value: str | None) -> bool:
    return bool(value and re.fullmatch(UUID_PATTERN, value))


def input_rows(spark, table_name: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame with the input schema of ``table_name``. Columns missing from a record are null."""
    columns = StructType.fromDDL(INPUT_SCHEMAS[table_name]).names
    assert all(set(record) <= set(columns) for record in records)
    df = create_small_dataframe(
        spark,
        [[record.get(c) for c in columns] for record in records],
        INPUT_SCHEMAS[table_name],
    )
    return df.coalesce(2)


def read_parquet_as_text(directory: str) -> str:
    """Read all Parquet files under ``directory`` as text, including files that no table references any more."""
    return " ".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(directory).rglob("*.parquet")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_join_types(spark, monkeypatch, build_df: Callable[[], DataFrame]) -> set[str]:
    """Return the join strategies of a query and its checkpoints when Spark underestimates large tables as small."""
    df_class, plans = type(spark.range(0)), []

    def checkpoint_spy(
        df: DataFrame, original_checkpoint: Callable = df_class.checkpoint
    ) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    underestimate_conf = {
        MAX_BROADCAST_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": "1g",
    }
    with settings(spark, underestimate_conf), monkeypatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_spy)
        plans.append(get_physical_plan(build_df()))
    return set(re.findall(r"\w+Join", " ".join(plans)))


@contextmanager
def rows_moved(spark):
    """Yield a dict populated on exit with the block's input (``read``) and shuffle write (``shuffled``) row counts."""
    context = spark.sparkContext._jsc.sc()
    metrics = {}

    def list_stages() -> list:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return context.statusStore().stageList(None, False, False, no_quantiles, None)

    stages_before = list_stages()
    last_stage_id = stages_before.head().stageId() if stages_before.nonEmpty() else -1
    yield metrics
    stages_after = list_stages()
    new_stages = list(
        takewhile(
            lambda stage: stage.stageId() > last_stage_id,
            map(stages_after.apply, range(stages_after.size())),
        )
    )
    metrics.update(
        read=sum(s.inputRecords() for s in new_stages),
        shuffled=sum(s.shuffleWriteRecords() for s in new_stages),
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, ignoring small floating-point differences."""

    def sort_key(value):
        return value is not None, f"{value:.6e}" if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns in the same order and the same rows in any order."""
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
