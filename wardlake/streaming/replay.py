"""Replay stored tables through a streaming job to test it on historical data and exercise checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx, when

from wardlake.session import run_concurrently, new_scratch_path
from wardlake.sources.inputs import read_landing_stream
from wardlake.sources.lake import Lake
from wardlake.sources.location import Location
from wardlake.streaming.job import StreamJob

# Maps each input to a numeric SQL expression that gives the arrival order of its rows.
ARRIVAL_ORDER = {
    "patient_lines": "line_id",
    "patient_updates": "unix_date(delivered_on)",
    "raw_encounters": "unix_date(loaded_on)",
    "raw_claims": "unix_date(try_cast(billed_at AS date))",
    "erasure_requests": "unix_date(requested_on)",
    "access_log_files": "unix_seconds(cast(delivered_at AS timestamp))",
}


def replay(
    job_factory: Callable[..., StreamJob],
    input_dfs: Mapping[str, DataFrame],
    lake: Lake,
    waves: int = 3,
) -> DataFrame:
    """Replay ``input_dfs`` in ``waves`` batches, in arrival order, and return the job's final result.

    ``job_factory`` takes one stream per input followed by the lake, which the job must not have run against before.
    The job is stopped and recreated before the last batch, forcing it to resume from its checkpoint.
    Inputs may omit columns the job does not use, to avoid copying them.
    """
    spark = lake.spark
    staging_dir = Location(spark, new_scratch_path(spark))
    pending_dir = staging_dir / "waiting"
    landing_dir = staging_dir / "landing"

    def land_batch(batch_index: int) -> None:
        for name in input_dfs:
            (landing_dir / name).make_folder()
            if (partition_dir := pending_dir / name / f"wave={batch_index}").exists():
                partition_dir.move_to(landing_dir / name / str(batch_index))

    def create_job() -> StreamJob:
        return job_factory(
            *(
                read_landing_stream(spark, (landing_dir / name).path, name)
                for name in input_dfs
            ),
            lake,
        )

    staging_dir.make_folder(private=True)
    try:
        run_concurrently(
            spark,
            *(
                partial(
                    _write_replay_batches,
                    name,
                    input_dfs[name],
                    pending_dir / name,
                    waves,
                )
                for name in input_dfs
            ),
        )
        land_batch(0)
        query = create_job().start()
        try:
            query.processAllAvailable()
            for batch_index in range(1, waves - 1):
                land_batch(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()

        land_batch(waves - 1)
        resumed_job = create_job()
        resumed_job.catch_up()
        return resumed_job.result.read()
    finally:
        staging_dir.remove()


def _write_replay_batches(
    name: str, rows: DataFrame, target: Location, waves: int
) -> None:
    arrival_order = expr(ARRIVAL_ORDER[name])
    boundaries = rows.select(
        percentile_approx(
            arrival_order, [batch_index / waves for batch_index in range(1, waves)], 100
        )
    ).first()[0]
    batch_index = sum(
        (
            when(arrival_order > boundary, 1).otherwise(0)
            for boundary in boundaries or []
        ),
        lit(0),
    )
    rows.withColumn("wave", batch_index).write.partitionBy("wave").parquet(target.path)
