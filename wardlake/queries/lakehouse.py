"""End-to-end lakehouse pipeline queries."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from wardlake.operators.frames import create_small_dataframe, union_all
from wardlake.plans.erasure import erase_everywhere
from wardlake.plans.gold import publish_readmission_summary
from wardlake.plans.refresh import RefreshPipeline
from wardlake.plans.silver import publish_patients, publish_updates
from wardlake.plans.views import ROLE_COLUMNS, register_patient_views
from wardlake.sources.catalog import create_scratch_database
from wardlake.sources.inputs import load
from wardlake.sources.lake import Lake


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw-to-gold pipeline, stop after silver, resume, and return the run totals.

    The pipeline quarantines, de-identifies and validates the data, then writes the consent dimension, views
    and gold summary. Failed checks only warn here. Totals are read back from the written outputs.
    """
    inputs = [
        load(spark, data_dir, name)
        for name in ("raw_patients", "raw_encounters", "erasure_requests")
    ]
    initial_run = RefreshPipeline(*inputs, Lake.scratch(spark), warn_only=True)
    initial_run.run(stop_after="silver")

    resumed_run = RefreshPipeline(
        *inputs,
        Lake(spark, initial_run.lake.root.path),
        initial_run.run_id,
        warn_only=True,
    )
    resumed_run.run()
    return resumed_run.totals()


def serve_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog and gold metrics visible to an external reader after a load, an update and an erasure.

    Each phase reopens the lake, and a new session reads the results using only table names and a path. Reports
    row and distinct token counts for patients and both role views, and group and encounter counts for the summary.
    """
    root = Lake.scratch(spark).root
    database = create_scratch_database(spark)

    def load_extract(lake: Lake) -> None:
        publish_patients(load(spark, data_dir, "raw_patients"), lake)
        register_patient_views(lake.silver("patients"), database)

    phases = {
        "load": load_extract,
        "update": partial(publish_updates, load(spark, data_dir, "patient_updates")),
        "erase": partial(
            erase_everywhere,
            load(spark, data_dir, "erasure_requests"),
            retention=timedelta(days=30),
        ),
    }
    metric_rows = []
    try:
        for phase, run_phase in phases.items():
            run_phase(lake := Lake(spark, root.path))
            publish_readmission_summary(load(spark, data_dir, "raw_encounters"), lake)
            metrics = _summarize_published_tables(
                spark.newSession(),
                database,
                (root / "gold" / "readmission_summary").path,
            )
            metric_rows += [(phase, *row) for row in metrics.collect()]
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return create_small_dataframe(
        spark,
        metric_rows,
        "phase string, object_name string, row_count bigint, total bigint",
    )


def _summarize_published_tables(
    spark: SparkSession, database: str, gold_path: str
) -> DataFrame:
    table_names = ["patients", *(f"vw_patient_{role}" for role in ROLE_COLUMNS)]
    aggregations = {
        name: (spark.table(f"{database}.{name}"), count_distinct("id"))
        for name in table_names
    }
    aggregations["readmission_summary"] = spark.read.parquet(gold_path), zeroifnull(
        F.sum("total_encounters")
    )
    return union_all(
        df.agg(
            lit(name).alias("object_name"),
            count("*").alias("row_count"),
            total_expr.alias("total"),
        )
        for name, (df, total_expr) in aggregations.items()
    )
