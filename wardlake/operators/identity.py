"""Identity resolution: linking patient ids that belong to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, upper

from wardlake.operators.graph import connected_components
from wardlake.operators.skew import HotKeys, never_broadcast, salted_join
from wardlake.session import materialize_with_metrics

IDENTITY_NUMBERS = ("ssn", "drivers", "passport")

# Entered when a patient's social security number is unknown.
PLACEHOLDER_SSN = "000-00-0000"


def extract_identity_numbers(patients: DataFrame) -> DataFrame:
    """Unpivot identity numbers to ``id``, ``kind`` and normalised ``number``, dropping blanks and placeholders."""
    kind, number = col("kind"), col("number")
    return (
        patients.filter(col("id").isNotNull())
        .unpivot("id", list(IDENTITY_NUMBERS), "kind", "number")
        .withColumn("number", upper(trim(number)))
        .filter((number != "") & ~((kind == "ssn") & (number == PLACEHOLDER_SSN)))
    )


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Cluster patients by shared identity numbers, returning ``person_id`` and ``cluster_size`` for each ``id``."""
    return with_singleton_clusters(
        cluster_by_shared_keys(extract_identity_numbers(patients), ["kind", "number"]),
        patients,
    )


def with_singleton_clusters(clusters: DataFrame, patients: DataFrame) -> DataFrame:
    """Add a singleton cluster for every patient id missing from ``clusters``."""
    patient_ids = patients.select("id").dropna().distinct()
    return patient_ids.join(never_broadcast(clusters), "id", "left").select(
        "id",
        coalesce("person_id", "id").alias("person_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def cluster_by_shared_keys(
    keyed_ids: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Cluster ids transitively linked by shared ``key_columns`` values. Ids with no shared key are excluded.

    ``person_id`` is the smallest id in the cluster. Each id is linked only to the smallest id for each
    of its keys, which yields the same components as linking all pairs.
    """
    hubs = (
        keyed_ids.groupBy(*key_columns)
        .agg(F.min("id").alias("hub"), F.max("id").alias("other"))
        .filter(col("hub") != col("other"))
    )
    edges = salted_join(
        keyed_ids, never_broadcast(hubs.drop("other")), key_columns
    ).selectExpr("id AS a", "hub AS b")
    members, metrics = materialize_with_metrics(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("cluster_size")
    )
    hot_keys = HotKeys.find(members, ["component"], metrics["rows"])
    clustered = salted_join(
        members, never_broadcast(clusters), ["component"], hot=hot_keys
    )
    return clustered.selectExpr("node AS id", "person_id", "cluster_size")
