"""The scope of an erasure request beyond its id's current rows: linked ids and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardlake.operators.consent import get_earliest_requests
from wardlake.operators.frames import union_all
from wardlake.operators.identity import cluster_by_shared_keys, extract_identity_numbers
from wardlake.operators.key_set import KeySet
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.session import materialize_with_metrics


def expand_requests_to_linked_ids(
    requests: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return one request for every ``id`` under which a requesting person is registered.

    Each row has the ``person_id``, the person's earliest ``requested_on``, and a ``named`` flag for ids that
    were requested directly. An id that is unknown, or shares no identity number, is treated as a separate person.
    """
    clusters = cluster_by_shared_keys(
        extract_identity_numbers(patients), ["kind", "number"]
    )
    direct_requests = get_earliest_requests(requests).withColumn("named", lit(True))
    ids, metrics = materialize_with_metrics(
        clusters.join(direct_requests, "id", "full")
        .withColumn("person_id", coalesce("person_id", "id"))
        .fillna(False)
    )
    person_requests = (
        ids.filter("named")
        .groupBy("person_id")
        .agg(F.min("requested_on").alias("requested_on"))
    )
    hot_keys = HotKeys.find(ids, ["person_id"], metrics["rows"])
    return salted_join(
        ids.drop("requested_on"), person_requests, ["person_id"], hot=hot_keys
    ).select("id", "person_id", "requested_on", "named")


def count_arrivals_after_request(
    requests: DataFrame, arrivals: Mapping[str, DataFrame]
) -> DataFrame:
    """Count, per requesting ``id`` and feed, the rows that arrived after the date of the earliest request.

    Each DataFrame in ``arrivals`` has two columns: patient id and arrival date. Rows are pre-aggregated
    before the join, so each patient contributes at most one row per feed and day.
    """
    daily_counts = (
        union_all(
            df.toDF("id", "day").withColumn("table_name", lit(name))
            for name, df in arrivals.items()
        )
        .transform(KeySet(requests.select("id")).matching)
        .groupBy("id", "table_name", "day")
        .count()
    )
    return (
        daily_counts.join(get_earliest_requests(requests), "id")
        .filter(col("day") > col("requested_on"))
        .groupBy("id", "table_name", "requested_on")
        .agg(F.sum("count").alias("late_rows"), F.max("day").alias("last_arrival"))
    )
