"""Detect days on which a principal's data lake access deviates from their baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_replace,
    sqrt,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from wardlake.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from wardlake.functions.parsing import read_time
from wardlake.operators.access_log import (
    ACCESS_DENIED,
    StorageConfig,
    get_storage_records,
    deduplicate_records,
)
from wardlake.operators.frames import compute_once, alias_columns, make_struct
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.operators.timeline import Reach, total, with_running_aggregates
from wardlake.session import materialize, materialize_with_metrics

WORKING_HOURS_UTC = (6, 20)

# Weight of the team prior in a member's baseline, in equivalent days of the member's own activity.
_TEAM_PRIOR_WEIGHT_DAYS = 5
# Prevents an unbounded z-score when a previously constant metric changes slightly.
_MIN_VARIANCE = 0.05


def _activity_metrics(storage: StorageConfig) -> dict[str, Column]:
    hour = pmod(unix_seconds("time"), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    return {
        "requests": count("*"),
        "phi_requests": count_if(
            (col("bucket") == storage.bucket) & storage.is_phi_key(col("object_key"))
        ),
        "denied_requests": count_if(col("error_code") == ACCESS_DENIED),
        "off_hours_requests": count_if(~hour.between(*WORKING_HOURS_UTC)),
        "source_addresses": count_distinct("source_ip"),
        "megabytes_out": zeroifnull(F.sum(greatest("bytes_out", lit(0)))) / 1e6,
    }


def aggregate_daily_activity(log_files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Aggregate storage activity metrics per principal and UTC ``day``, for active days only."""
    fields = [
        "principal",
        "time",
        "bucket",
        "object_key",
        "error_code",
        "source_ip",
        "bytes_out",
    ]
    events = compute_once(
        deduplicate_records(get_storage_records(log_files, storage), fields),
        time=read_time("time"),
    )
    valid_events = events.dropna(subset=["principal", "time"])
    return valid_events.groupBy("principal", utc_date("time").alias("day")).agg(
        *alias_columns(_activity_metrics(storage))
    )


def score_daily_anomalies(log_files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Return :func:`aggregate_daily_activity` rows with ``anomaly_score``, ``main_reason`` and a 1-based ``review_rank``.

    Each log-transformed metric is compared with the principal's other days, blended with a team prior so
    that new principals also have a baseline. The score is the L2 norm of the metrics' positive z-scores;
    activity below the baseline is not considered anomalous.
    """
    metrics = list(_activity_metrics(storage))
    team = regexp_replace("principal", r"-\d+$", "")
    daily_activity, counts = materialize_with_metrics(
        aggregate_daily_activity(log_files, storage).withColumn("team", team)
    )
    team_stats = daily_activity.groupBy("team").agg(
        *(
            make_struct(mean=avg(log1p(m)), square=avg(log1p(m) ** 2)).alias(
                f"team_{m}"
            )
            for m in metrics
        )
    )
    z_scores = col("excess")
    top_metric = array_max(z_scores)
    scored = materialize(
        salted_join(
            daily_activity,
            team_stats,
            ["team"],
            hot=HotKeys.find(daily_activity, ["team"], counts["rows"]),
        )
        .withColumn(
            "excess",
            array(
                *(
                    make_struct(size=_baseline_z_score(name), measure=lit(name))
                    for name in metrics
                )
            ),
        )
        .select(
            "principal",
            "day",
            *metrics,
            sqrt(
                aggregate(z_scores["size"], lit(0.0), lambda acc, z: acc + z * z)
            ).alias("anomaly_score"),
            when(top_metric["size"] > 0, top_metric["measure"]).alias("main_reason"),
            lit(0).alias("queue"),
        )
    )
    sort_key = struct(-col("anomaly_score"), "principal", "day")
    hot_keys = HotKeys.find(scored, ["queue"], counts["rows"])
    return with_running_aggregates(
        scored, hot_keys, sort_key, {"review_rank": total(lit(1), Reach.THROUGH)}
    ).drop("queue")


def _baseline_z_score(metric: str) -> Column:
    """Compute the z-score against the baseline, floored at zero. A principal's window has at most one row per day."""
    window = Window.partitionBy("principal")
    value = log1p(metric)
    team_stats = col(f"team_{metric}")
    weight = count("*").over(window) - 1 + _TEAM_PRIOR_WEIGHT_DAYS
    mean = (
        F.sum(value).over(window) - value + _TEAM_PRIOR_WEIGHT_DAYS * team_stats["mean"]
    ) / weight
    mean_square = (
        F.sum(value**2).over(window)
        - value**2
        + _TEAM_PRIOR_WEIGHT_DAYS * team_stats["square"]
    ) / weight
    return greatest(
        (value - mean) / sqrt(mean_square - mean**2 + _MIN_VARIANCE), lit(0.0)
    )
