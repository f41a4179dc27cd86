"""Anomaly detection for shared, compromised or automated accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from coursemart.defaults import CAMPUS_ZONE
from coursemart.functions.codes import is_failed_login, network_of
from coursemart.functions.columns import floor_div
from coursemart.functions.epochs import HOUR, hour_of_day, local_seconds
from coursemart.plans.events import user_events
from coursemart.plans.membership import rename_member_keys
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize

# Inclusive range of local hours that count as night.
NIGHT_HOURS = (0, 5)

# Feature name -> (SQL transform, minimum standard deviation after the transform). Without the
# minimum, any deviation in a near-constant feature would look extreme.
_FEATURES = {
    "night_share": ("sqrt(night_share * events / (events + 20))", 0.1),
    "hours_per_day": ("ln(hours_per_day)", 0.25),
    "events_per_day": ("ln(events_per_day)", 0.25),
    "peak_hour_events": ("ln(peak_hour_events)", 0.25),
    "addresses": ("log1p(addresses)", 0.25),
    "networks": ("log1p(networks)", 0.25),
    "failed_logins": ("log1p(failed_logins)", 0.75),
}

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def build_account_features(log: DataFrame, zone: str) -> DataFrame:
    """Compute time-of-day, event rate, failed login and IP address features per `user_id`.

    A single log scan with grouping sets yields one row per active hour and one per IP address.
    The next aggregation rolls up both hours to days and addresses to networks.
    """
    usage_df = (
        rename_member_keys(user_events(log))
        .withColumns(
            {"hour": floor_div("timecreated", HOUR), "failed": is_failed_login()}
        )
        .groupingSets([["user_id", "hour"], ["user_id", "ip"]], "user_id", "hour", "ip")
        .agg(count("*").alias("rows"), count_if("failed").alias("failures"))
    )
    is_hourly = col("hour").isNotNull()
    hourly_count = when(is_hourly, col("rows"))
    is_night = hour_of_day(local_seconds(col("hour") * HOUR, zone)).between(
        *NIGHT_HOURS
    )
    return (
        usage_df.groupBy(
            "user_id", floor_div("hour", 24).alias("day"), network_of("ip")
        )
        .agg(
            F.sum(hourly_count).alias("events"),
            F.sum(is_night.cast("int") * hourly_count).alias("at_night"),
            count("hour").alias("hours"),
            F.max(hourly_count).alias("peak"),
            F.sum(when(is_hourly, col("failures"))).alias("failures"),
            count("ip").alias("seen"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("at_night") / F.sum("events")).alias("night_share"),
            (F.sum("hours") / count("day")).alias("hours_per_day"),
            (F.sum("events") / count("day")).alias("events_per_day"),
            F.max("peak").alias("peak_hour_events"),
            F.sum("failures").alias("failed_logins"),
            F.sum("seen").alias("addresses"),
            expr("count_if(seen > 0) AS networks"),
        )
    )


def unusual_accounts(
    spark: SparkSession,
    source: Source,
    *,
    zone: str = CAMPUS_ZONE,
    threshold: float = 5.0,
) -> DataFrame:
    """Compute an anomaly score for every account in the log from its hours, addresses and rates.

    Each feature becomes a robust z-score floored at zero, using the median and IQR so that outliers
    do not inflate the scale. `score` is the L2 norm of the z-scores, `reason` is the feature with
    the largest one, and `unusual` flags scores at or above `threshold`. `account_state` exposes
    activity from accounts that should be inactive.
    """
    platform = Platform(spark, source)
    features_df = materialize(build_account_features(platform.log, zone))
    feature_quartiles = features_df.selectExpr(
        *(
            f"percentile_approx({transform}, array(0.25, 0.5, 0.75))"
            for transform, _ in _FEATURES.values()
        )
    ).first()
    z_scores = {}
    for (name, (transform, min_stddev)), quartiles in zip(
        _FEATURES.items(), feature_quartiles, strict=True
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        robust_stddev = max((q3 - q1) / _IQR_PER_STDDEV, min_stddev)
        z_scores[name] = greatest((expr(transform) - median) / robust_stddev, lit(0.0))

    score = sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    top_feature = greatest(
        *(
            struct(z_score.alias("by"), lit(name).alias("trait"))
            for name, z_score in z_scores.items()
        )
    )
    accounts_df = platform.users.selectExpr(
        "id AS user_id",
        "username",
        "CASE WHEN deleted = 1 THEN 'deleted' WHEN suspended = 1 THEN 'suspended' ELSE 'open' END"
        " AS state",
    )
    return features_df.join(accounts_df, "user_id", "left").select(
        "user_id",
        "username",
        coalesce("state", lit("unknown")).alias("account_state"),
        "events",
        *_FEATURES,
        score.alias("score"),
        when(score > 0, top_feature["trait"]).alias("reason"),
        (score >= threshold).alias("unusual"),
    )
