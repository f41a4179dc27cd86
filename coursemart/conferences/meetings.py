"""Meetings and connections reconstructed from conference room events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    sequence,
    when,
)

from coursemart.functions.codes import is_action, network_of
from coursemart.functions.columns import positive_id_or_null
from coursemart.functions.epochs import (
    DAY,
    HOUR,
    from_epoch_day,
    to_epoch_day,
    utc_time,
)
from coursemart.operators.layout import with_utc_times
from coursemart.operators.timeline import Timeline, event_struct
from coursemart.plans.events import room_events, user_events
from coursemart.sources.platform import Platform, Source

# Assumed duration of a connection with no logged end event.
MAX_ATTENDANCE_SECONDS = 4 * HOUR


def conference_meetings(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each video meeting with its duration, join count and participant count.

    A meeting runs from its 'created' event to the room's next 'ended' or 'created' event. Its end
    time is null unless it is closed by an 'ended' event.
    """
    events = room_events(Platform(spark, source).log).filter(
        is_action("created", "joined", "ended")
    )
    boundary = when(is_action("created", "ended"), event_struct("action"))
    meeting_id = when(is_action("created"), col("id")).when(
        col("boundary.action") == "created", col("boundary.id")
    )

    def when_action(action: str, column: str) -> Column:
        return when(is_action(action), col(column))

    started_at = F.max(when_action("created", "timecreated"))
    ended_at = F.max(when_action("ended", "timecreated"))
    return (
        Timeline.of(events, "room_id")
        .with_nearest("boundary", boundary, later=False)
        .events.withColumn("meeting_id", meeting_id)
        .filter("meeting_id IS NOT NULL")
        .groupBy("meeting_id", "room_id")
        .agg(
            F.max(when_action("created", "courseid")).alias("course_id"),
            utc_time(started_at).alias("started"),
            utc_time(ended_at).alias("ended"),
            (ended_at - started_at).alias("seconds"),
            count_if(is_action("joined")).alias("joins"),
            count_distinct(positive_id_or_null(when_action("joined", "userid"))).alias(
                "participants"
            ),
        )
    )


def build_attendance_intervals(
    log: DataFrame, timeout_seconds: int = MAX_ATTENDANCE_SECONDS
) -> DataFrame:
    """Return one interval per join event, with `joined_at` and `left_at` in epoch seconds.

    An interval ends at the user's next leave or join in that room, at the end of the meeting, or
    after `timeout_seconds`, whichever comes first.
    """
    is_join_or_leave = is_action("joined", "left") & (col("userid") > 0)
    meeting_end = when(is_action("ended"), event_struct("action"))
    join_events = (
        Timeline.of(
            room_events(log).filter(is_join_or_leave | is_action("ended")), "room_id"
        )
        .with_nearest("meeting_end", meeting_end, later=True)
        .with_next("own_move", "action", within=timeout_seconds, among=["userid"])
        .events.filter(is_action("joined"))
    )
    end_event = least("meeting_end", "own_move")
    timeout_at = col("timecreated") + timeout_seconds
    left_at = least(end_event["timecreated"], timeout_at)
    end_reason = when(
        end_event["timecreated"] <= timeout_at, end_event["action"]
    ).otherwise("timeout")
    return join_events.select(
        col("id").alias("join_id"),
        "room_id",
        col("courseid").alias("course_id"),
        col("userid").alias("user_id"),
        col("timecreated").alias("joined_at"),
        left_at.alias("left_at"),
        (left_at - col("timecreated")).alias("seconds"),
        end_reason.alias("end_reason"),
    )


def conference_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attendance interval for each join, inferring its end if no leave was logged."""
    return with_utc_times(
        build_attendance_intervals(Platform(spark, source).log),
        ["joined_at", "left_at"],
    )


def conference_peak_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily peak concurrent connections for video server capacity planning.

    Connections are converted to +1/-1 deltas and pre-aggregated per second, so each day's running
    sum covers at most 86,401 rows regardless of traffic.
    """
    deltas = (
        build_attendance_intervals(Platform(spark, source).log)
        .filter("seconds > 0")
        .withColumn(
            "day",
            explode(
                sequence(to_epoch_day("joined_at"), to_epoch_day(col("left_at") - 1))
            ),
        )
        .withColumn("opens", greatest("joined_at", col("day") * DAY))
        .withColumn("closes", least("left_at", (col("day") + 1) * DAY))
        .selectExpr("day", "explode(map(opens, 1, closes, -1)) AS (second, step)")
        .groupBy("day", "second")
        .agg(F.sum("step").alias("change"), expr("count_if(step > 0) AS opened"))
    )
    return (
        deltas.withColumn(
            "open", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy("day")
        .agg(
            F.sum("opened").alias("connections"),
            F.max("open").alias("peak"),
            utc_time(expr("min_by(second, struct(-open, second))")).alias("peak_at"),
        )
        .withColumn("day", from_epoch_day("day"))
    )


def conference_reconnects(
    spark: SparkSession, source: Source, *, within: int = HOUR
) -> DataFrame:
    """Compute the reconnect rate by network and client type.

    A repeat join in the same second is treated as a duplicate log row, not a reconnect.
    """
    join_events = user_events(room_events(Platform(spark, source).log)).filter(
        is_action("joined")
    )
    return (
        Timeline.of(join_events, "userid")
        .with_next("again", within=within, among=["room_id"])
        .events.groupBy(network_of("ip").alias("network"), "origin")
        .agg(
            count("*").alias("joins"),
            count_distinct("userid").alias("users"),
            expr("count_if(again.timecreated > timecreated) AS reconnects"),
        )
        .withColumn("reconnect_rate", expr("reconnects / joins"))
    )
