"""Stages that build the event mart from the log."""

from pyspark.sql import DataFrame, SparkSession

from coursemart.defaults import CAMPUS_ZONE
from coursemart.functions.codes import CONFERENCE_COMPONENT, context_label
from coursemart.functions.epochs import format_timestamp, local_time
from coursemart.plans.events import component_log
from coursemart.sources.platform import Platform, Source


def filter_component(
    spark: SparkSession, source: Source, *, component: str = CONFERENCE_COMPONENT
) -> DataFrame:
    """Return the raw log rows for one component."""
    return component_log(Platform(spark, source).log, component)


def decode_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's context level and its label."""
    label = context_label("contextlevel").alias("event_context")
    return Platform(spark, source).log.select("id", "contextlevel", label)


def format_local_time(
    spark: SparkSession, source: Source, *, zone: str = CAMPUS_ZONE
) -> DataFrame:
    """Return each event's epoch time and its formatted local time in the given time zone."""
    formatted_time = format_timestamp(local_time("timecreated", zone)).alias(
        "time_text"
    )
    return Platform(spark, source).log.select("id", "timecreated", formatted_time)
