"""Schema migration for legacy marts that store every column as a string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursemart.functions.columns import numeric_text_to_long
from coursemart.marts.roster import ROSTER_DEFAULTS
from coursemart.sources.platform import Platform, Source
from coursemart.sources.store import Store, Target

ROSTER_INTEGERS = ("enrolment_id", "user_id", "enrol_courseid", "enrol_roleid")


def retype_roster(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    table: str = "text_roster",
    integers: Sequence[str] = ROSTER_INTEGERS,
) -> DataFrame:
    """Cast an all-string roster's integer columns to long and publish it as `typed_roster`.

    The input may contain '5.0' for 5 and 'nan' for null. A missing course id defaults to 0, as in
    the roster mart.
    """
    raw_df = Platform(spark, source).table(table)
    typed_df = raw_df.withColumns(
        {name: numeric_text_to_long(name) for name in integers}
    )
    defaults = {
        name: value
        for name, value in ROSTER_DEFAULTS.items()
        if name in typed_df.columns
    }
    return Store(spark, target).publish("typed_roster", typed_df.fillna(defaults))
