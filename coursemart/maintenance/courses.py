"""Sync the stored courses table with subsequent full extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when

from coursemart.marts.catalog import UNREPORTED_COLUMNS
from coursemart.operators.merges import replace_keys
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize
from coursemart.sources.store import Store
from coursemart.sources.tables import RANGE_BYTES


def diff_courses(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the inserted, deleted and updated courses, comparing columns common to both inputs.

    Values are compared because the platform does not always update `timemodified` on an edit.
    """
    common_cols = sorted(set(stored.columns) & set(extract.columns) - {"id"})
    differs = {
        name: expr(f"old.`{name}` IS DISTINCT FROM new.`{name}`")
        for name in common_cols
    }
    changed_cols = concat_ws(",", *(when(cond, name) for name, cond in differs.items()))
    change_type = (
        when(col("old.id").isNull(), "insert")
        .when(col("new.id").isNull(), "delete")
        .when(changed_cols != "", "update")
    )
    return (
        stored.alias("old")
        .join(extract.alias("new"), expr("old.id = new.id"), "full")
        .select(
            coalesce("old.id", "new.id").alias("id"),
            change_type.alias("change"),
            when(change_type == "update", changed_cols).alias("changed_columns"),
            col("old.category").alias("old_category"),
            col("new.category").alias("new_category"),
        )
        .filter("change IS NOT NULL")
    )


def catalog_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Merge the next extract into the stored `courses` table and return the changes.

    The table is initialized from the first extract. It is range-partitioned by id into partitions
    of about `range_bytes`, and only partitions with a changed course are rewritten. A schema change
    that adds or drops a column affects every course, so it triggers a one-time full rewrite.
    """
    platform = Platform(spark, source)
    table = Store(spark, target).ranged_table("courses", "id", range_bytes)
    if not table.exists():
        table.replace(platform.courses.drop(*UNREPORTED_COLUMNS))

    stored = table.read()
    extract = platform.next_courses.drop(*UNREPORTED_COLUMNS)
    changes = materialize(diff_courses(stored, extract))
    if dict(stored.dtypes) == dict(extract.dtypes):
        changed_ids = changes.select("id")
        replace_keys(table, changed_ids, extract.join(changed_ids, "id", "left_semi"))
    else:
        table.replace(extract)
    return changes
