"""Co-enrolment analysis of courses that students take together."""

from pyspark.sql import DataFrame, SparkSession

from coursemart.operators.itemsets import find_frequent_itemsets
from coursemart.plans.co_enrolment import as_baskets, find_course_pairs
from coursemart.plans.membership import get_course_students
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize


def course_co_enrolment(
    spark: SparkSession, source: Source, *, min_shared: int = 2
) -> DataFrame:
    """Find course pairs that share students, to spot schedule conflicts and duplicate courses."""
    return find_course_pairs(
        materialize(get_course_students(Platform(spark, source))), min_shared
    )


def course_bundles(
    spark: SparkSession, source: Source, *, min_students: int = 3
) -> DataFrame:
    """Find sets of three or four courses frequently taken together, for cohort planning."""
    students = materialize(get_course_students(Platform(spark, source)))
    itemsets = find_frequent_itemsets(as_baskets(students), min_students, max_size=4)
    return itemsets.selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS courses",
        "array_size(items) AS size",
        "baskets AS students",
    ).filter("size >= 3")
