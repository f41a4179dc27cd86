"""Co-enrolment: pairs of courses that have students in common."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from coursemart.operators.itemsets import pair_occurrences
from coursemart.operators.joins import join_totals


def as_baskets(students: DataFrame) -> DataFrame:
    """Convert to market-basket format, with the student as `basket` and the course as `item`."""
    return students.selectExpr("user_id AS basket", "course_id AS item")


def find_course_pairs(students: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return course pairs sharing at least `min_shared` students, with sizes and Jaccard index."""
    course_sizes = students.groupBy("course_id").count()
    pairs = (
        pair_occurrences(as_baskets(students), min_shared)
        .groupBy(col("item").alias("course_a"), col("other").alias("course_b"))
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    for side in "ab":
        side_sizes = course_sizes.selectExpr(
            f"course_id AS course_{side}", f"count AS students_{side}"
        )
        pairs = join_totals(pairs, side_sizes, f"course_{side}")
    return pairs.selectExpr(
        "course_a",
        "course_b",
        "shared",
        "students_a",
        "students_b",
        "shared / (students_a + students_b - shared) AS overlap",
    )
