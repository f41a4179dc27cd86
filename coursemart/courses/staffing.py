"""Course staffing, teacher workload and teacher response time reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coursemart.functions.codes import CONTEXT_LEVELS, is_action
from coursemart.functions.columns import or_zero, sum_or_zero
from coursemart.functions.epochs import WEEK
from coursemart.operators.joins import join_totals
from coursemart.operators.timeline import Timeline, event_struct
from coursemart.plans.events import component_log
from coursemart.plans.membership import (
    MEMBER_KEY,
    rename_member_keys,
    get_course_members,
)
from coursemart.session import get_shuffle_partitions
from coursemart.sources.platform import Platform, Source
from coursemart.sources.scratch import materialize

# Components in which students post or submit work.
CONTRIBUTION_COMPONENTS = ("mod_forum", "mod_assign")

KINDS_PER_LANE = 1000


def course_staffing(spark: SparkSession, source: Source) -> DataFrame:
    """Count each course's members by role, and flag the courses with students but no teacher."""
    platform = Platform(spark, source)
    role_counts = (
        get_course_members(platform)
        .groupBy("course_id")
        .agg(
            count("*").alias("members"),
            count_if("studies").alias("students"),
            count_if("teaches").alias("teachers"),
            count_if("other").alias("others"),
        )
    )
    return (
        platform.courses.selectExpr("id AS course_id", "fullname AS course_name")
        .join(role_counts, "course_id", "left")
        .fillna(0, role_counts.columns[1:])
        .withColumn("students_per_teacher", try_divide("students", "teachers"))
        .withColumn("unstaffed", expr("students > 0 AND teachers = 0"))
    )


def _course_set_hash() -> Column:
    """Aggregate distinct course ids into an order-independent 128-bit hash, avoiding an array."""
    hashes = (bit_xor(xxhash64(lit(seed), "course_id")).alias(seed) for seed in "ab")
    return struct(*hashes).alias("course_set")


def _count_additional_students(
    course_sets: DataFrame, students: DataFrame
) -> DataFrame:
    """Count the distinct students in each `course_set` who are not in its `largest_id` course.

    Students who take the same subset of the relevant courses are collapsed into one weighted group
    (`kind`). The join of course sets to groups is salted (`lane`) to bound the groups per join key.
    """
    relevant_courses = course_sets.select("course_id").distinct()
    enrolments = join_totals(students, relevant_courses, "course_id", "left_semi")
    groups = materialize(
        enrolments.groupBy("user_id")
        .agg(_course_set_hash())
        .groupBy("course_set")
        .agg(F.min("user_id").alias("user_id"), count("*").alias("weight"))
        .join(enrolments, "user_id")
        .selectExpr("course_id", "user_id AS kind", "weight")
    )
    buckets = groups.groupBy("course_id").agg(
        ceil(count("*") / KINDS_PER_LANE).alias("lanes")
    )
    join_keys = ["course_id", "lane"]
    num_partitions = get_shuffle_partitions(students.sparkSession)
    salted_groups = join_totals(groups, buckets, "course_id").selectExpr(
        "course_id", "pmod(xxhash64(kind), lanes) AS lane", "kind", "weight"
    )
    return (
        join_totals(course_sets.filter("course_id <> largest_id"), buckets, "course_id")
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
        .repartition(num_partitions, *join_keys)
        .join(salted_groups.repartition(num_partitions, *join_keys), join_keys)
        .join(
            groups.selectExpr("course_id AS largest_id", "kind"),
            ["largest_id", "kind"],
            "anti",
        )
        .select("course_set", "kind", "weight")
        .distinct()
        .groupBy("course_set")
        .agg(F.sum("weight").alias("further"))
    )


def teacher_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count each teacher's courses, seats, distinct students and conference meetings created.

    Joining teachers directly to students would be quadratic for large courses. Instead, students
    are counted once per distinct set of taught courses, as the size of its largest course plus the
    additional students in the others.
    """
    platform = Platform(spark, source)
    members = materialize(get_course_members(platform))
    students, teachers = (
        members.filter(role).select(*MEMBER_KEY) for role in ("studies", "teaches")
    )
    course_sizes = students.groupBy("course_id").agg(count("*").alias("seats"))
    meeting_counts = (
        rename_member_keys(component_log(platform.log))
        .filter(is_action("created"))
        .groupBy(*MEMBER_KEY)
        .agg(count("*").alias("meetings"))
    )
    teacher_totals = materialize(
        join_totals(teachers, course_sizes, "course_id", "left")
        .join(meeting_counts, MEMBER_KEY, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("courses"),
            sum_or_zero("seats").alias("seats"),
            sum_or_zero("meetings").alias("meetings"),
            F.max(struct(or_zero("seats").alias("seats"), "course_id")).alias(
                "largest"
            ),
            _course_set_hash(),
        )
    )
    course_sets = (
        teacher_totals.filter("seats > largest.seats")
        .groupBy("course_set", col("largest.course_id").alias("largest_id"))
        .agg(F.min("user_id").alias("user_id"))
        .join(teachers, "user_id")
        .drop("user_id")
    )
    additional_students = _count_additional_students(materialize(course_sets), students)
    distinct_students = col("largest.seats") + or_zero("further")
    return join_totals(
        teacher_totals, additional_students, "course_set", "left"
    ).select(
        "user_id", "courses", "seats", distinct_students.alias("students"), "meetings"
    )


def teacher_response_time(spark: SparkSession, source: Source) -> DataFrame:
    """Measure teacher response time to student posts and submissions for each course.

    A contribution counts as seen once a teacher of the course has a later event in the same forum
    or assignment. Teachers' own contributions are excluded.
    """
    platform = Platform(spark, source)
    activity_events = rename_member_keys(platform.log).filter(
        col("component").isin(*CONTRIBUTION_COMPONENTS)
        & (col("contextlevel") == CONTEXT_LEVELS["activity"])
        & col("contextinstanceid").isNotNull()
    )
    events = materialize(
        join_totals(activity_events, get_course_members(platform), MEMBER_KEY)
        .filter(col("teaches") | (col("studies") & is_action("created")))
        .select("id", "timecreated", "course_id", "contextinstanceid", "teaches")
    )
    teacher_event = when(col("teaches"), event_struct())
    wait_seconds = expr("look.timecreated - timecreated")
    return (
        Timeline.of(events, "course_id")
        .with_nearest("look", teacher_event, later=True, among=["contextinstanceid"])
        .events.filter("NOT teaches")
        .groupBy("course_id")
        .agg(
            count("*").alias("contributions"),
            count(wait_seconds).alias("seen"),
            count_if(wait_seconds <= WEEK).alias("seen_within_week"),
            avg(wait_seconds).alias("mean_wait_seconds"),
        )
    )
