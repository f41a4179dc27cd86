"""Entity resolution for accounts that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    translate,
    trim,
)

from coursemart.functions.columns import or_zero
from coursemart.operators.joins import join_totals
from coursemart.operators.networks import connected_components
from coursemart.sources.platform import Platform, Source


def account_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that share an email address or student number, directly or transitively.

    Each account is linked only to the lowest account id with the same identifier, so a widely
    shared placeholder address creates one edge per account rather than one per pair.
    """
    users = Platform(spark, source).users
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    identifiers = users.select(
        col("id").alias("high"),
        posexplode(array(normalized_email, trim("idnumber"))).alias("kind", "mark"),
    ).filter("mark <> ''")
    duplicates = (
        identifiers.groupBy("kind", "mark")
        .agg(F.min("high").alias("low"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = (
        join_totals(identifiers, duplicates, ["kind", "mark"])
        .filter("high > low")
        .select("high", "low")
    )

    members = connected_components(edges).selectExpr(
        "high AS user_id", "low AS cluster_id"
    )
    clustered_users = (
        users.selectExpr("id AS user_id")
        .join(members, "user_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "user_id"))
    )
    non_root_counts = members.groupBy("cluster_id").count()
    return join_totals(clustered_users, non_root_counts, "cluster_id", "left").select(
        "user_id", "cluster_id", (or_zero("count") + 1).alias("cluster_size")
    )
