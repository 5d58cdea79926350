"""Identity resolution: clusters accounts that share contact keys or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.operators.components import connected_components, shared_key_edges
from forecourt.operators.facts import union_by_name
from forecourt.operators.skew import salted_join
from forecourt.programme import Programme
from forecourt.runtime import materialize
from forecourt.sources import Source


def identity_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group registered users into connected components linked by shared contact keys or devices.

    ``cluster_id`` is the cluster's smallest user id. ``cluster_activated_on`` is its earliest activation, which
    identifies households and secondary accounts that already use the app.
    """
    programme = Programme(spark, source, settings)
    users = programme.users.select("user_id")
    links = union_by_name(
        programme.contact_links.selectExpr(
            "'contact' AS bridge", "contact_key AS key", "user_id"
        ),
        programme.device_links.selectExpr(
            "'device' AS bridge", "device_id AS key", "user_id"
        ),
    )
    registered_links = materialize(salted_join(links, users, ["user_id"]))
    components = connected_components(
        shared_key_edges(registered_links, ["bridge", "key"], "user_id")
    )
    members = materialize(
        users.join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .join(programme.activations(), "user_id", "left")
        .selectExpr("user_id", "coalesce(root, user_id) AS cluster_id", "activated_on")
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.min("activated_on").alias("cluster_activated_on"),
    )
    enriched = salted_join(members.drop("activated_on"), clusters, ["cluster_id"])
    return enriched.select(
        "user_id", "cluster_id", "cluster_size", "cluster_activated_on"
    )
