"""Identity issues caused by keying customers on name: merged ids, split ids and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.clock import parse_entry_time
from touchloom.operators.graph import connected_components, merge_priority
from touchloom.operators.lookup import LookupTable
from touchloom.session import checkpoint


def _has_non_empty_name() -> Column:
    """Return a predicate that excludes null and empty names, which do not count as shared names."""
    return F.col("regarding") != ""


def find_shared_names(touchpoints: DataFrame) -> DataFrame:
    """Return the customer ids that share a name, each with its fraction of the name's touchpoints.

    The name's feedback is published under ``owner_id``, while the ids with
    ``has_max_description`` supply the text of its rollup.
    """
    name_id_pairs = checkpoint(
        touchpoints.filter("regarding IS NOT NULL")
        .groupBy("regarding", "customerid")
        .agg(
            F.count("*").alias("touchpoints"), F.max("description").alias("description")
        )
    )
    name_stats = name_id_pairs.groupBy("regarding").agg(
        F.count("*").alias("ids"),
        F.sum("touchpoints").alias("name_touchpoints"),
        F.max("customerid").alias("owner_id"),
        # Use a hash to avoid copying a long description to every id of a common name.
        F.sha2(F.max("description"), 256).alias("greatest"),
    )
    has_max_description = F.coalesce(
        F.sha2("description", 256) == F.col("greatest"), F.lit(False)
    )
    return (
        LookupTable(name_stats.filter("ids > 1"), ["regarding"])
        .join(name_id_pairs, "inner")
        .select(
            "regarding",
            "customerid",
            "touchpoints",
            (F.col("touchpoints") / F.col("name_touchpoints")).alias("name_share"),
            "owner_id",
            has_max_description.alias("has_max_description"),
        )
    )


def find_name_changes(touchpoints: DataFrame) -> DataFrame:
    """Return one row per name for each customer id that has multiple names.

    Grouping by name splits the history of these customers. ``is_latest`` marks the most recently
    seen name, with ties going to the name that sorts last.
    """
    name_id_pairs = checkpoint(
        touchpoints.filter(_has_non_empty_name())
        .withColumn("entry", parse_entry_time(F.col("entrytime")))
        .groupBy("customerid", "regarding")
        .agg(
            F.count("*").alias("touchpoints"),
            F.min("entry").alias("first_entry"),
            F.max("entry").alias("last_entry"),
        )
    )
    id_stats = name_id_pairs.groupBy("customerid").agg(
        F.count("*").alias("names"),
        F.max(F.struct("last_entry", "regarding"))["regarding"].alias("latest"),
    )
    renamed = LookupTable(id_stats.filter("names > 1"), ["customerid"]).join(
        name_id_pairs, "inner"
    )
    return renamed.withColumn("is_latest", F.col("regarding") == F.col("latest")).drop(
        "latest"
    )


def find_identity_clusters(touchpoints: DataFrame) -> DataFrame:
    """Assign each customer id to a connected component of ids transitively linked by shared names.

    The ids of a name are linked to one hub id rather than pairwise, so the edge count is linear
    in the number of ids. Each name is counted once, at its hub, in the cluster's name count.
    """
    name_id_pairs = checkpoint(touchpoints.select("customerid", "regarding").distinct())
    hubs = (
        name_id_pairs.filter(_has_non_empty_name())
        .groupBy("regarding")
        .agg(F.min(merge_priority("customerid"))["node"].alias("hub"))
    )
    edges = LookupTable(hubs, ["regarding"]).join(name_id_pairs)
    components = connected_components(
        edges.select("customerid", "hub").dropna().toDF("a", "b")
    )
    members = checkpoint(
        edges.groupBy("customerid")
        .agg(F.count_if(F.col("hub") == F.col("customerid")).alias("names"))
        .join(components, F.col("customerid") == F.col("node"), "left")
        .select(
            "customerid",
            "names",
            F.coalesce("component", "customerid").alias("component"),
        )
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("customerid").alias("set_id"),
        F.count("*").alias("set_ids"),
        F.sum("names").alias("set_names"),
    )
    return (
        LookupTable(cluster_stats, ["component"])
        .join(members)
        .drop("names", "component")
    )


def feedback_coverage(touchpoints: DataFrame, feedback: DataFrame) -> DataFrame:
    """Classify each customer id by feedback coverage.

    An id is 'covered' if it has feedback, 'merged' if only another id with the same name does,
    and 'missing' otherwise. An id with feedback but no touchpoints is an 'orphan'.
    """
    name_id_pairs = checkpoint(touchpoints.groupBy("customerid", "regarding").count())
    feedback_lookup = LookupTable(
        feedback.filter("customerid IS NOT NULL")
        .groupBy("customerid")
        .agg(F.count("*").alias("feedback_rows")),
        ["customerid"],
    )
    covered_names = feedback_lookup.join(
        name_id_pairs.filter(_has_non_empty_name()), "semi"
    ).select("regarding")
    name_lookup = LookupTable(
        covered_names.distinct().withColumn("is_covered", F.lit(True)), ["regarding"]
    )
    customers = (
        name_lookup.join(name_id_pairs)
        .groupBy("customerid")
        .agg(
            F.sum("count").alias("touchpoints"),
            F.max("is_covered").alias("has_covered_name"),
        )
    )
    coverage = (
        F.when(F.col("touchpoints") == 0, "orphan")
        .when(F.col("feedback_rows") > 0, "covered")
        .when(F.col("has_covered_name"), "merged")
        .otherwise("missing")
    )
    return (
        customers.join(feedback_lookup.table, "customerid", "full")
        .fillna(0, ["touchpoints", "feedback_rows"])
        .select(
            "customerid", "touchpoints", "feedback_rows", coverage.alias("coverage")
        )
    )
