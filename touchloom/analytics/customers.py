"""Customer overviews, timelines and email threads for agents, built from current CRM activities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.functions.clock import whole_seconds_between
from touchloom.functions.text import strip_tags
from touchloom.operators.activities import (
    ACTIVITY_KEY,
    get_latest_emails,
    get_latest_versions,
    linked,
)
from touchloom.operators.feedback import served
from touchloom.operators.graph import resolve_roots
from touchloom.operators.lookup import LookupTable
from touchloom.operators.ordered import (
    with_preceding_aggregates,
    range_partition_and_sort,
)


def build_overview(activities: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return one summary row per customer.

    Includes the latest name, contact counts by channel, first and last contact times and the
    served feedback.
    """
    timestamped_name = F.when(
        F.col("regarding").isNotNull(), F.struct("createdon", "regarding")
    )
    contact_stats = (
        linked(get_latest_versions(activities))
        .groupBy("customerid")
        .agg(
            F.max(timestamped_name)["regarding"].alias("regarding"),
            *(
                F.count_if(F.col("channel") == name).alias(f"{name}s")
                for name in schemas.CHANNELS
            ),
            F.min("createdon").alias("first_contact"),
            F.max("createdon").alias("last_contact"),
        )
    )
    served_feedback = served(feedback).select(
        "customerid", F.lit(True).alias("has_feedback"), "generatedtext", "imageurl"
    )
    return contact_stats.join(served_feedback, "customerid", "left").fillna(
        {"has_feedback": False}
    )


def build_timeline(activities: DataFrame) -> DataFrame:
    """Number each customer's activities chronologically, adding the previous channel and time gap.

    Only keys and timestamps are sorted; the descriptions are joined back afterwards.
    """
    latest_activities = linked(get_latest_versions(activities))
    channel_rank = F.array_position(F.lit(list(schemas.CHANNELS)), F.col("channel"))
    contacts = latest_activities.select(
        *ACTIVITY_KEY, "customerid", "createdon", channel_rank.alias("rank")
    )
    order_by = ["createdon", "rank", "activityid"]
    timeline = with_preceding_aggregates(
        range_partition_and_sort(contacts, ["customerid"], order_by),
        ["customerid"],
        order_by,
        totals={"earlier": F.lit(1)},
        latest={"previous": F.struct("channel", "createdon")},
    ).select(
        *ACTIVITY_KEY,
        "customerid",
        "createdon",
        (F.col("earlier") + 1).alias("contact_no"),
        F.col("previous.channel").alias("previous_channel"),
        whole_seconds_between("previous.createdon", "createdon").alias("gap_seconds"),
    )
    descriptions = latest_activities.select(
        *ACTIVITY_KEY, strip_tags("description").alias("description")
    )
    return timeline.join(descriptions, list(ACTIVITY_KEY))


def email_threads(emails: DataFrame) -> DataFrame:
    """Resolve each email's thread, reply depth and customer id.

    An email without a customer id inherits it from the nearest ancestor that has one. Emails
    whose parent chain contains a cycle belong to no thread and keep only their own customer id.
    """
    nodes = get_latest_emails(emails).select(
        "activityid", "parentactivityid", "customerid"
    )
    paths = resolve_roots(nodes.toDF("node", "parent", "value"))
    thread_sizes = (
        paths.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.count("*").alias("thread_size"))
    )
    return (
        LookupTable(thread_sizes, ["root"])
        .join(paths)
        .select("node", "root", "depth", "thread_size", "value")
        .toDF("activityid", "thread_id", "reply_depth", "thread_size", "customerid")
    )
