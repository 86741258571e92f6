"""Transform CRM activities into touchpoints. Only version handling and counts need a shuffle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.functions.clock import format_entry_time, timestamp_or_now
from touchloom.functions.text import canonical_id, count_stripped_tags, strip_tags
from touchloom.operators.ordered import first_per_group

ACTIVITY_KEY = ("channel", "activityid")
TOUCHPOINT_CONTENT_COLUMNS = ("customerid", "regarding", "subject", "description")


def is_linked() -> Column:
    """Check whether an activity is linked to a customer. A linked record of any type counts."""
    return F.col("regardingobjectid.id").isNotNull()


def with_customer(activities: DataFrame) -> DataFrame:
    """Flatten the linked record's ID and name into ``customerid`` and ``regarding``."""
    return activities.withColumns(
        {
            "customerid": canonical_id("regardingobjectid.id"),
            "regarding": F.col("regardingobjectid.name"),
        }
    )


def linked(activities: DataFrame) -> DataFrame:
    """Return the linked activities, which can become touchpoints, with customer columns added."""
    return with_customer(activities.filter(is_linked()))


def rejected(activities: DataFrame) -> DataFrame:
    """Return unlinked activities with a reject reason: 'no_link', or 'no_id' for a null link ID."""
    reason = F.when(F.col("regardingobjectid").isNull(), "no_link").otherwise("no_id")
    return with_customer(activities.filter(~is_linked())).select(
        *ACTIVITY_KEY,
        "versionnumber",
        "regarding",
        "subject",
        reason.alias("reject_reason"),
    )


def to_touchpoints(
    activities: DataFrame, processing_time: datetime | None = None
) -> DataFrame:
    """Convert each linked row to a touchpoint, keeping its activity key and version.

    ``entrytime`` is ``processing_time`` (default: now), not the activity's event time.
    """
    return linked(activities).select(
        *ACTIVITY_KEY,
        "versionnumber",
        format_entry_time(timestamp_or_now(processing_time)).alias("entrytime"),
        "customerid",
        "regarding",
        "subject",
        strip_tags("description").alias("description"),
    )


def get_latest_versions(activities: DataFrame) -> DataFrame:
    """Return the row with the highest version number for each activity."""
    return first_per_group(activities, ACTIVITY_KEY, [F.desc("versionnumber")])


def get_latest_emails(emails: DataFrame) -> DataFrame:
    """Return the latest version of each email in the email export, with customer columns added."""
    return with_customer(
        get_latest_versions(emails.withColumn("channel", F.lit("email")))
    )


def diff_touchpoints(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return activities whose touchpoint is 'new', 'changed' or 'withdrawn' between two snapshots.

    Content comes from the current snapshot, or from the previous one for withdrawn touchpoints.
    """

    def select_content(touchpoints: DataFrame, alias: str) -> DataFrame:
        return touchpoints.select(
            *ACTIVITY_KEY, F.struct(*TOUCHPOINT_CONTENT_COLUMNS).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    kind = (
        F.when(old.isNull(), "new").when(new.isNull(), "withdrawn").otherwise("changed")
    )
    return (
        select_content(current, "new")
        .join(select_content(previous, "old"), list(ACTIVITY_KEY), "full")
        .filter(~new.eqNullSafe(old))
        .select(
            *ACTIVITY_KEY,
            kind.alias("change_kind"),
            F.coalesce(new, old).alias("content"),
        )
        .select(*ACTIVITY_KEY, "change_kind", "content.*")
    )


def strip_description_tags(activities: DataFrame) -> DataFrame:
    """Strip tags from each row's description and count the tags removed."""
    return activities.withColumn("plain_text", strip_tags("description")).select(
        "activityid",
        "versionnumber",
        "plain_text",
        count_stripped_tags("description", "plain_text").alias("tags_removed"),
    )


def count_by_channel(activities: DataFrame) -> DataFrame:
    """Count exported, linked and unlinked rows and distinct activities per channel and for 'all'.

    All counts are computed in one global aggregation, so an empty export still yields zero counts.
    """
    per_activity = activities.groupBy(*ACTIVITY_KEY).agg(
        F.count("*").alias("exported"), F.count_if(is_linked()).alias("linked")
    )
    metrics = {
        "exported": F.col("exported"),
        "linked": F.col("linked"),
        "unlinked": F.col("exported") - F.col("linked"),
        "distinct_activities": F.lit(1),
    }

    def sum_metrics(channel: str, cond: Column) -> Column:
        sums = (
            F.zeroifnull(F.sum(F.when(cond, m))).alias(name)
            for name, m in metrics.items()
        )
        return F.struct(F.lit(channel).alias("channel"), *sums)

    totals = [
        sum_metrics(channel, F.col("channel") == channel)
        for channel in schemas.CHANNELS
    ]
    totals_array = F.array(*totals, sum_metrics("all", F.lit(True))).alias("lines")
    return per_activity.agg(totals_array).select(F.inline("lines"))
