"""Customer service metrics: email response times and repeat contact rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.clock import (
    to_microseconds,
    microseconds_between,
    utc_date,
    whole_seconds_between,
)
from touchloom.operators.activities import (
    get_latest_emails,
    get_latest_versions,
    linked,
)
from touchloom.operators.ordered import (
    first_per_group,
    with_preceding_aggregates,
    range_partition_and_sort,
)
from touchloom.session import checkpoint


def response_times(emails: DataFrame) -> DataFrame:
    """Return each incoming email's first outgoing reply and response time, null if unanswered."""
    columns = [
        "activityid",
        "parentactivityid",
        "directioncode",
        "customerid",
        "createdon",
    ]
    latest_emails = checkpoint(get_latest_emails(emails).select(*columns))
    replies = latest_emails.filter("directioncode").select(
        F.col("parentactivityid").alias("activityid"),
        F.col("activityid").alias("reply_id"),
        F.col("createdon").alias("replied_at"),
    )
    first_replies = first_per_group(replies, ["activityid"], ["replied_at", "reply_id"])
    return (
        latest_emails.filter("NOT directioncode")
        .select("activityid", "customerid", F.col("createdon").alias("received_at"))
        .join(first_replies, "activityid", "left")
        .withColumn(
            "response_seconds", whole_seconds_between("received_at", "replied_at")
        )
    )


def repeat_contacts(
    activities: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute the repeat contact rate per week and contact reason.

    A contact is a repeat, suggesting an unresolved issue, if the same customer made contact for
    the same reason at most ``max_gap`` earlier.
    """
    keys = ["customerid", "category"]
    order_by = ["createdon"]
    contacts = linked(get_latest_versions(activities)).filter("category IS NOT NULL")
    sorted_contacts = range_partition_and_sort(
        contacts.select(*keys, *order_by), keys, order_by
    )
    is_repeat = microseconds_between("previous", "createdon") <= to_microseconds(
        max_gap
    )
    contact_date = utc_date("createdon")
    return (
        with_preceding_aggregates(
            sorted_contacts, keys, order_by, latest={"previous": F.col("createdon")}
        )
        .groupBy(
            F.date_sub(contact_date, F.weekday(contact_date)).alias("week_start"),
            "category",
        )
        .agg(F.count("*").alias("contacts"), F.count_if(is_repeat).alias("repeats"))
        .withColumn("repeat_rate", F.col("repeats") / F.col("contacts"))
    )
