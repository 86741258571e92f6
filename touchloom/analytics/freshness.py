"""Feedback freshness: staleness, point-in-time lookups and version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.clock import utc_date, whole_seconds_between
from touchloom.functions.responses import url_expiry
from touchloom.functions.text import null_to_empty
from touchloom.operators.events import (
    EVENT_ORDER,
    filter_accepted,
    decode,
    get_valid_events,
)
from touchloom.operators.feedback import once_per_request, served
from touchloom.operators.lookup import LookupTable
from touchloom.operators.ordered import (
    with_preceding_aggregates,
    join_as_of,
    range_partition_and_sort,
)
from touchloom.session import checkpoint


def stale_customers(
    touchpoint_events: DataFrame, feedback_events: DataFrame
) -> DataFrame:
    """Return the count and earliest time of each customer's touchpoints since their last feedback.

    For customers without feedback, all touchpoints are counted.
    """
    last_feedback = (
        filter_accepted(decode(feedback_events))
        .groupBy("customerid")
        .agg(F.max("enqueued_at").alias("last_feedback_at"))
    )
    # Checkpoint so that a salted join does not parse the payloads twice.
    touchpoints = checkpoint(
        get_valid_events(touchpoint_events).select("customerid", "enqueued_at")
    )
    return (
        LookupTable(last_feedback, ["customerid"])
        .join(touchpoints)
        .filter("last_feedback_at IS NULL OR enqueued_at > last_feedback_at")
        .groupBy("customerid", "last_feedback_at")
        .agg(F.count("*").alias("waiting"), F.min("enqueued_at").alias("waiting_since"))
    )


def broken_images_served(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Count answered lookups per UTC day whose image URL was missing or expired at request time."""
    images = served(feedback).select(
        "customerid",
        (null_to_empty("imageurl") == "").alias("is_missing"),
        url_expiry("imageurl").alias("expiry"),
    )
    return (
        LookupTable(images, ["customerid"])
        .join(once_per_request(requests), "inner")
        .groupBy(utc_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("answered"),
            F.count_if("is_missing").alias("no_image"),
            F.count_if(F.col("expiry") <= F.unix_seconds("requested_at")).alias(
                "expired_image"
            ),
        )
    )


def feedback_at_request_time(
    requests: DataFrame, feedback_events: DataFrame
) -> DataFrame:
    """As-of join each request to its customer's latest feedback and add that feedback's age."""
    published_feedback = get_valid_events(feedback_events, ["GeneratedText"])
    joined = join_as_of(
        once_per_request(requests), "requested_at", published_feedback, "customerid"
    )
    return joined.select(
        "request_id",
        "customerid",
        "match.event_id",
        "match.generatedtext",
        whole_seconds_between("match.enqueued_at", "requested_at").alias("age_seconds"),
    )


def feedback_versions(feedback_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's feedback text.

    Consecutive events with the same text form one version with a validity interval.
    """
    keys = ["customerid"]
    text_struct = F.struct("generatedtext")
    sorted_events = range_partition_and_sort(
        get_valid_events(feedback_events, ["GeneratedText"]), keys, EVENT_ORDER
    )
    with_previous = with_preceding_aggregates(
        sorted_events, keys, EVENT_ORDER, latest={"previous": text_struct}
    )
    change_flag = (~text_struct.eqNullSafe(F.col("previous"))).cast("int")
    flagged = checkpoint(
        with_previous.withColumn("opens", change_flag).drop("previous")
    )
    numbered = with_preceding_aggregates(
        flagged, keys, EVENT_ORDER, totals={"opened": F.col("opens")}
    )

    # An event that starts a version is also assigned to the previous version to set its valid_to.
    event_version = F.col("opened") + F.col("opens")
    version_numbers = F.sequence(F.greatest("opened", F.lit(1)), event_version)
    is_in_version = F.col("version_no") == event_version
    return (
        numbered.withColumn("version_no", F.explode(version_numbers))
        .groupBy("customerid", "version_no")
        .agg(
            F.max(F.when(is_in_version, F.col("generatedtext"))).alias("generatedtext"),
            F.count_if(is_in_version).alias("event_count"),
            F.min("enqueued_at").alias("valid_from"),
            F.max(F.when(~is_in_version, F.col("enqueued_at"))).alias("valid_to"),
        )
    )
