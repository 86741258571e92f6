"""Track the delay between each touchpoint and the customer's next feedback event."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.clock import (
    to_microseconds,
    microseconds_between,
    whole_seconds_between,
)
from touchloom.operators.events import filter_accepted, decode
from touchloom.operators.lookup import LookupTable
from touchloom.operators.ordered import join_as_of
from touchloom.session import checkpoint
from touchloom.sources.tables import KeyedTable
from touchloom.streaming.job import StreamJob
from touchloom.streaming.journal import EventLog

FEEDBACK_DELAY_SCHEMA = (
    "event_id bigint, customerid string, feedback_event_id bigint, delay_seconds bigint"
)


def track_feedback_delay(
    touchpoint_events: DataFrame,
    feedback_events: DataFrame,
    folder: str,
    max_delay: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Match each touchpoint to its customer's next feedback event within ``max_delay``.

    A stream-stream join would pair every touchpoint of a high-volume customer with a whole day of
    feedback. Instead, each micro-batch recomputes an as-of join for the affected customers and
    days, and upserts the rows that involve one of its events into ``table``.
    """
    spark = touchpoint_events.sparkSession
    event_log = EventLog(spark, f"{folder}/journal", "is_feedback boolean")
    table = KeyedTable(spark, f"{folder}/table", FEEDBACK_DELAY_SCHEMA, ["event_id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        affected_days = _get_affected_days(event_log.record(batch_df, label), max_delay)
        history = affected_days.join(event_log.on_days_of(affected_days), "semi")
        events = checkpoint(
            history.withColumn("is_new", F.col("batch") == label).drop("batch", "day")
        )
        touchpoints = events.filter("NOT is_feedback")
        feedback = events.filter("is_feedback")
        joined = join_as_of(
            touchpoints, "enqueued_at", feedback, "customerid", forward=True
        )
        within_limit = microseconds_between(
            "enqueued_at", "match.enqueued_at"
        ) <= to_microseconds(max_delay)
        matches = joined.withColumn("match", F.when(within_limit, F.col("match")))
        changes = matches.filter("is_new OR match.is_new").withColumns(
            {
                "feedback_event_id": F.col("match.event_id"),
                "delay_seconds": whole_seconds_between(
                    "enqueued_at", "match.enqueued_at"
                ),
            }
        )
        table.upsert(changes, label)

    all_events = touchpoint_events.withColumn("is_feedback", F.lit(False)).unionByName(
        feedback_events.withColumn("is_feedback", F.lit(True))
    )
    valid_events = filter_accepted(decode(all_events)).dropDuplicates(
        ["is_feedback", "event_id"]
    )
    return StreamJob(valid_events, folder, process_batch, table.read)


def _get_affected_days(new_events: DataFrame, max_delay: timedelta) -> LookupTable:
    """Return, per customer, the days of touchpoints to rematch and of their candidate feedback."""
    max_delay_days = math.ceil(max_delay / timedelta(days=1))

    def explode_days(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(start, end)).alias("day")

    day = F.col("day")
    start_day = F.when(F.col("is_feedback"), F.date_sub(day, max_delay_days)).otherwise(
        day
    )
    touchpoints = new_events.select(
        "customerid", explode_days(start_day, day), F.lit(False).alias("is_feedback")
    ).distinct()
    feedback = touchpoints.select(
        "customerid",
        explode_days(day, F.date_add(day, max_delay_days)),
        F.lit(True).alias("is_feedback"),
    ).distinct()
    return LookupTable(
        touchpoints.unionByName(feedback), ["customerid", "day", "is_feedback"]
    )
