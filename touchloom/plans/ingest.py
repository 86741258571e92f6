"""Ingestion jobs for CRM activities."""

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.functions.clock import format_entry_time, timestamp_or_now
from touchloom.operators import activities as crm
from touchloom.plans.publish import publish_touchpoints
from touchloom.sources.streams import EventStream
from touchloom.sources.tables import KeyedTable, Table

logger = logging.getLogger(__name__)

_KEY_SCHEMA = "channel string, activityid string"
_CONTENT_SCHEMA = (
    "customerid string, regarding string, subject string, description string"
)
FLAT_ACTIVITY_SCHEMA = (
    f"{_KEY_SCHEMA}, versionnumber bigint, modifiedon timestamp, {_CONTENT_SCHEMA}"
)
TOUCHPOINT_CHANGE_SCHEMA = f"{_KEY_SCHEMA}, change_kind string, {_CONTENT_SCHEMA}"


@dataclass(frozen=True)
class IngestReport:
    """Row counts for an ingestion run. Every input row is published, rejected or oversized."""

    read: dict[str, int]
    published: int
    rejected: int
    oversized: int = 0


def ingest(
    activities: DataFrame,
    stream: EventStream,
    rejects_folder: str,
    run_id: str,
    clock: datetime | None = None,
) -> IngestReport:
    """Publish a touchpoint event per customer-linked activity and reject the rest with a reason."""
    rejects_table = Table(
        activities.sparkSession, rejects_folder, schemas.REJECTED_ACTIVITY
    )
    channel_filters = {
        channel: F.col("channel") == channel for channel in schemas.CHANNELS
    }
    rejects_table.append(crm.rejected(activities), run_id, **channel_filters)
    touchpoints = crm.to_touchpoints(activities, clock)
    publish_counts = publish_touchpoints(
        touchpoints, stream, run_id, ["channel"], **channel_filters
    )

    reject_counts = rejects_table.counts(run_id)
    read_counts = {
        channel: publish_counts[channel] + reject_counts[channel]
        for channel in channel_filters
    }
    report = IngestReport(
        read_counts,
        publish_counts["rows"],
        reject_counts["rows"],
        publish_counts.get("oversized", 0),
    )
    logger.info("Ingest %s: %s", run_id, report)
    return report


def triage(
    activities: DataFrame, accepted_folder: str, rejects_folder: str, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Write linked and unlinked rows to separate tables, and return both as stored."""
    spark = activities.sparkSession
    accepted_table = Table(spark, accepted_folder, FLAT_ACTIVITY_SCHEMA)
    rejects_table = Table(spark, rejects_folder, schemas.REJECTED_ACTIVITY)
    return (
        accepted_table.append(crm.linked(activities), run_id),
        rejects_table.append(crm.rejected(activities), run_id),
    )


def merge_export(activities: DataFrame, table_folder: str, run_id: str) -> DataFrame:
    """Upsert an export into the table of current activities, and return that table.

    The highest version of each activity is kept, so exports may overlap, repeat or arrive out of
    order.
    """
    table = KeyedTable(
        activities.sparkSession,
        table_folder,
        FLAT_ACTIVITY_SCHEMA,
        crm.ACTIVITY_KEY,
        ["versionnumber"],
    )
    table.upsert(crm.with_customer(crm.get_latest_versions(activities)), run_id)
    return table.read()


def ingest_changes(
    activities: DataFrame,
    stream: EventStream,
    state_folder: str,
    run_id: str,
    clock: datetime | None = None,
) -> DataFrame:
    """Publish only new or updated rows from the full exports, and return all detected changes.

    Changes are persisted, then published, then acknowledged in the receipts table. The next run
    publishes anything an interrupted run left unacknowledged, so no changes are lost.
    """
    spark = activities.sparkSession
    state_table = KeyedTable(
        spark, f"{state_folder}/record", TOUCHPOINT_CHANGE_SCHEMA, crm.ACTIVITY_KEY
    )
    receipts_table = Table(spark, f"{state_folder}/receipts", "events bigint")
    is_active = F.col("change_kind") != "withdrawn"

    def publish_pending_changes() -> None:
        for label in filterfalse(receipts_table.has, state_table.recent_upserts()):
            changes_df = state_table.read_upsert(label).filter(is_active)
            timestamped_df = changes_df.withColumn(
                "entrytime", format_entry_time(timestamp_or_now(clock))
            )
            event_count = publish_touchpoints(timestamped_df, stream, label)["rows"]
            receipts_table.append(
                spark.range(event_count, event_count + 1, numPartitions=1).toDF(
                    "events"
                ),
                label,
            )

    publish_pending_changes()
    current_touchpoints = crm.to_touchpoints(crm.get_latest_versions(activities))
    state_table.upsert(
        crm.diff_touchpoints(state_table.read().filter(is_active), current_touchpoints),
        run_id,
    )
    publish_pending_changes()
    return state_table.read_upsert(run_id)
