"""Streaming ingestion of incremental CRM exports."""

from pyspark.sql import DataFrame

from touchloom import schemas
from touchloom.operators import activities as crm
from touchloom.plans.publish import publish_touchpoints
from touchloom.sources.streams import EventStream
from touchloom.sources.tables import Table
from touchloom.streaming.job import StreamJob

VERSION_KEY = (*crm.ACTIVITY_KEY, "versionnumber")
VERSION_HEADERS_SCHEMA = "channel string, activityid string, versionnumber bigint"


def ingest_versions(
    activities: DataFrame, stream: EventStream, folder: str
) -> StreamJob:
    """Publish one event per activity version, with the version's key in its headers.

    Unlinked versions are written to the ``rejected`` table, which is the job's result.
    """
    rejects = Table(
        activities.sparkSession, f"{folder}/rejected", schemas.REJECTED_ACTIVITY
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rejects.append(crm.rejected(batch_df), label)
        publish_touchpoints(crm.to_touchpoints(batch_df), stream, label, VERSION_KEY)

    versions = activities.select(
        *VERSION_KEY, "subject", "regardingobjectid", "description"
    )
    return StreamJob(
        versions.dropDuplicates(list(VERSION_KEY)), folder, process_batch, rejects.read
    )
