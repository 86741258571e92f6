"""Queries that ingest CRM exports as touchpoint events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.operators import activities as crm
from touchloom.operators.events import decode
from touchloom.plans import ingest as jobs
from touchloom.queries.defaults import CLOCK, LAST_RUN, NEXT_RUN_ID, RUN_ID
from touchloom.session import scratch_folder
from touchloom.sources.dataset import Dataset
from touchloom.sources.streams import FolderStream


def union_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Union emails, tasks and phone calls, keeping all columns."""
    return Dataset(spark, folder).activities()


def count_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Count exported, linked, unlinked and distinct activities per channel and in total."""
    return crm.count_by_channel(Dataset(spark, folder).activities())


def filter_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Return export rows linked to a customer, with the linked record type."""
    return crm.linked(Dataset(spark, folder).activities()).select(
        *crm.ACTIVITY_KEY,
        "versionnumber",
        "customerid",
        "regarding",
        "regardingobjecttypecode",
    )


def reject_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return export rows missing a customer ID, with a reject reason, for fixing in the CRM."""
    work_dir = scratch_folder(spark, "triage")
    activities = Dataset(spark, folder).activities()
    _, rejected = jobs.triage(
        activities, f"{work_dir}/accepted", f"{work_dir}/rejected", RUN_ID
    )
    return rejected


def strip_email_html(spark: SparkSession, folder: str) -> DataFrame:
    """Strip HTML tags from each email body and count the tags removed."""
    return crm.strip_description_tags(Dataset(spark, folder).read("crm_emails"))


def project_touchpoint(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Preview the touchpoints that ingest would produce, each with its source activity version."""
    return crm.to_touchpoints(Dataset(spark, folder).activities(), clock)


def ingest_activities(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Publish a touchpoint event per linked export row, and read the events back."""
    work_dir = scratch_folder(spark, "ingest")
    stream = FolderStream(spark, f"{work_dir}/stream")
    jobs.ingest(
        Dataset(spark, folder).activities(),
        stream,
        f"{work_dir}/rejected",
        RUN_ID,
        clock,
    )
    published = decode(stream.read(), schemas.TOUCHPOINT_KEYS)
    return published.select("entrytime", *crm.TOUCHPOINT_CONTENT_COLUMNS)


def merge_activity_exports(
    spark: SparkSession, folder: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Upsert two batches split at ``last_run`` and return each activity's latest version."""
    activities = Dataset(spark, folder).activities()
    table_path = scratch_folder(spark, "activities")
    is_before_last_run = F.col("modifiedon") < F.lit(last_run)
    jobs.merge_export(activities.filter(is_before_last_run), table_path, RUN_ID)
    return jobs.merge_export(
        activities.filter(~is_before_last_run), table_path, NEXT_RUN_ID
    )


def ingest_changed_activities(
    spark: SparkSession, folder: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Return the new, changed and withdrawn touchpoints detected by a second incremental run."""
    activities = Dataset(spark, folder).activities()
    work_dir = scratch_folder(spark, "changes")
    stream = FolderStream(spark, f"{work_dir}/stream")
    previous_export = activities.filter(F.col("modifiedon") < F.lit(last_run))
    jobs.ingest_changes(previous_export, stream, work_dir, RUN_ID, last_run)
    return jobs.ingest_changes(activities, stream, work_dir, NEXT_RUN_ID, CLOCK)
