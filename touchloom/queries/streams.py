"""Streaming jobs that process all available input and then stop."""

from pyspark.sql import DataFrame, SparkSession

from touchloom import schemas
from touchloom.models import ChatModel
from touchloom.models.offline import OFFLINE_CHAT
from touchloom.operators.activities import TOUCHPOINT_CONTENT_COLUMNS
from touchloom.operators.events import decode
from touchloom.session import scratch_folder
from touchloom.sources.dataset import Dataset
from touchloom.sources.exports import watch_exports
from touchloom.sources.streams import FolderStream
from touchloom.streaming import landing, monitors
from touchloom.streaming.bursts import BurstSummaryStore
from touchloom.streaming.delay import track_feedback_delay
from touchloom.streaming.ingest import (
    VERSION_HEADERS_SCHEMA,
    VERSION_KEY,
    ingest_versions,
)


def stream_ingest_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an event for each linked activity version as it arrives, and read the events back."""
    work_dir = scratch_folder(spark, "ingest")
    stream = FolderStream(spark, f"{work_dir}/stream")
    ingest_versions(
        watch_exports(spark, Dataset(spark, folder).exports()), stream, work_dir
    ).drain()
    published = decode(stream.read(VERSION_HEADERS_SCHEMA), schemas.TOUCHPOINT_KEYS)
    return published.select(*VERSION_KEY, "entrytime", *TOUCHPOINT_CONTENT_COLUMNS)


def land_touchpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Write each valid event to the touchpoint table exactly once and return the table."""
    events = Dataset(spark, folder).watch("touchpoint_events")
    return landing.land_touchpoints(
        events, scratch_folder(spark, "touchpoints")
    ).drain()


def land_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Write each valid event to the feedback table exactly once and return the table."""
    events = Dataset(spark, folder).watch("feedback_events")
    return landing.land_feedback(events, scratch_folder(spark, "feedback")).drain()


def stream_drop_republished(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the touchpoint stream by content."""
    events = Dataset(spark, folder).watch("touchpoint_events")
    deduplicated = landing.land_first_copies(
        events, scratch_folder(spark, "first-copies")
    ).drain()
    return deduplicated.select(*TOUCHPOINT_CONTENT_COLUMNS, "event_id", "entrytime")


def upsert_current_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feedback stream into the serving table and return one row per customer."""
    dataset = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "current-feedback")
    events = dataset.watch("feedback_events")
    return landing.keep_feedback_current(events, dataset.feedback(), work_dir).drain()


def stream_customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate the touchpoint stream by customer name."""
    events = Dataset(spark, folder).watch("touchpoint_events")
    return monitors.track_rollup(events, scratch_folder(spark, "rollup")).drain()


def stream_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, redeliveries, invalid events and bytes per stream and hour."""
    dataset = Dataset(spark, folder)
    streams = {name: dataset.watch(f"{name}_events") for name in schemas.STREAMS}
    return monitors.track_volume(streams, scratch_folder(spark, "volume")).drain()


def stream_request_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feedback lookup hit rate over one-hour windows sliding every 15 minutes."""
    dataset = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "hit-rate")
    return monitors.track_hit_rate(
        dataset.watch("feedback_requests"), dataset.feedback(), work_dir
    ).drain()


def stream_feedback_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each touchpoint's delay until the next feedback; null if none came within a day."""
    dataset = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "delay")
    touchpoints = dataset.watch("touchpoint_events")
    feedback = dataset.watch("feedback_events")
    return track_feedback_delay(touchpoints, feedback, work_dir).drain()


def stream_summarize_bursts(
    spark: SparkSession, folder: str, chat: ChatModel = OFFLINE_CHAT
) -> DataFrame:
    """Summarize each burst of a customer's touchpoints, flushing open bursts at the end."""
    burst_store = BurstSummaryStore(spark, scratch_folder(spark, "bursts"), chat)
    burst_store.follow(Dataset(spark, folder).watch("touchpoint_events")).drain()
    return burst_store.flush().drop("outcome", "error")
