"""Queries that publish, validate and batch events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.operators.events import decode, deduplicate_events, filter_quarantined
from touchloom.plans import publish as jobs
from touchloom.plans.ingest import ingest
from touchloom.queries.defaults import CLOCK, RUN_ID
from touchloom.session import scratch_folder
from touchloom.sources.dataset import Dataset
from touchloom.sources.streams import (
    OVERSIZED_PAYLOAD_SCHEMA,
    FolderStream,
    LimitedStream,
)
from touchloom.sources.tables import Table
from touchloom.streaming.landing import LANDINGS, quarantine_of

BATCH_BYTES = 8192


def replay_touchpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Republish landed touchpoints and return each event's payload text and decoded fields."""
    stream = FolderStream(spark, scratch_folder(spark, "replay"))
    touchpoints = Dataset(spark, folder).touchpoints()
    jobs.replay_touchpoints(touchpoints, stream, RUN_ID)
    published = decode(stream.read(), schemas.TOUCHPOINT_KEYS)
    return published.select(F.col("payload").cast("string"), *touchpoints.columns)


def publish_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landed feedback that has a customer name, and read the events back."""
    stream = FolderStream(spark, scratch_folder(spark, "replay"))
    feedback = Dataset(spark, folder).feedback()
    jobs.replay_feedback(feedback, stream, RUN_ID)
    return decode(stream.read(), schemas.FEEDBACK_KEYS).select(*feedback.columns)


def publish_saved_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Publish feedback rebuilt from saved chat and image responses, without calling a model."""
    data = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "saved-feedback")
    return jobs.publish_saved_feedback(
        data.read("chat_responses"),
        data.read("image_responses"),
        FolderStream(spark, f"{work_dir}/stream"),
        f"{work_dir}/rejected",
        RUN_ID,
    )


def quarantine_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid events from both streams with their reject reason and raw payload."""
    data = Dataset(spark, folder)
    streams = {name: data.read(f"{name}_events") for name in schemas.STREAMS}
    return jobs.collect_quarantine(streams, scratch_folder(spark, "quarantine"), RUN_ID)


def repair_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land repairable events and return the outcome for every quarantined event.

    An event is repairable if its only problems are key casing or a list-wrapped payload.
    """
    data = Dataset(spark, folder)

    def repair_stream(stream_name: str) -> DataFrame:
        work_dir, (get_table, keys) = (
            scratch_folder(spark, stream_name),
            LANDINGS[stream_name],
        )
        rejected = filter_quarantined(decode(data.read(f"{stream_name}_events")))
        quarantine = quarantine_of(spark, work_dir)
        quarantine.append(deduplicate_events(rejected), RUN_ID)
        outcomes = jobs.repair_quarantine(quarantine, get_table(spark, work_dir), keys)
        value_cols = dict.fromkeys(["customerid", *map(str.lower, keys)])
        stream_name_col = F.lit(stream_name).alias("stream_name")
        return outcomes.select(stream_name_col, "event_id", "outcome", *value_cols)

    return repair_stream("touchpoint").unionByName(
        repair_stream("feedback"), allowMissingColumns=True
    )


def publish_within_limit(
    spark: SparkSession,
    folder: str,
    touchpoint_bytes: int = 8192,
    feedback_bytes: int = 400,
) -> DataFrame:
    """Publish to two size-limited streams and return each event marked published or too large."""
    data = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "limited")
    touchpoint_sink, feedback_sink = (
        LimitedStream(
            FolderStream(spark, f"{work_dir}/{name}"),
            limit,
            f"{work_dir}/oversized_{name}",
        )
        for name, limit in zip(schemas.STREAMS, (touchpoint_bytes, feedback_bytes))
    )
    ingest(data.activities(), touchpoint_sink, f"{work_dir}/unlinked", RUN_ID, CLOCK)
    jobs.replay_feedback(data.feedback(), feedback_sink, RUN_ID, f"{work_dir}/unnamed")

    def read_outcomes(
        sink: LimitedStream, name: str, customer_key: str, content_key: str
    ) -> DataFrame:
        published = sink.stream.read().select(
            "payload", F.lit("published").alias("outcome")
        )
        oversized = (
            Table(spark, sink.oversized_folder, OVERSIZED_PAYLOAD_SCHEMA)
            .read()
            .drop("size_bytes")
        )
        return decode(published.union(oversized), [customer_key, content_key]).select(
            F.lit(name).alias("stream_name"),
            "customerid",
            F.col(customer_key.lower()).alias("customer"),
            F.col(content_key.lower()).alias("content"),
            F.length("payload").cast("bigint").alias("size_bytes"),
            "outcome",
        )

    return read_outcomes(
        touchpoint_sink, "touchpoint", "regarding", "description"
    ).union(read_outcomes(feedback_sink, "feedback", "Customer", "GeneratedText"))


def pack_event_batches(
    spark: SparkSession, folder: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Assign each touchpoint event a per-shard batch number; null if it exceeds ``max_bytes``."""
    events = Dataset(spark, folder).read("touchpoint_events")
    batched = jobs.write_batches(
        events, scratch_folder(spark, "batches"), RUN_ID, max_bytes
    )
    return batched.select("event_id", "shard_id", "size_bytes", "batch_no")


def pack_single_batch(
    spark: SparkSession, folder: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Flag which touchpoint events a producer with one batch per shard would send or drop."""
    events = Dataset(spark, folder).read("touchpoint_events")
    outcomes, _ = jobs.audit_single_batch(events, max_bytes)
    return outcomes
