"""Event stream jobs: replay, recovery, quarantine and batching for a message broker."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.operators import events as event_ops
from touchloom.operators.calls import assemble_feedback
from touchloom.operators.lookup import LookupTable
from touchloom.session import checkpoint, checkpoint_with_metrics
from touchloom.sources.streams import EventStream
from touchloom.sources.tables import Table

logger = logging.getLogger(__name__)

INCOMPLETE_CALL_SCHEMA = (
    "call_id bigint, customer string, customerid string, reject_reason string"
)
UNNAMED_FEEDBACK_SCHEMA = f"{schemas.FEEDBACK}, reject_reason string"
OVERSIZED_EVENT_SCHEMA = f"{schemas.EVENT}, size_bytes bigint"
BATCHED_EVENT_SCHEMA = f"{OVERSIZED_EVENT_SCHEMA}, batch_no bigint"


def publish_touchpoints(
    touchpoints: DataFrame,
    stream: EventStream,
    label: str,
    headers: Sequence[str] = (),
    /,
    **counted: Column,
) -> dict[str, int]:
    """Publish one event per touchpoint and return the stream's counts. Idempotent per label."""
    events = event_ops.encode_touchpoints(
        touchpoints, headers, stream.max_bytes is not None
    )
    return stream.publish(events, label, **counted)


def publish_feedback(
    feedback: DataFrame, stream: EventStream, label: str
) -> dict[str, int]:
    """Publish one event per feedback row and return the stream's counts. Idempotent per label."""
    return stream.publish(
        event_ops.encode_feedback(feedback, stream.max_bytes is not None), label
    )


def replay_touchpoints(touchpoints: DataFrame, stream: EventStream, run_id: str) -> int:
    """Republish stored touchpoints unchanged and return the number published."""
    counts = publish_touchpoints(touchpoints, stream, run_id)
    logger.info("Replay %s: %s", run_id, counts)
    return counts["rows"]


def replay_feedback(
    feedback: DataFrame,
    stream: EventStream,
    run_id: str,
    rejects_folder: str | None = None,
) -> int:
    """Republish stored feedback that has a customer name and return the number published.

    Rows with a null name are written to ``rejects_folder``, if provided.
    """
    if rejects_folder:
        unnamed_df = feedback.filter("customer IS NULL").withColumn(
            "reject_reason", F.lit("no_name")
        )
        Table(feedback.sparkSession, rejects_folder, UNNAMED_FEEDBACK_SCHEMA).append(
            unnamed_df, run_id
        )
    counts = publish_feedback(feedback.filter("customer IS NOT NULL"), stream, run_id)
    logger.info("Replay %s: %s", run_id, counts)
    return counts["rows"]


def publish_saved_feedback(
    chat_calls: DataFrame,
    image_calls: DataFrame,
    stream: EventStream,
    rejects_folder: str,
    run_id: str,
) -> DataFrame:
    """Rebuild feedback from saved calls without calling a model, then publish and return it.

    Chat calls missing a name, summary or image are written to the rejects table with the reason.
    """
    feedback = checkpoint(assemble_feedback(chat_calls, image_calls))
    rejects_table = Table(
        chat_calls.sparkSession, rejects_folder, INCOMPLETE_CALL_SCHEMA
    )
    rejects_table.append(feedback.filter("reject_reason IS NOT NULL"), run_id)
    valid_df = feedback.filter("reject_reason IS NULL").drop("reject_reason")
    counts = publish_feedback(valid_df, stream, run_id)
    logger.info(
        "Saved feedback %s: %s, set aside: %s",
        run_id,
        counts,
        rejects_table.counts(run_id),
    )
    return valid_df


def collect_quarantine(
    streams: Mapping[str, DataFrame], table_folder: str, run_id: str
) -> DataFrame:
    """Write and return the streams' invalid events, deduplicated by stream name and event ID."""
    rejected_df = reduce(
        DataFrame.unionByName,
        (
            event_ops.filter_quarantined(event_ops.decode(events)).withColumn(
                "stream_name", F.lit(name)
            )
            for name, events in streams.items()
        ),
    )
    schema = f"stream_name string, {schemas.QUARANTINED_EVENT}"
    table = Table(rejected_df.sparkSession, table_folder, schema)
    return table.replace(
        rejected_df.dropDuplicates(["stream_name", "event_id"]), run_id
    )


def repair_quarantine(
    quarantine_table: Table, target_table: Table, keys: Sequence[str]
) -> DataFrame:
    """Repair quarantined events where possible and move them to the target table.

    Returns every event that was in quarantine, with its ``outcome`` and decoded values. Events are
    appended to the target before they are removed from quarantine, and those already in the target
    are skipped. The job is therefore safe to interrupt and rerun, as long as ingestion into these
    tables is paused.
    """
    is_unrepaired = F.col("outcome") == "unrepaired"
    label = f"repair-{uuid.uuid4().hex}"
    outcomes, counts = checkpoint_with_metrics(
        event_ops.repair(event_ops.deduplicate_events(quarantine_table.read()), keys),
        repaired=F.count_if(~is_unrepaired),
        unrepaired=F.count_if(is_unrepaired),
    )
    if counts["repaired"]:
        repaired_df = outcomes.filter(~is_unrepaired)
        existing_df = LookupTable(repaired_df.select("event_id"), ["event_id"]).join(
            target_table.read(), "semi"
        )
        target_table.append(repaired_df.join(existing_df, "event_id", "anti"), label)
        quarantine_table.replace(outcomes.filter(is_unrepaired), label)
    logger.info("Repair of %s: %s", quarantine_table.folder, counts)
    return outcomes


def write_batches(
    events: DataFrame, folder: str, run_id: str, max_bytes: int
) -> DataFrame:
    """Write the ``batches`` (sorted in send order) and ``oversized`` tables and return their union.

    Events too large for any batch have a null ``batch_no``.
    """
    spark = events.sparkSession
    packed_df = event_ops.pack_batches(events, max_bytes)
    batches = Table(spark, f"{folder}/batches", BATCHED_EVENT_SCHEMA).append(
        event_ops.sort_batched_events(events, packed_df), run_id
    )
    events_with_size = events.withColumn("size_bytes", F.length("payload"))
    oversized_table = Table(spark, f"{folder}/oversized", OVERSIZED_EVENT_SCHEMA)
    oversized_df = events_with_size.filter(F.col("size_bytes") > max_bytes)
    stored_oversized_df = oversized_table.append(
        event_ops.deduplicate_events(oversized_df), run_id
    )
    logger.info(
        "Batches %s: %d events are too large",
        run_id,
        oversized_table.counts(run_id)["rows"],
    )
    return batches.unionByName(stored_oversized_df, allowMissingColumns=True)


def audit_single_batch(
    events: DataFrame, max_bytes: int
) -> tuple[DataFrame, dict[str, int]]:
    """Simulate sending one batch per shard; return event outcomes and 'sent'/'dropped' counts."""
    outcomes, counts = checkpoint_with_metrics(
        event_ops.fill_single_batch(events, max_bytes),
        sent=F.count_if("is_sent"),
        dropped=F.count_if(~F.col("is_sent")),
    )
    logger.info("One batch of %d bytes per shard: %s", max_bytes, counts)
    return outcomes, counts
