"""Sessionize each customer's touchpoints into bursts and summarize them once inactive."""

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchloom.functions.clock import (
    to_microseconds,
    microseconds_between,
    time_bucket,
    utc_date,
)
from touchloom.functions.prompts import DEFAULT_PROMPT_TEMPLATE, PromptTemplate
from touchloom.models import ChatModel
from touchloom.operators.answers import ResponseCache
from touchloom.operators.events import EVENT_ORDER, get_valid_events
from touchloom.operators.histories import chunk_by_length
from touchloom.operators.inference import piece_chars, summarize
from touchloom.operators.lookup import LookupTable
from touchloom.session import checkpoint
from touchloom.sources import files
from touchloom.sources.tables import KeyedTable
from touchloom.streaming.job import StreamJob
from touchloom.streaming.journal import EventLog

BURST_SCHEMA = (
    "customerid string, burst_start timestamp, burst_end timestamp, touchpoints bigint, "
    "generatedtext string, outcome string, error string"
)
_BURST_KEY = ("customerid", "burst_start")


class BurstSummaryStore:
    """Maintains the bursts of a touchpoint stream and their summaries in ``<folder>/table``.

    Inactivity longer than ``gap`` ends a burst. A late event can extend a burst or merge two; the
    affected rows are then replaced and summarized again. ``outcome`` is null while a summary is
    pending. Failed model calls are retried in every micro-batch.

    Cached responses are only looked up until they are committed to the table, so a micro-batch does
    not scan those of all earlier batches. They are then archived to ``<folder>/settled_answers``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chat: ChatModel,
        gap: timedelta = timedelta(minutes=30),
        prompt_template: PromptTemplate = DEFAULT_PROMPT_TEMPLATE,
    ):
        self.spark = spark
        self.folder = folder
        self.chat = chat
        self.gap = gap
        self.wording = prompt_template
        self.table = KeyedTable(spark, f"{folder}/table", BURST_SCHEMA, _BURST_KEY)
        self._journal = EventLog(
            spark, f"{folder}/journal", "regarding string, description string"
        )

    def follow(self, events: DataFrame) -> StreamJob:
        """Build a job that ingests events and summarizes bursts after a processing-time timeout."""

        def process_batch(batch_df: DataFrame, label: str) -> None:
            self._extend_bursts(self._journal.record(batch_df, label), label)
            idle_micros = microseconds_between("burst_end", F.current_timestamp())
            self._summarize(
                idle_micros > to_microseconds(self.gap), f"{label}.summaries"
            )

        valid_events = get_valid_events(events, ["regarding", "description"])
        return StreamJob(valid_events, self.folder, process_batch, self.table.read)

    def flush(self) -> DataFrame:
        """Summarize all pending or failed bursts, including open ones, and return the table."""
        self._summarize(F.lit(True), f"flush-{uuid.uuid4().hex}")
        return self.table.read()

    def _extend_bursts(self, new_events: DataFrame, label: str) -> None:
        """Merge the time spans of new events with the stored bursts of the same customers.

        Events in the same ``gap``-wide time bucket always share a burst and are pre-aggregated into
        one span. A customer therefore has at most two spans per bucket, regardless of event volume.
        """
        new_spans = new_events.groupBy(
            "customerid", time_bucket("enqueued_at", self.gap)
        ).agg(
            F.min("enqueued_at").alias("burst_start"),
            F.max("enqueued_at").alias("burst_end"),
            F.count("*").alias("touchpoints"),
        )
        stored_bursts = self.table.read().join(
            new_events.select("customerid").distinct(), "customerid", "semi"
        )
        span_cols = [*_BURST_KEY, "burst_end", "touchpoints"]
        spans = new_spans.select(*span_cols, F.lit(True).alias("is_new")).unionByName(
            stored_bursts.select(*span_cols, F.lit(False).alias("is_new"))
        )

        window = Window.partitionBy("customerid").orderBy("burst_start", "is_new")
        max_prev_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = microseconds_between(
            max_prev_end, "burst_start"
        ) <= to_microseconds(self.gap)
        start_marker = F.when(within_gap, None).otherwise(F.col("burst_start"))
        changed_spans = checkpoint(
            spans.withColumn("opening", start_marker)
            .withColumn("start", F.max("opening").over(window))
            .withColumn(
                "changed",
                F.max("is_new").over(Window.partitionBy("customerid", "start")),
            )
            .filter("changed")
        )
        bursts = changed_spans.groupBy(
            "customerid", F.col("start").alias("burst_start")
        ).agg(
            F.max("burst_end").alias("burst_end"),
            F.sum("touchpoints").alias("touchpoints"),
        )
        null_summary_cols = dict.fromkeys(
            ["generatedtext", "outcome", "error"], F.lit(None)
        )
        superseded_bursts = changed_spans.filter("NOT is_new AND burst_start <> start")
        self.table.upsert(
            bursts.withColumns(null_summary_cols), label, remove=superseded_bursts
        )

    def _summarize(self, is_inactive: Column, label: str) -> None:
        if self.table.has(label):
            return
        # A time bucket belongs to at most one burst, which turns the range join into an equi-join.
        buckets = F.sequence(
            time_bucket("burst_start", self.gap), time_bucket("burst_end", self.gap)
        )
        needs_summary = is_inactive & (
            F.col("outcome").isNull() | (F.col("outcome") == "error")
        )
        pending = (
            self.table.read()
            .filter(needs_summary)
            .withColumn("slot", F.explode(buckets))
        )
        bucket_start_micros = F.col("slot") * to_microseconds(self.gap)
        days = F.sequence(
            utc_date(F.timestamp_micros(bucket_start_micros)),
            utc_date(
                F.timestamp_micros(bucket_start_micros + to_microseconds(self.gap) - 1)
            ),
        )
        lookup = LookupTable(
            pending.select(*_BURST_KEY, "slot", F.explode(days).alias("day")),
            ["customerid", "slot", "day"],
        )
        if lookup.row_count == 0:
            return
        events = self._journal.on_days_of(lookup).withColumns(
            {
                "slot": time_bucket("enqueued_at", self.gap),
                "item": self.wording.item("description"),
            }
        )
        aggregates = {"burst_end": F.max("enqueued_at"), "customer": F.max("regarding")}
        items = lookup.join(events, "inner").select(
            *_BURST_KEY, *EVENT_ORDER, "regarding", "item"
        )
        max_chars = piece_chars(self.chat)
        chunks = chunk_by_length(
            checkpoint(items), _BURST_KEY, aggregates, max_chars, EVENT_ORDER
        )
        cache = ResponseCache(f"{self.folder}/chat_answers", label)
        self.table.upsert(summarize(chunks, self.chat, cache, self.wording), label)
        files.make_folder(self.spark, archive_path := f"{self.folder}/settled_answers")
        files.move(self.spark, cache.folder, f"{archive_path}/{label}")
