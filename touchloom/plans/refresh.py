"""Incrementally refresh the summary table by summarizing only names with new touchpoints."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.operators.events import get_valid_events
from touchloom.operators.histories import HISTORY_INPUT_COLUMNS
from touchloom.operators.lookup import LookupTable
from touchloom.plans.summaries import Summarizer
from touchloom.session import checkpoint
from touchloom.sources.tables import KeyedTable, Table

logger = logging.getLogger(__name__)

CURRENT_SUMMARY_SCHEMA = (
    "regarding string, change_kind string, touchpoints bigint, customerid string, "
    "generatedtext string"
)
ADDED_TOUCHPOINT_SCHEMA = (
    "event_id bigint, regarding string, customerid string, description string"
)


class CurrentSummaries:
    """Maintains one summary per name over a static ``touchpoints`` table and all later events.

    ``change_kind`` is 'kept' for a name with no events, 'inserted' for a name found only in events,
    and 'updated' otherwise. If a model call fails, the summary is null until a later refresh
    succeeds.
    """

    def __init__(self, touchpoints: DataFrame, summarizer: Summarizer):
        spark = touchpoints.sparkSession
        folder = summarizer.folder
        self.touchpoints = touchpoints
        self.summarizer = summarizer
        self._added = Table(
            spark, f"{folder}/added_touchpoints", ADDED_TOUCHPOINT_SCHEMA
        )
        self._table = KeyedTable(
            spark,
            f"{folder}/current",
            f"{CURRENT_SUMMARY_SCHEMA}, events bigint",
            keys=["regarding"],
            newest=["events"],
        )

    def read(self) -> DataFrame:
        """Return the current summaries."""
        return self._table.read().drop("events")

    def initialize(self, run_id: str) -> DataFrame:
        """Generate the initial summary for every name in the touchpoint table."""
        passes = self.summarizer.run(self.touchpoints, run_id)
        initial_columns = {"change_kind": F.lit("kept"), "events": F.lit(0)}
        self._table.upsert(
            passes.outcomes().withColumns(initial_columns), passes.labels[-1]
        )
        return self.read()

    def refresh(self, events: DataFrame, run_id: str) -> DataFrame:
        """Append new valid events and regenerate stale summaries.

        Each summary stores the number of events it covers, so replaying events is idempotent. If a
        call fails or a run is interrupted, the name stays stale and is retried on the next refresh.
        """
        valid_events = get_valid_events(events, ["regarding", "description"])
        self._added.append(
            valid_events.join(self._added.read(), "event_id", "anti"), run_id
        )
        added_touchpoints = self._added.read()

        event_counts = added_touchpoints.groupBy("regarding").agg(
            F.count("*").alias("events")
        )
        stored_summaries = self._table.read().withColumnRenamed("events", "covered")
        covered_count = F.max(
            F.when(F.col("generatedtext").isNotNull(), F.col("covered"))
        )
        stale_names = LookupTable(
            event_counts.unionByName(stored_summaries, allowMissingColumns=True)
            .groupBy("regarding")
            .agg(
                F.zeroifnull(F.max("events")).alias("events"),
                covered_count.alias("covered"),
            )
            .filter("events IS DISTINCT FROM covered")
            .drop("covered"),
            ["regarding"],
        )
        logger.info("Refresh %s: %d names are behind", run_id, stale_names.row_count)
        if stale_names.row_count:
            all_touchpoints = added_touchpoints.unionByName(
                self.touchpoints, allowMissingColumns=True
            )
            affected_touchpoints = checkpoint(
                stale_names.join(all_touchpoints.select(*HISTORY_INPUT_COLUMNS), "semi")
            )
            # Stale names are recomputed on every attempt; cached responses keep restarts cheap.
            label = f"{run_id}.{uuid.uuid4().hex}"
            change_kind = (
                F.when(F.col("events") == 0, "kept")
                .when(F.col("events") == F.col("touchpoints"), "inserted")
                .otherwise("updated")
            )
            summaries = stale_names.join(
                self.summarizer.summarize(affected_touchpoints, label), "inner"
            )
            self._table.upsert(summaries.withColumn("change_kind", change_kind), label)
        return self.read()
