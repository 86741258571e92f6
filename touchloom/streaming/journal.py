"""An event log for jobs that must recompute results when events arrive late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.functions.clock import utc_date
from touchloom.operators.lookup import LookupTable
from touchloom.sources.tables import Table


class EventLog:
    """Stores events partitioned by UTC ``day`` and tagged with their micro-batch label.

    Keyed streaming state would put all of a high-volume customer's events in one task. A table
    avoids that skew, and each micro-batch reads back only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        base_ddl = "event_id bigint, customerid string, enqueued_at timestamp, batch string, day date"
        self._table = Table(
            spark, folder, f"{base_ddl}, {columns}", partition_by=["day"]
        )

    def record(self, events: DataFrame, label: str) -> DataFrame:
        """Append a micro-batch idempotently and return the stored rows."""
        tagged_events = events.withColumns(
            {"batch": F.lit(label), "day": utc_date("enqueued_at")}
        )
        # Range partitioning limits the days per task but still parallelizes a single-day batch.
        return self._table.append(
            tagged_events.repartitionByRange("day", "event_id"), label
        )

    def on_days_of(self, lookup: LookupTable) -> DataFrame:
        """Read the events for the days in ``lookup``, pruning all other partitions."""
        days = lookup.table.agg(F.collect_set("day")).first()[0]
        return self._table.read().filter(F.col("day").isin(days))
