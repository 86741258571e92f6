"""Running aggregates, each stored in a keyed table at ``<folder>/table``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.operators.events import decode, get_valid_events
from touchloom.operators.feedback import once_per_request
from touchloom.operators.lookup import LookupTable
from touchloom.sources.tables import KeyedTable
from touchloom.streaming.job import StreamJob

NAME_ROLLUP_SCHEMA = (
    "regarding string, description string, customerid string, touchpoints bigint, "
    "last_enqueued_at timestamp"
)
HOURLY_VOLUME_SCHEMA = (
    "stream_name string, hour_start timestamp, event_count bigint, redeliveries bigint, "
    "invalid_events bigint, total_bytes bigint, largest_bytes bigint"
)
HIT_RATE_SCHEMA = (
    "window_start timestamp, requests bigint, hits bigint, hit_rate double"
)


def track_rollup(events: DataFrame, folder: str) -> StreamJob:
    """Track the touchpoint count and max description, customer id and enqueue time per name."""
    table = KeyedTable(
        events.sparkSession, f"{folder}/table", NAME_ROLLUP_SCHEMA, ["regarding"]
    )
    rollup = (
        get_valid_events(events, ["regarding", "description"])
        .groupBy("regarding")
        .agg(
            F.max("description").alias("description"),
            F.max("customerid").alias("customerid"),
            F.count("*").alias("touchpoints"),
            F.max("enqueued_at").alias("last_enqueued_at"),
        )
    )
    return StreamJob(rollup, folder, table.upsert, table.read, "update")


def track_volume(streams: Mapping[str, DataFrame], folder: str) -> StreamJob:
    """Count events, redeliveries, invalid events and bytes per named stream and UTC hour."""
    deliveries = reduce(
        DataFrame.unionByName,
        (
            events.withColumn("stream_name", F.lit(name))
            for name, events in streams.items()
        ),
    )
    events = decode(deliveries).select(
        "stream_name",
        "event_id",
        "enqueued_at",
        "reject_reason",
        F.length("payload").alias("size"),
    )
    # The union has one row with a size per distinct event, plus one null-size row per delivery.
    combined = events.dropDuplicates(["stream_name", "event_id"]).unionByName(
        deliveries.select("stream_name", "enqueued_at"), allowMissingColumns=True
    )
    hourly_volume = (
        combined.groupBy("stream_name", F.window("enqueued_at", "1 hour"))
        .agg(
            F.count("size").alias("event_count"),
            (F.count_if(F.col("size").isNull()) - F.count("size")).alias(
                "redeliveries"
            ),
            F.count("reject_reason").alias("invalid_events"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("largest_bytes"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    keys = ["stream_name", "hour_start"]
    table = KeyedTable(
        deliveries.sparkSession, f"{folder}/table", HOURLY_VOLUME_SCHEMA, keys
    )
    return StreamJob(hourly_volume, folder, table.upsert, table.read, "update")


def track_hit_rate(
    requests: DataFrame,
    feedback: DataFrame,
    folder: str,
    window_size: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamJob:
    """Count requests and hits (requests whose customer id has feedback) over a sliding window.

    The lookup runs inside each micro-batch, where hot keys can be salted; joining on the stream
    itself would send all requests for a hot key to one task.
    """
    table = KeyedTable(
        requests.sparkSession, f"{folder}/table", HIT_RATE_SCHEMA, ["window_start"]
    )
    customer_ids = (
        feedback.filter("customerid IS NOT NULL").select("customerid").distinct()
    )
    feedback_lookup = LookupTable(
        customer_ids.withColumn("is_hit", F.lit(True)), ["customerid"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_counts = (
            feedback_lookup.join(batch_df)
            .groupBy(
                F.window("requested_at", window_size, slide)["start"].alias(
                    "window_start"
                )
            )
            .agg(
                F.count("*").alias("new_requests"), F.count("is_hit").alias("new_hits")
            )
        )
        totals = batch_counts.join(table.read(), "window_start", "left").select(
            "window_start",
            (F.zeroifnull("requests") + F.col("new_requests")).alias("requests"),
            (F.zeroifnull("hits") + F.col("new_hits")).alias("hits"),
        )
        table.upsert(
            totals.withColumn("hit_rate", F.col("hits") / F.col("requests")), label
        )

    return StreamJob(once_per_request(requests), folder, process_batch, table.read)
