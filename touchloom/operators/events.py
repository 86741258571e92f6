"""Encode, validate and batch events. Decoding supports both streaming and batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.functions.payloads import (
    encode_payload,
    parse_ignoring_key_case,
    parse_json_object,
)
from touchloom.operators.lookup import LookupTable
from touchloom.operators.ordered import range_partition_and_sort
from touchloom.operators.packing import pack_in_order
from touchloom.session import checkpoint, shuffle_partitions

EVENT_ORDER = ("enqueued_at", "event_id")


def encode_touchpoints(
    touchpoints: DataFrame, header_cols: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Serialize each touchpoint to a JSON ``payload``, keeping ``header_cols`` alongside it."""
    payload = encode_payload(schemas.TOUCHPOINT_KEYS, compact)
    return touchpoints.select(payload.alias("payload"), *header_cols)


def encode_feedback(feedback: DataFrame, compact: bool = False) -> DataFrame:
    """Serialize each feedback row to a JSON ``payload``."""
    return feedback.select(
        encode_payload(schemas.FEEDBACK_KEYS, compact).alias("payload")
    )


def decode(events: DataFrame, json_keys: Sequence[str] = ()) -> DataFrame:
    """Parse payloads, adding ``customerid``, one column per JSON key, and ``reject_reason``.

    The reason is null for a valid event. Otherwise it is 'bad_encoding' (not UTF-8), 'malformed'
    (not exactly one JSON object) or 'no_id'.
    """
    json_keys = list(dict.fromkeys([*json_keys, "customerId"]))
    text, record = F.col("_text"), F.col("_record")
    text_df = events.withColumn(
        "_text", F.try_validate_utf8(F.col("payload").cast("string"))
    )
    # The generator blocks predicate pushdown, which would reparse the payload for later filters.
    parsed_df = text_df.withColumn(
        "_record", F.explode_outer(F.array(parse_json_object(text, json_keys)))
    )
    reject_reason = (
        F.when(record["customerId"].isNotNull(), None)
        .when(record.isNotNull(), "no_id")
        .when(text.isNotNull(), "malformed")
        .otherwise("bad_encoding")
    )
    return parsed_df.select(
        *events.columns,
        *(record[key].alias(key.lower()) for key in json_keys),
        reject_reason.alias("reject_reason"),
    )


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the valid decoded events without their payloads."""
    return decoded_df.where("reject_reason IS NULL").drop(
        "reject_reason", "payload", "shard_id"
    )


def filter_quarantined(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid decoded events with their reject reason and raw payload."""
    rejected_df = decoded_df.where("reject_reason IS NOT NULL")
    return rejected_df.select("event_id", "enqueued_at", "reject_reason", "payload")


def repair(rejected_df: DataFrame, json_keys: Sequence[str]) -> DataFrame:
    """Decode quarantined events leniently, adding one column per JSON key and an ``outcome``.

    Keys are matched case-insensitively ('key_case') and single-element arrays are unwrapped
    ('unwrapped'). Events that still have no customer ID are 'unrepaired' and get null values.
    """
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    record = F.col("_record")
    is_array = trimmed.startswith("[") & trimmed.endswith("]")
    unwrapped = F.when(
        is_array, F.substring(trimmed, 2, F.length(trimmed) - 2)
    ).otherwise(text)
    parsed_record = F.explode_outer(
        F.array(parse_ignoring_key_case(F.col("_text"), json_keys))
    )
    parsed_df = rejected_df.withColumn("_text", unwrapped).withColumn(
        "_record", parsed_record
    )
    is_repaired = record["customerId"].isNotNull()
    outcome = (
        F.when(~is_repaired, "unrepaired")
        .when(is_array, "unwrapped")
        .otherwise("key_case")
    )
    value_cols = (
        F.when(is_repaired, record[key]).alias(key.lower()) for key in json_keys
    )
    return parsed_df.select(*rejected_df.columns, outcome.alias("outcome"), *value_cols)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Streaming state is unbounded, to catch any late redelivery."""
    return events.dropDuplicates(["event_id"])


def get_valid_events(events: DataFrame, json_keys: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated valid events with ``customerid`` and the given JSON keys.

    Payloads are dropped before the shuffle.
    """
    return deduplicate_events(filter_accepted(decode(events, json_keys)))


def pack_batches(events: DataFrame, max_bytes: int) -> DataFrame:
    """Deduplicate and sort events, replacing the payload with ``size_bytes`` and ``batch_no``.

    Batches are numbered per shard. ``batch_no`` is null for events larger than ``max_bytes``.
    """
    payload_size = F.length("payload").cast("bigint").alias("size_bytes")
    sizes_df = deduplicate_events(events.select("shard_id", *EVENT_ORDER, payload_size))
    sorted_df = range_partition_and_sort(sizes_df, ["shard_id"], EVENT_ORDER)
    return pack_in_order(sorted_df, ["shard_id"], "size_bytes", max_bytes)


def sort_batched_events(events: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Return the events batched by :func:`pack_batches`, deduplicated and sorted, with payloads."""
    assignments_df = packed_df.where("batch_no IS NOT NULL").select(
        "event_id", "size_bytes", "batch_no"
    )
    order_by = ["shard_id", *EVENT_ORDER]
    # Range partitioning co-locates duplicates, so deduplication needs no extra shuffle.
    batched_df = (
        LookupTable(assignments_df, ["event_id"])
        .join(events, "inner")
        .repartitionByRange(*order_by)
    )
    return batched_df.dropDuplicates(order_by).sortWithinPartitions(*order_by)


def fill_single_batch(events: DataFrame, max_bytes: int) -> DataFrame:
    """Flag with ``is_sent`` the events that fit when each shard sends only one batch.

    Events are packed greedily in order. One that does not fit is skipped, but later, smaller ones
    may still fit. Remaining capacity never grows, so only the first ``max_bytes // size`` events
    of each size can be sent. This limits the sequential scan to about
    ``max_bytes * ln(max_bytes)`` candidates per shard, regardless of shard size.
    """
    payload_size = F.length("payload").cast("bigint").alias("size_bytes")
    sizes_df = checkpoint(
        deduplicate_events(events.select("shard_id", *EVENT_ORDER, payload_size))
    )

    def prune_candidates(df: DataFrame, *extra_keys: str) -> DataFrame:
        size_window = Window.partitionBy("shard_id", "size_bytes", *extra_keys).orderBy(
            *EVENT_ORDER
        )
        cumulative_bytes = F.row_number().over(size_window) * F.col("size_bytes")
        return df.withColumn("filled", cumulative_bytes).where(
            F.col("filled") <= max_bytes
        )

    def pack_greedily(shard_pdf):
        shard_pdf = shard_pdf.sort_values(list(EVENT_ORDER))
        remaining_bytes, sent_mask = max_bytes, []
        for size_bytes in shard_pdf["size_bytes"].tolist():
            sent_mask.append(size_bytes <= remaining_bytes)
            remaining_bytes -= size_bytes if sent_mask[-1] else 0
        return shard_pdf.loc[sent_mask, ["event_id"]].assign(is_sent=True)

    salt = F.pmod(
        F.xxhash64("event_id"), F.lit(shuffle_partitions(events.sparkSession))
    )
    salted_df = sizes_df.where(F.col("size_bytes").between(1, max_bytes)).withColumn(
        "salt", salt
    )
    sent_df = (
        prune_candidates(prune_candidates(salted_df, "salt"))
        .withColumn("enqueued_at", F.unix_micros("enqueued_at"))
        .groupBy("shard_id")
        .applyInPandas(pack_greedily, "event_id bigint, is_sent boolean")
    )
    is_sent = F.coalesce("is_sent", F.col("size_bytes") == 0).alias("is_sent")
    return sizes_df.join(sent_df, "event_id", "left").select(
        "event_id", "shard_id", "size_bytes", is_sent
    )
