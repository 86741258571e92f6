"""Capacity planning metrics: model calls, event and history sizes, and heavy-hitter names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.clock import utc_date
from touchloom.operators.activities import linked
from touchloom.operators.events import deduplicate_events
from touchloom.operators.histories import get_named_items

# 2**14 registers give a standard error of 0.8% in 8 KB per sketch.
_SKETCH_BITS = 14

# The relative rank error of a percentile is about 1 / accuracy.
_PERCENTILE_ACCURACY = 20_000


def estimate_model_calls(activities: DataFrame) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative counts of distinct active names.

    Each day is aggregated into one HyperLogLog sketch. Sketches are mergeable, so the windows run
    over one row per calendar day and the names themselves are never shuffled.
    """
    # Names are hashed first because a sketch would not count '' as a value.
    sketch = F.hll_sketch_agg(F.xxhash64("regarding"), _SKETCH_BITS).alias("sketch")
    named_activities = linked(activities).filter("regarding IS NOT NULL")
    daily_sketches = named_activities.groupBy(
        utc_date("createdon").alias("activity_date")
    ).agg(sketch)

    def estimate_distinct_names(start_offset_days: int) -> Column:
        window = Window.orderBy(F.unix_date("activity_date")).rangeBetween(
            start_offset_days, 0
        )
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "activity_date",
        F.hll_sketch_estimate("sketch").alias("names_day"),
        estimate_distinct_names(-6).alias("names_week"),
        estimate_distinct_names(Window.unboundedPreceding).alias("names_to_date"),
    )


def size_percentiles(
    touchpoint_events: DataFrame,
    feedback_events: DataFrame,
    touchpoints: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute approximate size percentiles in bytes for both event types and per-name histories."""

    def get_payload_sizes(events: DataFrame, kind: str) -> DataFrame:
        sizes = deduplicate_events(
            events.select("event_id", F.length("payload").alias("size"))
        )
        return sizes.select(
            F.lit(kind).alias("size_kind"), F.col("size").cast("bigint")
        )

    history_sizes = (
        get_named_items(touchpoints)
        .groupBy("regarding")
        .agg(
            F.lit("history").alias("size_kind"),
            F.sum(F.octet_length("item")).alias("size"),
        )
        .drop("regarding")
    )
    fractions = [permille / 1000 for permille in permilles]
    return (
        get_payload_sizes(touchpoint_events, "touchpoint_event")
        .unionByName(get_payload_sizes(feedback_events, "feedback_event"))
        .unionByName(history_sizes)
        .groupBy("size_kind")
        .agg(
            F.count("*").alias("size_count"),
            F.lit(list(permilles)).alias("permille"),
            F.percentile_approx("size", fractions, _PERCENTILE_ACCURACY).alias(
                "size_bytes"
            ),
        )
        .select(
            "size_kind", "size_count", F.inline(F.arrays_zip("permille", "size_bytes"))
        )
        .select("size_kind", "permille", "size_count", "size_bytes")
    )


def find_heavy_hitter_names(touchpoints: DataFrame, min_permille: int = 5) -> DataFrame:
    """Return the names that account for at least ``min_permille`` thousandths of named touchpoints.

    The counts are exact. They are partially aggregated before the shuffle, which is reused for
    both the per-name counts and the total.
    """
    named_touchpoints = touchpoints.filter("regarding IS NOT NULL")
    counts = named_touchpoints.groupBy("regarding").agg(
        F.count("*").alias("touchpoints")
    )
    with_total = counts.withColumn(
        "named_rows", counts.agg(F.sum("touchpoints")).scalar()
    )
    return with_total.filter(
        F.col("touchpoints") * 1000 >= F.col("named_rows") * min_permille
    )
