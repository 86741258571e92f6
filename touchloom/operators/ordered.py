"""Running totals, previous values and as-of joins over groups of any size.

A standard window processes an entire group in one task. Here rows are range-partitioned by group
and sort keys, which splits a large group into consecutive partitions (slices). Windows run within
each slice and are combined with small aggregates carried over from the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchloom.session import checkpoint, shuffle_partitions

SLICE_COLUMN = "_slice"


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sort by ``keys`` and ``order_by`` into balanced partitions, numbered in ``SLICE_COLUMN``.

    Ties are broken by input partition ID, so even large numbers of identical rows are distributed.
    Range boundaries are sampled, so the result is checkpointed to fix them for later passes.
    """
    # Set the count explicitly, or Spark coalesces by compressed size, which undercounts duplicates.
    num_partitions = shuffle_partitions(df.sparkSession)
    return checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .select(*df.columns, F.spark_partition_id().alias(SLICE_COLUMN))
    )


def with_preceding_aggregates(
    sorted_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group.

    ``sorted_df`` must come from :func:`range_partition_and_sort` with the same keys and ordering.
    Each entry in ``totals`` adds the sum over the preceding rows, or 0 if there are none. Each
    entry in ``latest`` adds the last preceding non-null value.
    """
    totals, latest = totals or {}, latest or {}
    join_key = F.struct(*keys, SLICE_COLUMN).alias("_place")
    sort_key = F.struct(*order_by)

    slice_aggs_df = sorted_df.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            F.max_by(v, F.when(v.isNotNull(), sort_key)).alias(name)
            for name, v in latest.items()
        ),
    )
    slice_window = _preceding_window(keys, [SLICE_COLUMN])
    # Only a slice's first group can start in an earlier slice, so this has at most one row each.
    carryover_df = slice_aggs_df.select(
        join_key,
        F.count("*").over(slice_window).alias("slices_before"),
        *(F.sum(name).over(slice_window).alias(f"_{name}") for name in totals),
        *(F.last(name, True).over(slice_window).alias(f"_{name}") for name in latest),
    ).filter("slices_before > 0")

    row_window = _preceding_window([*keys, SLICE_COLUMN], order_by)
    partitioned_df = sorted_df.repartitionById(
        shuffle_partitions(sorted_df.sparkSession), SLICE_COLUMN
    )
    windowed_df = partitioned_df.select(
        "*",
        join_key,
        *(F.sum(value).over(row_window).alias(name) for name, value in totals.items()),
        *(
            F.last(value, True).over(row_window).alias(name)
            for name, value in latest.items()
        ),
    )
    return windowed_df.join(F.broadcast(carryover_df), "_place", "left").select(
        *sorted_df.columns,
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"_{name}")).alias(name)
            for name in totals
        ),
        *(F.coalesce(name, f"_{name}").alias(name) for name in latest),
    )


def join_as_of(
    probes: DataFrame,
    probe_time_col: str,
    events: DataFrame,
    join_key: str,
    forward: bool = False,
) -> DataFrame:
    """As-of join probes to events, adding the nearest event as the struct ``match`` (or null).

    The match is the latest event with the same key at or before ``probe_time_col``, ordered by
    ``enqueued_at`` then ``event_id``. With ``forward``, it is the earliest at or after that time.
    Both sides are unioned and sorted, which avoids generating probe-event pairs.
    """

    def apply_direction(sort_key: Column) -> Column:
        return F.bitwise_not(sort_key) if forward else sort_key

    # Events sort before probes with the same timestamp, which makes the match inclusive.
    union_df = events.select(
        join_key,
        apply_direction(F.unix_micros("enqueued_at")).alias("time"),
        F.lit(False).alias("is_probe"),
        apply_direction(F.col("event_id")).alias("tie"),
        F.struct(*(name for name in events.columns if name != join_key)).alias("event"),
    ).unionByName(
        probes.select(
            join_key,
            apply_direction(F.unix_micros(probe_time_col)).alias("time"),
            F.lit(True).alias("is_probe"),
            F.struct(*(name for name in probes.columns if name != join_key)).alias(
                "probe"
            ),
        ),
        allowMissingColumns=True,
    )
    order_by = ["time", "is_probe", "tie"]
    sorted_df = range_partition_and_sort(union_df, [join_key], order_by)
    matched_df = with_preceding_aggregates(
        sorted_df, [join_key], order_by, latest={"match": F.col("event")}
    )
    return matched_df.filter("is_probe").select(join_key, "probe.*", "match")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies small limits before the shuffle, so a skewed group shuffles only ``n`` rows
    per input partition. Above the window group limit threshold, a salted first pass does the same.
    """

    def filter_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn("_salt", F.spark_partition_id())
        df = filter_top_n(salted_df, *keys, "_salt").drop("_salt")
    return filter_top_n(df, *keys)


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
