"""Shared helpers for distributing operator work across Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from touchloom.llm.arrays import (
    from_binary_array,
    run_offsets,
    label_components,
    to_blobs,
)
from touchloom.operators.graph import connected_components
from touchloom.operators.lookup import LookupTable
from touchloom.session import observe_metrics, shared_folder
from touchloom.sources.files import write_atomically, write_counts, write_temporary

TILE = ("bucket", "tile")
LINKS_PER_TASK = "spark.touchloom.linksPerTask"

_DEFAULT_LINKS_PER_TASK = 1_000_000
_ROW_GROUPS = {"parquet.block.size": 16 << 20}
_PARTIAL_SUMS = "part long, block long, values binary"
_BLOCK_VALUES = 16_384
_FAN_IN = 64
_COLLECTED_BYTES = 4 << 20


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a table in the shared folder, so it survives executor loss."""
    spark = rows.sparkSession
    writer = rows.write.options(**_ROW_GROUPS)
    folder = write_temporary(spark, writer, shared_folder(spark))
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    return materialize(observe_metrics(rows, observation, metrics)), observation.get


def store(rows: DataFrame, folder: str) -> None:
    """Atomically write ``rows`` as a persistent table, along with its row count."""
    spark, counts = rows.sparkSession, Observation()
    writer = observe_metrics(rows, counts, {"rows": F.count("*")}).write.format(
        "parquet"
    )
    writer = writer.options(**_ROW_GROUPS)
    write_atomically(
        spark, writer, folder, lambda files: write_counts(spark, files, counts.get)
    )


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` for a join back to rows that may be skewed on that key.

    Adaptive query execution splits a hot key only if both sides are shuffled for the join itself.
    Grouping by a struct-wrapped key prevents the join from reusing the aggregate's partitioning.
    """
    groups = rows.groupBy(F.struct(key).alias("_key")).agg(*aggregates)
    return groups.withColumn(key, F.col("_key")[key]).drop("_key")


def sum_over_batches(
    rows: DataFrame,
    size: int,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    sent_as: type = np.float64,
) -> np.ndarray:
    """Sum all batches into a vector of length ``size`` by calling ``accumulate(batch, total)``.

    Each task updates one partial sum in place and serializes it with dtype ``sent_as``. Partial
    sums are tree-aggregated block by block until they are small enough to collect. The summation
    order is fixed, so reruns are bitwise identical.
    """
    block_offsets = np.append(np.arange(0, size, _BLOCK_VALUES), size)
    block_ids = np.arange(len(block_offsets) - 1)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            accumulate(batch, total)
        if total.any():
            partition_ids = np.full(len(block_ids), TaskContext.get().partitionId())
            values = to_blobs(total.astype(sent_as), block_offsets)
            yield pa.record_batch(
                {"part": partition_ids, "block": block_ids, "values": values}
            )

    def deserialize_in_order(table: pa.Table) -> np.ndarray:
        ordered = table.sort_by([("part", "ascending"), ("block", "ascending")])
        return from_binary_array(ordered["values"].combine_chunks(), sent_as)[0].astype(
            np.float64
        )

    def sum_group(group: pa.Table) -> pa.Table:
        total = (
            deserialize_in_order(group)
            .reshape(len(group), -1)
            .sum(axis=0, keepdims=True)
        )
        keys = {"part": group["parent"][:1], "block": group["block"][:1]}
        return pa.table({**keys, "values": to_blobs(total.astype(sent_as))})

    partial_sums = rows.mapInArrow(sum_partition, _PARTIAL_SUMS)
    num_partials = rows.rdd.getNumPartitions()
    while num_partials > 1 and num_partials * size * 8 > _COLLECTED_BYTES:
        groups = partial_sums.withColumn("parent", F.expr(f"part DIV {_FAN_IN}"))
        partial_sums = groups.groupBy("parent", "block").applyInArrow(
            sum_group, _PARTIAL_SUMS
        )
        num_partials = -(-num_partials // _FAN_IN)
    totals = partial_sums.toArrow()
    return (
        deserialize_in_order(totals).reshape(-1, size).sum(axis=0)
        if len(totals)
        else np.zeros(size)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups, which must be of bounded size.

    Unlike ``applyInArrow``, overhead is per batch and not per group, and most groups here are tiny.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
            if len(offsets) > 2:
                yield from func(batch[: offsets[-2]], offsets[:-1])
            pending = [batch[offsets[-2] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def replicate_into_tiles(
    entries: DataFrame, is_probe: Column, probe_blocks: Column, other_blocks: Column
) -> DataFrame:
    """Replicate ``(bucket, id)`` entries into tiles so that no task has to hold a whole bucket.

    A bucket's probes and its other entries are hashed into the given numbers of blocks. Each probe
    block forms a ``tile`` with itself and with every other block, so a ``probe`` is paired with
    each entry of its bucket in exactly one tile. ``side`` is 0 in single-block tiles, else -1 or 1.
    """
    entry_hash = F.xxhash64("bucket", "id")
    block = F.when(is_probe, F.pmod(entry_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(entry_hash, other_blocks)
    )
    num_replicas = F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks)
    replicas = entries.select(
        "*",
        block.alias("_own"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("_met"),
    )
    tile = F.shiftleft(F.least("_own", "_met"), 32) + F.greatest("_own", "_met")
    side = F.signum(F.col("_own") - F.col("_met")).cast("byte")
    return replicas.withColumns({"tile": tile, "side": side, "probe": is_probe}).drop(
        "_own", "_met"
    )


def find_connected_components(links: DataFrame) -> LookupTable:
    """Map each ``id`` in the edge list ``(a, b)`` to the smallest id in its ``component``.

    The edges are counted first. Graphs with up to ``spark.touchloom.linksPerTask`` edges run in a
    single task. Larger graphs are contracted across the cluster, with the same result.
    """
    links, metrics = materialize_with_metrics(
        links.filter("a <> b"), links=F.count("*")
    )
    limit = links.sparkSession.conf.get(LINKS_PER_TASK, str(_DEFAULT_LINKS_PER_TASK))
    if metrics["links"] <= int(limit):
        return LookupTable(
            links.coalesce(1).mapInArrow(_contract_edges, "id long, component long"),
            ["id"],
        )
    labels = materialize(connected_components(links)).toDF("id", "label")
    min_ids = aggregate_for_skew_join(labels, "label", F.min("id").alias("component"))
    return LookupTable(labels.join(min_ids, "label").select("id", "component"), ["id"])


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    ids, (left, right) = np.unique(edges, return_inverse=True)
    yield pa.record_batch(
        {"id": ids, "component": ids[label_components(len(ids), left, right)]}
    )


def with_component(rows: DataFrame, id_col: str, components: LookupTable) -> DataFrame:
    """Look up the ``component`` of each id in ``id_col``. An id with no edges maps to itself."""
    rows = rows.withColumn("_member", F.col(id_col)).drop("component")
    joined = components.join(rows, on=["_member"])
    return joined.withColumn("component", F.coalesce("component", "_member")).drop(
        "_member"
    )


def most_frequent(counts: DataFrame, limit: int, group_col: str) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n`` per group, without ranking the rows.

    Counts are binned into narrow log-scale bands (at most 504 per group), kept or dropped whole.
    """
    banded = counts.withColumn("_band", F.floor(8 * F.log2("n")))
    running_total = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(F.desc("_band"))
    )
    bands = (
        banded.groupBy(group_col, "_band")
        .count()
        .withColumn("fits", running_total <= limit)
    )
    return banded.join(
        F.broadcast(bands.filter("fits")), [group_col, "_band"], "semi"
    ).drop("_band")


def bounded_sample(rows: DataFrame, key: str, size: int, count: int) -> DataFrame:
    """Sample up to ``size`` of the ``count`` input rows by taking the lowest key hashes.

    Rows are pre-filtered on the hash, so only about ``2 * size`` of them need to be sorted.
    """
    draw = uniform_draw(key)
    return rows.filter(draw * count < 2 * size + 64).orderBy(draw, key).limit(size)


def uniform_draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def hash_uniform(rows: DataFrame, column: str, limit: int) -> list[str]:
    """Collect a column's sorted distinct non-null labels. Raise if there are over ``limit``."""
    labels = (
        rows.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .limit(limit + 1)
        .collect()
    )
    if len(labels) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return [label for (label,) in labels]


def with_representatives(rows: DataFrame) -> DataFrame:
    """Add ``representative`` (the smallest ``id``) and ``copies`` (the row count) for each row's
    ``fingerprint``. A row with a null fingerprint is treated as unique."""
    duplicate_groups = (
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("representative"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = (
        LookupTable(duplicate_groups, ["fingerprint"]).join(rows).fillna(1, "copies")
    )
    return joined.withColumn("representative", F.coalesce("representative", "id"))
