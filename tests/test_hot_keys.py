"""Tests that skew-aware operators match simple single-task reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    to_multiset,
    event,
    make_df,
    get_executed_plan,
    collect_records,
    settings,
)
from touchloom import schemas
from touchloom.operators.events import fill_single_batch, pack_batches
from touchloom.operators.graph import resolve_roots, connected_components
from touchloom.operators.lookup import BROADCAST_BYTES_CONF, LookupTable
from touchloom.operators.ordered import (
    SLICE_COLUMN,
    with_preceding_aggregates,
    join_as_of,
    range_partition_and_sort,
    top_n_per_group,
)
from touchloom.operators.packing import pack_in_order

KEYS = ["hot"] * 6 + [None, None, "", "a", "b"]


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    values = [None] * 400 + [3, 4]
    rows = [
        (rng.choice(KEYS), position, rng.choice(values)) for position in range(3000)
    ]
    return make_df(spark, rows, "key string, place int, value int").repartition(
        16, "place"
    )


def max_partition_fraction(df, partition_col) -> float:
    counts = Counter(
        row["part"] for row in collect_records(df.select(partition_col.alias("part")))
    )
    return max(counts.values()) / counts.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("limit", [100, 1000])
def test_lookup_matches_null_safe_join_with_and_without_broadcast(
    spark, skewed, how, limit
):
    lookup_df = make_df(
        spark, [("hot", "x" * 90), (None, "y"), ("c", "z")], "name string, label string"
    )
    with settings(spark, {BROADCAST_BYTES_CONF: limit}):
        lookup = LookupTable(lookup_df, ["name"])
    joined_df = lookup.join(skewed, how, on=["key"])
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (limit == 100)
    expected_df = skewed.join(
        lookup_df, F.col("key").eqNullSafe(F.col("name")), how
    ).drop("name")
    assert to_multiset(joined_df) == to_multiset(expected_df)


def test_lookup_distributes_hot_key_across_partitions(spark, skewed, as_on_a_cluster):
    lookup = LookupTable(skewed.groupBy("key").count(), ["key"])
    joined_df = lookup.join(skewed).withColumn("task", F.spark_partition_id())
    assert max_partition_fraction(joined_df.filter("key = 'hot'"), F.col("task")) < 0.4


def test_range_partitioning_splits_identical_rows(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        F.least("id", F.lit(0)).alias("key")
    )
    partitioned_df = range_partition_and_sort(
        duplicates_df.withColumn("text", F.lit("same")), ["key"], ["text"]
    )
    assert max_partition_fraction(partitioned_df, F.col(SLICE_COLUMN)) <= 0.25


def test_preceding_aggregates_match_window_functions(skewed, as_on_a_cluster):
    partitioned_df = range_partition_and_sort(skewed, ["key"], ["place"])
    assert max_partition_fraction(partitioned_df, F.col(SLICE_COLUMN)) < 0.25
    value = F.col("value")
    result_df = with_preceding_aggregates(
        partitioned_df,
        ["key"],
        ["place"],
        {"rows": F.lit(1), "sum": value},
        {"last": value},
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "place",
        F.count("*").over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.last(value, True).over(preceding_window),
    )
    assert to_multiset(result_df, "place", "rows", "sum", "last") == to_multiset(
        expected_df
    )
    rows = collect_records(result_df.withColumn("task", F.spark_partition_id()))
    assert all(row["task"] == row[SLICE_COLUMN] for row in rows)


@pytest.mark.parametrize("forward", [False, True])
def test_join_as_of_matches_brute_force_search(spark, as_on_a_cluster, forward):
    rng = random.Random(2)
    probes = [
        (rng.choice(KEYS), n, timestamp_at(rng.randrange(40))) for n in range(600)
    ]
    events = [
        (rng.choice(KEYS), n - 9, timestamp_at(rng.randrange(0, 40, 9)))
        for n in range(20)
    ]

    def find_nearest_event_id(key, probe_ts):
        candidates = [
            (event_ts, event_id)
            for event_key, event_id, event_ts in events
            if event_key == key
        ]
        if forward:
            return min(
                (e for e in candidates if e[0] >= probe_ts), default=(None, None)
            )[1]
        return max((e for e in candidates if e[0] <= probe_ts), default=(None, None))[1]

    result_df = join_as_of(
        make_df(spark, probes, "key string, probe_no int, asked timestamp"),
        "asked",
        make_df(spark, events, "key string, event_id bigint, enqueued_at timestamp"),
        "key",
        forward,
    )
    expected = [
        (probe_no, find_nearest_event_id(key, probe_ts))
        for key, probe_no, probe_ts in probes
    ]
    assert to_multiset(result_df, "probe_no", "match.event_id") == to_multiset(expected)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_with_small_and_large_limits(skewed, count):
    ranked_df = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("place"))
    )
    result_df = top_n_per_group(skewed, ["key"], ["place"], count, "rank")
    assert to_multiset(result_df) == to_multiset(
        ranked_df.filter(F.col("rank") <= count)
    )


@pytest.mark.parametrize(
    ("limit", "sizes"),
    [
        (100, range(130)),
        (100, [0, 50, 100, 101]),
        (7, [3]),
        (5000, range(20)),
        (10, [0, 11]),
    ],
    ids=[
        "mixed",
        "exact fits",
        "never in step",
        "batches span slices",
        "nothing to pack",
    ],
)
def test_partitioned_packing_matches_sequential_packing(
    spark, as_on_a_cluster, limit, sizes
):
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), position, rng.choice(sizes)) for position in range(2000)]
    expected = []
    open_batches = defaultdict(lambda: (0, 0))
    for key, position, size in rows:
        batch_no, batch_size = open_batches[key]
        if batch_size + size <= limit:
            open_batches[key] = batch_no, batch_size + size
        elif size <= limit:
            open_batches[key] = batch_no + 1, size
        expected.append(
            (key, position, size, open_batches[key][0] if size <= limit else None)
        )

    df = make_df(spark, rows, "key string, place int, size int")
    partitioned_df = range_partition_and_sort(df, ["key"], ["place"])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert to_multiset(
            pack_in_order(partitioned_df, ["key"], "size", limit)
        ) == to_multiset(expected)


def test_multi_and_single_batch_packing_match_expected_batches(spark):
    rows = [
        event(n, 0, b"x" * size) for n, size in enumerate([60, 50, 30, 120, 10, 20])
    ]
    events_df = make_df(spark, rows + rows[:2], schemas.EVENT)
    batch_numbers = [
        row["batch_no"] for row in collect_records(pack_batches(events_df, 100))
    ]
    assert batch_numbers == [0, 1, 1, None, 1, 2]
    sent_df = fill_single_batch(events_df, 100).filter("is_sent")
    assert to_multiset(sent_df, "event_id") == to_multiset([(0,), (2,), (4,)])


def test_single_batch_matches_sequential_greedy_fill(spark, as_on_a_cluster):
    rng = random.Random(4)
    # Payload sizes decrease over time so that later events can still fit in the batch.
    rows = [
        event(
            n,
            n // 3,
            b"x" * max(0, rng.randrange(150) - n // 10),
            rng.choice([0, 0, 1]),
        )
        for n in range(1200)
    ]
    remaining_bytes = defaultdict(lambda: 400)
    expected = []
    for event_id, shard, _, payload in rows:
        fits = len(payload) <= remaining_bytes[shard]
        remaining_bytes[shard] -= fits * len(payload)
        expected.append((event_id, shard, len(payload), fits))
    assert to_multiset(
        fill_single_batch(make_df(spark, rows, schemas.EVENT), 400)
    ) == to_multiset(expected)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [f"chain{n:04d}" for n in range(1500)]
    star = [f"star{n}" for n in range(700)]
    cycle = ["r1", "r2", "r3"]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        ("alone", "alone"),
    ]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    components = defaultdict(set)
    for row in collect_records(
        connected_components(make_df(spark, edges, "a string, b string"))
    ):
        components[row["component"]].add(row["node"])
    assert sorted(components.values(), key=len) == [set(cycle), set(star), set(chain)]


def test_resolve_roots_matches_sequential_parent_traversal(spark):
    nodes = {
        f"n{n}": (f"n{n - 1}", f"v{n}" if n % 97 == 5 else None) for n in range(300)
    }
    nodes |= {f"leaf{n}": ("n256", None) for n in range(200)}
    nodes |= {
        "self": ("self", None),
        "x": ("y", "vx"),
        "y": ("x", None),
        "tail": ("y", None),
    }

    def walk_to_root(start):
        path = [start]
        while (parent := nodes[path[-1]][0]) in nodes and parent != path[-1]:
            if parent in path:
                return start, None, None, nodes[start][1]
            path.append(parent)
        return (
            start,
            path[-1],
            len(path) - 1,
            next(filter(None, (nodes[n][1] for n in path)), None),
        )

    rows = [(node, *rest) for node, rest in nodes.items()]
    result_df = resolve_roots(
        make_df(spark, rows, "node string, parent string, value string")
    )
    assert to_multiset(result_df) == to_multiset(list(map(walk_to_root, nodes)))
