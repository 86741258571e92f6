"""Tests for word splitting, hashing and the distributed processing helpers."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_shingles, compute_component_ids, split_words
from tests.support import to_multiset, collect_records
from touchloom.llm import distribute
from touchloom.llm.arrays import label_components
from touchloom.llm.texts import Texts, make_batch_udf


@example_settings(deadline=None)
@given(st.lists(st.none() | st.text("aA\0é \t\x0b\x1c ", max_size=40), min_size=2))
def test_word_and_shingle_hashes_match_iff_bytes_match(texts):
    words = Texts.of(pa.array(texts, pa.string())[1:]).words()
    expected_words = [split_words(text) for text in texts[1:]]
    assert np.diff(words.offsets).tolist() == list(map(len, expected_words))
    for width in (1, 3):
        hashes, offsets = words.shingles(width)
        expected_shingles = [
            make_shingles(doc_words, width) for doc_words in expected_words
        ]
        assert np.diff(offsets).tolist() == list(map(len, expected_shingles))
        flat_shingles = [
            shingle for doc_shingles in expected_shingles for shingle in doc_shingles
        ]
        assert (
            len(set(zip(flat_shingles, hashes)))
            == len(set(flat_shingles))
            == len(set(hashes))
        )


def test_long_word_hashes_depend_on_order_and_suffix():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "x" * 5000,
        "x" * 4999 + "y",
    ]
    assert len(set(Texts.of(pa.array([" ".join(words)])).words().hashes)) == 4


def test_batch_udf_releases_unused_memory_when_task_ends(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batches = [pa.array(["a", "b"]), pa.array(["c"])]
    assert (
        list(make_batch_udf(lambda batch: [batch], "string").func(iter(batches)))
        == batches
    )
    pool.release_unused.assert_called_once_with()


def test_label_components_assigns_smallest_reachable_id():
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    expected = compute_component_ids(range(300), edges)
    assert label_components(300, *np.array(edges).T).tolist() == list(expected.values())


def test_multilevel_tree_aggregation_matches_direct_sum(spark, monkeypatch):
    def accumulate(batch, acc):
        np.add.at(acc, batch["id"].to_numpy() * 97 % len(acc), 1.0)

    df = spark.range(0, 600, numPartitions=7)
    expected = np.bincount(np.arange(600) * 97 % 20_000)
    direct_sum = distribute.sum_over_batches(df, 20_000, accumulate)
    monkeypatch.setattr(distribute, "_COLLECTED_BYTES", 1)
    monkeypatch.setattr(distribute, "_FAN_IN", 3)
    assert (
        distribute.sum_over_batches(df, 20_000, accumulate).tolist()
        == direct_sum.tolist()
    )
    assert np.trim_zeros(direct_sum, "b").tolist() == expected.tolist()


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_group_rows(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "count": np.diff(offsets)}
        )

    df = spark.range(1000).select(F.least(F.col("id") % 50, F.lit(30)).alias("key"))
    counts_df = distribute.map_groups(
        df, ["key"], count_group_rows, "key long, count long"
    )
    assert to_multiset(counts_df) == to_multiset(df.groupBy("key").count())


def test_each_probe_entry_pair_appears_in_exactly_one_bounded_tile(spark):
    entries = spark.range(60).withColumn("bucket", F.lit(7))
    tiles = distribute.replicate_into_tiles(
        entries, F.col("id") < 20, F.lit(3), F.lit(5)
    )
    candidate_pairs = [
        tuple(sorted((a["id"], b["id"])))
        for a, b in combinations(collect_records(tiles), 2)
        if a["tile"] == b["tile"] and a["side"] == -b["side"]
    ]
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(60), 2) if pair[0] < 20
    ]
    assert max(to_multiset(tiles, "tile").values()) < 30
