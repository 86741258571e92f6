"""Tests that histories preserve content and order regardless of chunk size."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    get_executed_plan,
    collect_records,
    settings,
    touchpoints,
)
from touchloom.operators import histories
from touchloom.operators.touchpoints import join_rollup_to_history, roll_up
from touchloom.queries.histories import history_repeat_max
from touchloom.sources.dataset import Dataset

CONTACTS = [
    ("c1", "Ada", "Order is late"),
    ("c1", "Ada", "Refund issued"),
    ("c1", "Ada", "Refund issued"),
    ("c1", "Ada", None),
    ("c2", "Sam Lee", "Zip broke"),
    ("c3", "Sam Lee", "Address changed"),
    ("c5", None, "No name"),
    ("c6", "ada", "Café"),
]


def item(description: str | None, label: str = "Email:") -> str:
    return f"{label}\n{description or ''}\n"


def reassemble_chunks(chunks_df, max_chars: int, key: str = "regarding") -> dict:
    """Concatenate each group's chunks, checking their sequence numbers and lengths."""
    groups = defaultdict(list)
    for chunk in sorted(
        collect_records(chunks_df), key=lambda chunk: chunk["piece_no"]
    ):
        assert chunk["piece_no"] == len(groups[chunk[key]])
        assert len(chunk["history"]) <= max_chars
        groups[chunk[key]].append(chunk)
    texts = {
        name: "".join(chunk["history"] for chunk in group)
        for name, group in groups.items()
    }
    assert all(
        chunk["history_chars"] == len(texts[name])
        for name in groups
        for chunk in groups[name]
    )
    return texts


def group_descriptions(df, key: str) -> dict:
    groups = defaultdict(list)
    for row in collect_records(df):
        groups[row[key]].append(row["description"] or "")
    return groups


def test_rollup_groups_by_name_and_takes_max_per_column(spark):
    assert to_multiset(roll_up(touchpoints(spark, *CONTACTS))) == to_multiset(
        [
            ("Ada", "Refund issued", "c1", 4),
            ("Sam Lee", "Zip broke", "c3", 2),
            (None, "No name", "c5", 1),
            ("ada", "Café", "c6", 1),
        ]
    )


def test_null_name_joins_only_to_empty_name(spark):
    def get_null_name_rows(*extra_rows):
        joined_df = join_rollup_to_history(touchpoints(spark, *CONTACTS, *extra_rows))
        return to_multiset(
            joined_df.filter("regarding IS NULL"),
            "customerid",
            "description",
            "has_match",
        )

    assert get_null_name_rows() == to_multiset([("c5", None, False)])
    assert get_null_name_rows(("c9", "", "Blank")) == to_multiset(
        [("c5", "Blank", True)]
    )


def test_full_and_repeated_histories_match_expected_text(spark):
    df = touchpoints(spark, *CONTACTS)
    assert reassemble_chunks(histories.histories_by_name(df, 1000), 1000) == {
        "Ada": item("") + item("Order is late") + item("Refund issued") * 2,
        "Sam Lee": item("Address changed") + item("Zip broke"),
        "ada": item("Café"),
        None: "",
    }
    assert reassemble_chunks(histories.repeated_histories(df, 1000), 1000) == {
        "Ada": item("Refund issued") * 4,
        "Sam Lee": item("Zip broke") * 2,
        "ada": item("Café"),
        None: "",
    }


@pytest.mark.parametrize(
    ("build", "key"),
    [
        (histories.histories_by_name, "regarding"),
        (histories.histories_by_id, "customerid"),
    ],
)
def test_small_chunks_reassemble_into_full_history(
    spark, odd_folder, as_on_a_cluster, build, key
):
    df = Dataset(spark, odd_folder).touchpoints()
    expected = {
        name: "" if name is None else "".join(sorted(map(item, texts)))
        for name, texts in group_descriptions(df, key).items()
    }
    assert reassemble_chunks(build(df, 300), 300, key) == expected


@pytest.mark.parametrize("max_chars", [25, 300, 10_000_000])
def test_repeated_history_is_complete_for_any_chunk_size(spark, odd_folder, max_chars):
    groups = group_descriptions(Dataset(spark, odd_folder).touchpoints(), "regarding")
    expected = {
        name: item(max(texts)) * len(groups[name or ""])
        for name, texts in groups.items()
    }
    assert (
        reassemble_chunks(history_repeat_max(spark, odd_folder, max_chars), max_chars)
        == expected
    )


def test_hot_key_chunks_are_generated_across_partitions(spark):
    df = spark.range(10_000).selectExpr(
        "'c' customerid", "'Guest' regarding", "'x' description"
    )
    chunks_df = histories.repeated_histories(df, len(item("x")))
    assert (
        get_executed_plan(chunks_df)
        .partition("Exchange")[0]
        .count("Generate explode(sequence(")
        == 1
    )
    partition_counts = to_multiset(chunks_df.selectExpr("spark_partition_id()"))
    assert partition_counts.total() == 10_000 > 4 * max(partition_counts.values())
