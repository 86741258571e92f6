"""Tests that key terms are exact on edge cases and skewed data without shuffling a row per word."""

import math
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_arrow_table, to_multiset, run_sql, touchpoints
from touchloom.analytics import vocabulary
from touchloom.analytics.vocabulary import key_terms
from touchloom.queries.insights_sql import CUSTOMER_KEY_TERMS
from touchloom.session import checkpoint

# All words and descriptions in this module are synthetic test data.
WORDS = ["".join(letters) for letters in product("abc", repeat=4)]


def count_shuffled_rows(spark, action) -> int:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_stage_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup())
        return {stage_id for job in jobs for stage_id in job.stageIds}

    previous_stage_ids = get_stage_ids()
    action()
    attempts = map(
        context.statusStore().lastStageAttempt, get_stage_ids() - previous_stage_ids
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


def test_does_not_shuffle_one_row_per_word(spark):
    df = spark.range(1000).select(
        F.col("id").cast("string").alias("customerid"),
        F.lit(" ".join(WORDS)).alias("description"),
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: key_terms(df).collect())
        < 1000 * len(WORDS) / 5
    )


@pytest.mark.parametrize(
    ("partitions", "text"), [(8, "'same text'"), (1, "'same text ' || id")]
)
def test_hot_key_is_aggregated_across_partitions(spark, monkeypatch, partitions, text):
    customer_id = F.when(F.col("id") % 2 == 0, "busy").otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(0, 1600, numPartitions=partitions).select(
        customer_id.alias("customerid"), F.expr(text).alias("description")
    )
    checkpointed = []
    monkeypatch.setattr(
        vocabulary,
        "checkpoint",
        lambda input_df: checkpointed.append(input_df) or checkpoint(input_df),
    )
    top_terms_df = key_terms(df).filter("customerid = 'busy'")
    assert to_multiset(top_terms_df, "term", "occurrences") == to_multiset(
        [("same", 800), ("text", 800)]
    )
    counts_df = (
        checkpointed[0]
        .withColumn("task", F.spark_partition_id())
        .filter("customerid = 'busy'")
    )
    assert len(to_multiset(counts_df, "task")) >= 4


def test_handles_null_ids_duplicates_and_texts_without_words(
    spark, tmp_path, as_on_a_cluster
):
    rows = [(None, "Nameless caller, nameless")] * 150 + [
        ("busy", "late LATE Größe")
    ] * 300
    rows += [("c1", "late\tparcel_parcel")] * 2 + [
        ("c1", None),
        ("", "late"),
        ("C1", " caller "),
    ]
    rows += [("c2", None), ("c3", ""), ("c4", "a 1234 !")]
    path = f"{tmp_path}/activity_touchpoints.parquet"
    pq.write_table(
        make_arrow_table(rows, "customerid string, description string"), path
    )
    actual = to_multiset(key_terms(spark.read.parquet(path).repartition(4)))
    assert actual == to_multiset(
        run_sql(CUSTOMER_KEY_TERMS, str(tmp_path), ["activity_touchpoints"])
    )
    assert to_multiset([(None, 1, "nameless", 300, 300 * math.log(7))]) < actual


def test_returns_no_terms_when_all_texts_are_empty(spark):
    assert key_terms(
        touchpoints(spark, ("c1", "Ada", ""), ("c2", None, None))
    ).isEmpty()
