"""Tests for approximate and ML queries: error bounds and holdout accuracy."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.support import (
    activities,
    make_activity,
    to_multiset,
    make_df,
    collect_records,
    run_sql,
)
from touchloom import schemas
from touchloom.analytics import reasons, topics
from touchloom.queries import insights
from touchloom.queries.common_sql import ACTIVITIES, CURRENT_ACTIVITIES
from touchloom.sources.dataset import Dataset


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_model_call_estimates_are_within_five_percent(spark, folder):
    names_by_date = defaultdict(set)
    linked_sql = (
        f"FROM {ACTIVITIES} WHERE customerid IS NOT NULL AND regarding IS NOT NULL"
    )
    for row in collect_records(run_sql(linked_sql, folder)):
        names_by_date[row["createdon"].date()].add(row["regarding"])

    estimates = collect_records(insights.approx_model_calls(spark, folder))
    assert sorted(row["activity_date"] for row in estimates) == sorted(names_by_date)
    for row in estimates:
        for column, days in {
            "names_day": 1,
            "names_week": 7,
            "names_to_date": 9999,
        }.items():
            names_by_age = {
                row["activity_date"] - day: names
                for day, names in names_by_date.items()
            }
            in_window = (
                names
                for age, names in names_by_age.items()
                if timedelta() <= age < timedelta(days)
            )
            exact_count = len(set().union(*in_window))
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_size_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    dataset = Dataset(spark, folder)
    history_bytes = Counter()
    for row in collect_records(dataset.touchpoints().filter("regarding IS NOT NULL")):
        history_bytes[row["regarding"]] += len((row["description"] or "").encode()) + 8
    sizes_by_kind = {"history": sorted(history_bytes.values())}
    for name in schemas.STREAMS:
        events = collect_records(dataset.read(f"{name}_events").distinct())
        sizes_by_kind[f"{name}_event"] = sorted(len(row["payload"]) for row in events)

    percentiles = collect_records(insights.approx_payload_sizes(spark, folder))
    assert len(percentiles) == 12
    for row in percentiles:
        sizes = sizes_by_kind[row["size_kind"]]
        ranks = range(
            bisect_left(sizes, row["size_bytes"]),
            bisect_right(sizes, row["size_bytes"]),
        )
        rank_error = min(
            abs(rank + 1 - len(sizes) * row["permille"] / 1000) for rank in ranks
        )
        assert row["size_count"] == len(sizes)
        assert rank_error <= len(sizes) / 2000 + 1


def test_heavy_hitters_use_half_percent_threshold(spark, folder):
    counts = to_multiset(
        Dataset(spark, folder).touchpoints().filter("regarding IS NOT NULL"),
        "regarding",
    )
    total = counts.total()
    expected = [(name, n, total) for (name,), n in counts.items() if n * 200 >= total]
    assert to_multiset(insights.heavy_customer_names(spark, folder)) == to_multiset(
        expected
    )


def test_reason_classifier_beats_majority_class_baseline_on_holdout(
    spark, sample_folder, tmp_path
):
    activities_df = Dataset(spark, sample_folder).activities()
    predictions_df, accuracy = reasons.classify(activities_df, f"{tmp_path}/model")
    current_rows = collect_records(run_sql(f"FROM {CURRENT_ACTIVITIES}", sample_folder))
    labels = {
        (row["channel"], row["activityid"]): row["category"] for row in current_rows
    }
    assert to_multiset(predictions_df, "channel", "activityid") == dict.fromkeys(
        labels, 1
    )

    test_rows = collect_records(predictions_df.filter("data_role = 'test'"))
    test_labels = [labels[row["channel"], row["activityid"]] for row in test_rows]
    num_correct = sum(
        row["predicted_category"] == category
        for row, category in zip(test_rows, test_labels)
    )
    assert accuracy == num_correct / len(test_rows)
    assert accuracy >= max(Counter(test_labels).values()) / len(test_rows) + 0.35

    is_held_out = F.col("activityid").rlike("[012]$") & F.col("category").isNotNull()
    mislabeled_df = activities_df.withColumn(
        "category", F.when(is_held_out, "x").otherwise(F.col("category"))
    )
    rerun_df, rerun_accuracy = reasons.classify(mislabeled_df, f"{tmp_path}/other")
    assert (to_multiset(rerun_df), rerun_accuracy) == (to_multiset(predictions_df), 0)

    texts = [
        "I want a refund",
        '<style>p{a:b}</style><p\nclass="login">I want a refund&nbsp;</p>',
    ]
    emails_df = activities(
        spark, *(make_activity(f"a{n}", None, text) for n, text in enumerate(texts))
    )
    scored_df = reasons.classify_with_saved_model(emails_df, f"{tmp_path}/model")
    [(category, confidence)] = to_multiset(
        scored_df, "predicted_category", "confidence"
    )
    assert category == "refund"
    assert 0 < confidence <= 1


@pytest.mark.parametrize(
    ("category", "confidence"), [("login", 1), ("", 1), (None, None)]
)
def test_reason_classifier_handles_single_class_or_no_labels(
    spark, tmp_path, category, confidence
):
    task = make_activity("a9", None, None, channel="task", category=category)
    activities_df = activities(spark, task, make_activity("e", None))
    predictions_df, accuracy = reasons.classify(activities_df, f"{tmp_path}/model")
    assert to_multiset(predictions_df, "predicted_category", "confidence") == {
        (category, confidence): 2
    }
    assert accuracy is None


def extract_distinct_words(text: str | None) -> set[str]:
    return {word.lower() for word in regex.findall(r"\p{L}+", text or "")}


def test_topics_cover_all_texts_and_use_terms_from_cluster_vocabulary(spark, folder):
    topics_df = insights.cluster_feedback_topics(spark, folder)
    text_counts = to_multiset(Dataset(spark, folder).feedback(), "generatedtext")
    expected = [
        (text, count)
        for (text,), count in text_counts.items()
        if extract_distinct_words(text)
    ]
    assert to_multiset(topics_df, "generatedtext", "feedback_rows") == to_multiset(
        expected
    )
    vocabulary = defaultdict(set)
    for row in collect_records(topics_df):
        vocabulary[row["topic_no"]] |= extract_distinct_words(row["generatedtext"])
    topic_terms = to_multiset(topics_df, "topic_no", "topic_terms")
    assert len(topic_terms) == len(vocabulary)
    for topic, terms in topic_terms:
        assert 0 <= topic < 8
        assert 1 <= len(terms) <= 5
        assert set(terms) <= vocabulary[topic]


def test_topics_are_deterministic_balanced_and_reduce_variance(spark, sample_folder):
    rows = collect_records(insights.cluster_feedback_topics(spark, sample_folder))
    assert to_multiset(rows) == to_multiset(
        insights.cluster_feedback_topics(spark, sample_folder)
    )

    word_sets = [extract_distinct_words(row["generatedtext"]) for row in rows]
    vocabulary = sorted(set().union(*word_sets))
    vectors = np.array(
        [[word in words for word in vocabulary] for words in word_sets], dtype=float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    topic_ids = np.array([row["topic_no"] for row in rows])

    def inertia(points) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert np.bincount(topic_ids).max() <= 0.6 * len(rows)
    assert sum(
        inertia(vectors[topic_ids == n]) for n in set(topic_ids)
    ) <= 0.92 * inertia(vectors)


@pytest.mark.parametrize("texts", [["Late!"], ["Late!", "late", "LATE 2"]])
def test_single_word_vocabulary_yields_one_topic(spark, texts):
    feedback_df = make_df(
        spark, [(None, None, text) for text in [*texts, "42"]], schemas.FEEDBACK
    )
    assert to_multiset(topics.find_topics(feedback_df)) == to_multiset(
        [(text, 1, 0, ["late"]) for text in texts]
    )


def test_fewer_texts_than_topics_yields_singleton_clusters(spark):
    texts = ["late parcel", "wrong bill", "broken zip", "late"]
    topics_df = topics.find_topics(
        make_df(spark, [(None, None, t) for t in texts], schemas.FEEDBACK)
    )
    assert list(to_multiset(topics_df, "topic_no").values()) == [1] * 4
