"""Tests for the quality classifier: trees, text statistics, held-out accuracy and edge cases."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df
from touchloom.llm.boosting import train_forest
from touchloom.llm.quality import score_quality, text_statistics, train_quality
from touchloom.llm.texts import Texts

LABEL_SCHEMA = "doc_id long, quality int"


def example(number: int) -> tuple[int, str]:
    """Return ``(doc_id, text)``: clean prose for odd numbers, corrupted prose for even ones."""
    text = generate_text(random.Random(number), 80)
    corrupted = [
        text.upper(),
        text.replace(" ", " | "),
        text[:30] * 20,
        text.replace(" ", "$$ "),
    ]
    return number, text if number % 2 else corrupted[number // 2 % 4]


@pytest.fixture(scope="module")
def forest(spark):
    labels = [(n, n % 2) for n in range(120)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (9999, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, map(example, [*range(200), 1, 1])), "quality", "features"
    )
    return train_quality(
        docs, with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA), "text")
    )


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    rows = np.random.default_rng(1).uniform(-1, 1, (4000, 5))
    labels = ((rows[:, 0] > 0.2) ^ (rows[:, 3] > -0.1)).astype(int)
    model = train_forest(rows[:3000], labels[:3000])
    probabilities = model.probabilities(rows[3000:])
    assert ((probabilities >= 0.5) == labels[3000:]).mean() > 0.97

    def predict_row(row) -> float:
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert probabilities[:50] == pytest.approx(
        [predict_row(row) for row in rows[3000:3050]]
    )


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(
        Texts.of(pa.array(["to be\nTo be\nto be\n42.", None, "to"]))
    )
    first = {name: values[0] for name, values in statistics.items()}
    assert (first["bytes"], first["words"], first["lines"], first["longest_word"]) == (
        21,
        7,
        4,
        3,
    )
    assert (first["repeated_words"], first["commonest_word"]) == (4 / 7, 3 / 7)
    assert (first["repeated_lines"], first["finished_lines"]) == (1 / 4, 1 / 4)
    assert first["digits"] == pytest.approx(2 / 21)
    assert not any(values[1] for values in statistics.values())


def test_classifies_unseen_documents_using_full_text(spark, forest):
    clean_prefix_text = example(1)[1] + " " + example(0)[1] * 300
    docs = documents(spark, [*map(example, range(200, 300)), (0, clean_prefix_text)])
    assert all(
        row["predicted"] == n % 2
        for n, row in by_id(score_quality(docs, forest)).items()
    )


def test_scores_edge_case_rows(spark, forest):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twin"), (None, "twin")]
    result = score_quality(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), forest
    )
    rows_by_id = by_id(result)
    assert rows_by_id[0]["score"] == rows_by_id[1]["score"]
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows_by_id.values())
    assert sorted(to_multiset(result, "doc_id", "score", "id").values()) == [1] * 9 + [
        2
    ]


def test_score_is_one_half_without_training_examples(spark):
    docs = documents(spark, [(1, "text")])
    untrained = train_quality(docs, make_df(spark, [], LABEL_SCHEMA))
    assert to_multiset(
        score_quality(docs, untrained), "score", "predicted"
    ) == to_multiset([(0.5, 1)])


def test_training_sample_respects_max_examples(spark):
    labels = make_df(spark, [(n, 1) for n in range(100)], LABEL_SCHEMA)
    model = train_quality(
        documents(spark, map(example, range(40))), labels, max_examples=9
    )
    assert model.bias == pytest.approx(math.log(9 + 1))
