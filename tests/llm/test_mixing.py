"""Tests for domain mixing: soft memberships and sampling rates fitted to token targets."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_records
from touchloom.llm.mixing import (
    assign_rates,
    sample_mixture,
    fit_mixture,
    train_domains,
)
from touchloom.llm.texts import Texts

RNG = random.Random(1)
LANGUAGES = (["ka"] * 6 + ["lé"] * 3 + ["zы"]) * 60
ROWS = [
    (n, generate_text(RNG, RNG.randint(1, 60), lang), lang)
    for n, lang in enumerate(LANGUAGES)
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def classifier(docs):
    return train_domains(docs.withColumn("domain", F.col("lang")), evidence=1)


def tokens_by_domain(rows: list[dict], weight_col: str) -> dict[str, float]:
    totals = Counter()
    for row in rows:
        tokens = row["n_tokens"] * row[weight_col]
        totals.update({domain: share * tokens for domain, share in row["membership"]})
    return dict(totals)


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"ka": 3, "lé": 4, "zы": 3}, total_tokens=15_000
    )
    rows = collect_records(assign_rates(docs, mixture))
    targets = {"ka": 4500, "lé": 6000, "zы": 4500}
    assert tokens_by_domain(rows, "rate") == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(targets, rel=1e-3)
    assert tokens_by_domain(rows, "copies") == pytest.approx(targets, rel=0.15)
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )


def test_keeps_all_documents_when_corpus_already_matches_targets(docs, classifier):
    mixture = fit_mixture(docs, classifier, max_rate=1.0, temperature=1.0)
    sampled = to_multiset(sample_mixture(docs, mixture))
    assert sampled.total() == len(ROWS)
    assert sampled == to_multiset(docs)


def test_smallest_domain_target_equals_its_available_tokens(docs):
    confident_classifier = train_domains(docs.withColumn("domain", F.col("lang")))
    mixture = fit_mixture(docs, confident_classifier, max_rate=1.0)
    assert mixture.wanted["zы"] == pytest.approx(mixture.available["zы"])
    assert mixture.expected == pytest.approx(mixture.wanted, rel=1e-3)


def test_mixed_text_has_membership_in_both_domains(classifier):
    first, second = (
        generate_text(random.Random(2), 500, lang) for lang in ("ka", "lé")
    )
    _, memberships = classifier.memberships(
        Texts.of(pa.array([first, second, f"{first} {second}"]))
    )
    assert min(memberships[0, 0], memberships[1, 1]) > 0.9
    assert memberships[2, :2].min() > 0.3


def test_loss_for_infeasible_targets_matches_projected_gradient_descent(
    docs, classifier
):
    mixture = fit_mixture(docs, classifier, {"zы": 1}, 6000, max_rate=2, max_steps=25)
    rows = collect_records(assign_rates(docs, mixture))
    memberships = np.array([[share for _, share in row["membership"]] for row in rows])
    domain_tokens = memberships.T * [row["n_tokens"] for row in rows]
    targets = np.array([0, 0, 6000])
    whitening = np.linalg.inv(domain_tokens @ memberships)

    def loss(rates) -> float:
        return (
            (domain_tokens @ rates - targets)
            @ whitening
            @ (domain_tokens @ rates - targets)
        )

    reference_rates = np.zeros(len(rows))
    for _ in range(3000):
        reference_rates = np.clip(
            reference_rates
            - memberships @ whitening @ (domain_tokens @ reference_rates - targets),
            0,
            2,
        )
    rates = [row["rate"] for row in rows]
    assert (min(rates), max(rates)) == (0, 2)
    assert loss(rates) == pytest.approx(loss(reference_rates), rel=1e-3)


def test_sampling_preserves_edge_case_rows_and_is_independent_of_partitioning(
    spark, classifier
):
    rows = [
        *ROWS[20:60],
        *enumerate(EDGE_CASE_TEXTS[:7]),
        (None, "zы gr"),
        (None, "zы gr"),
    ]
    edge_case_df = with_conflicting_columns(
        documents(spark, rows), "rate", "copies", "membership", "own"
    )
    mixture = fit_mixture(edge_case_df, classifier)
    rows_by_id = by_id(assign_rates(edge_case_df, mixture))
    assert rows_by_id[0]["n_tokens"] == 0
    assert dict(rows_by_id[0]["membership"]) == pytest.approx(
        {"ka": 0.6, "lé": 0.3, "zы": 0.1}
    )
    expected = Counter(
        {
            row: count * rows_by_id[row[0]]["copies"]
            for row, count in to_multiset(edge_case_df).items()
        }
    )
    assert (
        to_multiset(sample_mixture(edge_case_df.repartition(2), mixture)) == +expected
    )


def test_samples_every_row_once_without_domains(spark, docs):
    untrained = train_domains(docs.withColumn("domain", F.lit(None)))
    assert to_multiset(
        sample_mixture(docs, fit_mixture(docs, untrained))
    ) == to_multiset(docs)


@pytest.mark.parametrize("weights", [{"other": 1}, {"ka": -1, "lé": 2}, {"ka": 0}])
def test_rejects_invalid_weights(docs, classifier, weights):
    with pytest.raises(ValueError, match="domains|Weights"):
        fit_mixture(docs, classifier, weights)
