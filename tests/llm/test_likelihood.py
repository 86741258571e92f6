"""Tests for the language model's HMM algorithms and scores against naive reference results."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_records
from touchloom.llm.arrays import lengths_to_offsets
from touchloom.llm.likelihood import RARE, score_likelihood, train_language_model
from touchloom.llm.markov import HiddenMarkovModel, viterbi
from touchloom.llm.texts import Texts

RNG = random.Random(1)
TRAINING_ROWS = [
    (n, generate_text(RNG, 200, lang)) for n, lang in enumerate([*SYLLABLES] * 40)
]
TRAINING_ROWS += [(None, None), (7, "One two"), (7, "One two")]
SEQUENCES = [[0, 3, 1], [], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, TRAINING_ROWS), "word", "n", "symbols"
    )
    return train_language_model(docs, emitted_words=300, listed_words=900, span=64)


def test_forward_backward_and_viterbi_match_brute_force():
    dirichlet = np.random.default_rng(2).dirichlet
    hmm = HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )
    actual, expected = (
        HiddenMarkovModel(*map(np.zeros, (3, (3, 3), (4, 3)))) for _ in range(2)
    )
    likelihoods, best_paths = [], []
    for symbols in SEQUENCES:
        path_probs = {
            path: hmm.start[list(path[:1])].prod()
            * math.prod(hmm.transitions[transition] for transition in pairwise(path))
            * math.prod(hmm.emissions[emission] for emission in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        best_paths += max(path_probs, key=path_probs.get)
        for path, prob in path_probs.items() if symbols else ():
            expected.start[path[0]] += prob / likelihoods[-1]
            np.add.at(expected.emissions, (symbols, path), prob / likelihoods[-1])
            for transition in pairwise(path):
                expected.transitions[transition] += prob / likelihoods[-1]

    flat_symbols = np.array(sum(SEQUENCES, []))
    offsets = lengths_to_offsets(list(map(len, SEQUENCES)))
    assert hmm.log10_likelihoods(flat_symbols, offsets) == pytest.approx(
        np.log10(likelihoods)
    )
    hmm.add_expected_counts(flat_symbols, offsets, actual)
    for name, counts in vars(expected).items():
        assert getattr(actual, name) == pytest.approx(counts)
    log_probs = map(np.log, (hmm.start, hmm.transitions, hmm.emissions[flat_symbols]))
    assert viterbi(*log_probs, offsets).tolist() == best_paths


def test_edge_case_scores_match_reference_unigram_and_forward_scores(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split_words(text), None]
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.lexicon.emitted < len(model.lexicon.words) <= 900 < len(counts)

    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(RNG, 300, "lé"), TRAINING_ROWS[0][1]]
        )
    ) | {None: "n"}
    rows = [*texts.items(), (10, texts[10]), (None, "n")]
    actual = collect_records(
        score_likelihood(
            with_conflicting_columns(documents(spark, rows), "score", "parts"), model
        )
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = texts[row["doc_id"]]
        tokens = [*split_words(text), None]
        unigram_score = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row["base_score"] == pytest.approx(unigram_score)

        ranks = model.lexicon.ranks(Texts.of(pa.array([text], pa.string())))[:2]
        state_probs, score = model.chain.start, 0.0
        for token, symbol in zip(tokens, model.lexicon.symbols(*ranks)[0], strict=True):
            in_class_prob = (
                (counts[token] + 1) / model.rare_weight if symbol == RARE else 1
            )
            state_probs = state_probs * model.chain.emissions[symbol] * in_class_prob
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transitions
        assert row["score"] == pytest.approx(score)


def test_emission_probabilities_sum_to_one_per_state(model):
    counts = Counter(word for _, text in TRAINING_ROWS for word in split_words(text))
    rare_counts = [count for _, count in counts.most_common()[model.lexicon.emitted :]]
    assert model.rare_weight == sum(rare_counts) + len(rare_counts) + 1
    assert model.chain.emissions.sum(axis=0) == pytest.approx(1)


def test_unseen_texts_score_better_than_unigram_baseline_and_shuffled_text(
    spark, model
):
    texts = [generate_text(RNG, 150, lang) for lang in SYLLABLES]
    words = " ".join(texts).split()
    RNG.shuffle(words)
    scored_df = score_likelihood(
        documents(spark, enumerate([*texts, " ".join(words)])), model
    )
    *originals, shuffled = sorted(
        collect_records(scored_df), key=lambda row: row["doc_id"]
    )
    assert all(row["score"] > row["base_score"] + 20 for row in originals)
    assert shuffled["perplexity"] > 1.5 * max(row["perplexity"] for row in originals)


def test_untrained_model_treats_all_tokens_as_unknown(spark):
    untrained = train_language_model(documents(spark, []), iterations=1)
    (row,) = collect_records(
        score_likelihood(documents(spark, [(1, "two words")]), untrained)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert -math.inf < row["score"] <= 0
