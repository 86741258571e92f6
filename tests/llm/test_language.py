"""Tests for language identification: code lengths, accuracy on unseen texts and edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, collect_records
from touchloom.llm import language
from touchloom.llm.language import identify_language, train_languages
from touchloom.llm.texts import Texts

RNG = random.Random(1)
TRAINING_ROWS = [
    (n, generate_text(RNG, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
]
TRAINING_ROWS += [
    (None, "k", "ka"),
    (None, "k", "ka"),
    (98, None, "mute"),
    (99, "unlabelled", None),
]


@pytest.fixture(scope="module")
def models(spark):
    return train_languages(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS), "gram", "language", "n"
        )
    )


def reference_code_length(text: str, lang: str, order: int) -> float:
    """Compute the code length in bits using textbook byte-by-byte PPM with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (
        b"\xff" * order + doc_text.encode()
        for _, doc_text, label in TRAINING_ROWS
        if label == lang
    ):
        for position in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[position - length : position]][data[position]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for position in range(order, len(data)):
        excluded = set()
        for length in reversed(range(order + 1)):
            counts = context_counts[data[position - length : position]]
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            if data[position] in counts:
                bits -= math.log2(counts[data[position]] / total)
                break
            if counts:
                bits -= math.log2(len(counts) / total)
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 4])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(language, "_WINDOW_BYTES", 50)
    trained = train_languages(documents(spark, TRAINING_ROWS), order)
    texts = [
        "k",
        "",
        "kaki",
        "never seen: ☃\0",
        *(generate_text(RNG, 40, lang) for lang in SYLLABLES),
    ]
    expected = [
        [reference_code_length(text, lang, order) for lang in SYLLABLES]
        for text in texts
    ]
    assert list(trained.trees) == list(SYLLABLES)
    assert trained.code_lengths(Texts.of(pa.array(texts))) == pytest.approx(
        np.array(expected)
    )


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(spark):
    for tree in train_languages(
        documents(spark, TRAINING_ROWS), max_grams=200
    ).trees.values():
        assert 25 <= sum(len(level.grams) for level in tree.levels) <= 50
        for context in (b"kak", b" ra", b"???"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_remaining_ngrams(spark, models):
    for lang, tree in train_languages(
        documents(spark, TRAINING_ROWS), max_grams=200
    ).trees.items():
        for pruned, unpruned in zip(tree.levels, models.trees[lang].levels):
            expected = unpruned.gram_bits[unpruned.grams.get_indexer(pruned.grams)]
            assert pruned.gram_bits == pytest.approx(expected)


def test_identifies_unseen_documents_using_full_text(spark, models):
    rows = [
        (n, generate_text(RNG, 8, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 50)
    ]
    rows.append(
        (-1, generate_text(RNG, 3000, "ka") + generate_text(RNG, 30_000, "lé"), "lé")
    )
    result_df = identify_language(documents(spark, rows), models)
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.9
        for row in collect_records(result_df)
    )
    assert (
        get_executed_plan(result_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_rows(spark, models):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "kaki"), (None, "kaki")]
    result_df = identify_language(
        with_conflicting_columns(documents(spark, rows), "SCORE"), models
    )
    actual = by_id(result_df)
    assert [actual[n]["lang_pred"] == "und" for n in range(9)] == [True] * 4 + [
        False
    ] * 5
    assert (actual[0]["score"], actual[0]["bits_per_byte"], actual[0]["a.b"]) == (
        0,
        None,
        "mine",
    )
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert to_multiset(result_df, "doc_id", "lang_pred")[None, "ka"] == 2


def test_breaks_ties_alphabetically(spark):
    duplicate_docs = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    result_df = identify_language(duplicate_docs, train_languages(duplicate_docs))
    assert to_multiset(result_df, "lang_pred", "score") == {("x", 0.5): 2}


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_languages(documents(spark, []))
    result_df = identify_language(documents(spark, [(1, "kaki")]), untrained)
    assert to_multiset(result_df, "lang_pred", "score") == to_multiset([("und", 0.0)])


def python_steps_in_a_row(plan) -> int:
    children = map(plan.children().apply, range(plan.children().size()))
    return ("Python" in plan.nodeName()) + max(
        map(python_steps_in_a_row, children), default=0
    )


def test_filter_keeps_mixed_texts_in_both_folds_with_one_python_worker_per_task(spark):
    # The texts and languages are synthetic.
    rng = random.Random(2)
    known = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate(["ka", "lé"] * 20)
    ]
    mixed = [
        (n, generate_text(rng, 300, "ka") + " " + generate_text(rng, 300, "lé"))
        for n in range(40, 50)
    ]
    unknown = [(n, generate_text(rng, 600, "zы")) for n in range(50, 60)]
    assert (
        len(to_multiset(documents(spark, mixed).selectExpr("pmod(xxhash64(text), 2)")))
        == 2
    )
    filtered_df = language.filter_recognized_languages(
        documents(spark, known + mixed + unknown)
    )
    assert to_multiset(filtered_df) == to_multiset(documents(spark, known + mixed))
    assert python_steps_in_a_row(filtered_df._jdf.queryExecution().sparkPlan()) == 1
