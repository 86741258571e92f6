"""Tests for MinHash near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LARGE_GRAPH_CONF,
    EDGE_CASE_TEXTS,
    documents,
    make_shingles,
    compute_component_ids,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, settings
from touchloom.llm.banding import TensoredBanding
from touchloom.llm.minhash import drop_near_duplicates, near_duplicates

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(rows, threshold_pct: int) -> list[tuple]:
    shingle_sets = {
        doc_id: set(make_shingles(split_words(text))) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = compute_component_ids(shingle_sets, edges)
    return [
        (id_, len(shingles), components[id_], id_ == components[id_])
        for id_, shingles in shingle_sets.items()
    ]


def make_edge_case_corpus() -> list[tuple[int, str]]:
    rng = random.Random(1)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_words(1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    base, shared_prefix, window_source, boundary_doc, long_doc = map(
        generate_words, (130, 60, 400, 24, 30_000)
    )
    texts = [
        *(mutate_words(base, rng.randrange(5)) for _ in range(90)),
        *(shared_prefix + generate_words(rng.randrange(3, 30)) for _ in range(90)),
        *(window_source[start : start + 100] for start in range(0, 300, 6)),
        *(generate_words(rng.randrange(1, 40)) for _ in range(40)),
        # Sharing 17 of 20 shingles is exactly at the threshold; the other two pairs fall below it.
        *(boundary_doc, boundary_doc[:21], boundary_doc[4:]),
        *(
            long_doc,
            mutate_words(long_doc, 200),
            long_doc[:15_000] + generate_words(15_000),
        ),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "one\ttwo  THREE\n",
        "one two three four",
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.parametrize(("block_rows", "values"), [(512, {}), (12, LARGE_GRAPH_CONF)])
def test_near_duplicates_match_brute_force(spark, block_rows, values):
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, rows), "component", "fingerprint", "kept"
    )
    with settings(spark, values):
        actual = to_multiset(
            near_duplicates(docs, TensoredBanding(0.85), block_rows), *RESULT_COLUMNS
        )
    assert actual == to_multiset(brute_force_near_duplicates(rows, 85))


def test_half_band_collisions_match_false_negative_bound_assumptions():
    banding = TensoredBanding(0.85)
    rng = random.Random(2)
    texts = []
    for _ in range(2000):
        words = [str(rng.random()) for _ in range(44)]
        texts += [" ".join(words), " ".join(words[:38])]
    sketches = pa.concat_arrays(list(banding.sketches(pa.array(texts))))
    half_bands = np.array(sketches.field("halves").tolist())
    collisions = (half_bands[::2] == half_bands[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(banding.halves * 0.85**4, rel=0.02)
    assert collisions.var() == pytest.approx(
        banding.halves * 0.85**4 * (1 - 0.85**4), rel=0.15
    )
    assert collisions.min() >= 2


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (3, "a b c", "x"),
        (2, "A b c", "y"),
        (2, "A b c", "y"),
        (4, "a b c"),
        (4, None),
    ]
    rows += [(None, "a b c"), (None, "a b c"), (5, None), (6, "")]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "n_rows")
    )
    expected_df = documents(spark, [rows[1], *rows[5:]])
    assert to_multiset(deduped_df) == to_multiset(
        with_conflicting_columns(expected_df, "kept", "n_rows")
    )
