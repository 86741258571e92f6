"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import json
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df
from touchloom.llm import bpe
from touchloom.llm.arrays import lengths_to_offsets
from touchloom.llm.merges import MergeTable

TEXT_FRAGMENTS = [
    *"aeinst 'S.1\n\t\r\x0b\x1c\x85\xa0 　́ΣİßǅЀ²½",
    "'ll",
    "  ",
    "aaa",
    "</w>",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "한",
    "가",
    "😀",
    "Ა",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> tuple[bpe.BytePairCodec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    return bpe.BytePairCodec(path), Tokenizer.from_file(str(path))


def assert_matches_reference(tokenizer, texts: list[str]) -> None:
    codec, reference = tokenizer
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = pa.concat_arrays(list(codec.encode(pa.array(texts))))
    assert ids.to_pylist() == expected
    decoded = pa.concat_arrays(list(codec.decode(ids))).to_pylist()
    assert decoded == reference.decode_batch(expected, skip_special_tokens=False)


def test_random_fragment_sequences_match_reference(tokenizer):
    rng = random.Random(1)
    assert_matches_reference(
        tokenizer, ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 14)) for n in range(8000)]
    )


def test_first_two_unicode_planes_match_reference(tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " a".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert_matches_reference(tokenizer, texts)


def test_long_words_and_batches_without_words_match_reference(tokenizer):
    letters = "".join(random.Random(2).choices("etaoin", k=3000))
    long_words = [letters, letters[:900], "a" * 10_001, "ab" * 999 + "c", "!" * 999]
    for texts in (long_words, ["", " "], [""], ["<|endoftext|>"]):
        assert_matches_reference(tokenizer, texts)


def test_token_pair_is_compatible_iff_it_round_trips():
    rng = random.Random(3)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 25:
        left, right = rng.randrange(len(vocab)), rng.randrange(len(vocab) // 2 + 1)
        if (token_symbols := vocab[left] + vocab[right]) not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(token_symbols)
    table = MergeTable(len(vocab), [0, 1], merges)

    def apply_merges(symbols) -> list[int]:
        tokens = list(symbols)
        for left, right, merged_id in merges:
            for position in range(len(tokens)):
                if tokens[position : position + 2] == [left, right]:
                    tokens[position : position + 2] = [merged_id]
        return tokens

    reachable = [
        token
        for token, token_symbols in enumerate(vocab)
        if apply_merges(token_symbols) == [token]
    ]
    pairs = list(product(reachable, repeat=2))
    expected = [apply_merges(vocab[a] + vocab[b]) == [a, b] for a, b in pairs]
    assert table.compatible(*np.array(pairs).T).tolist() == expected
    assert len(reachable) < len(vocab)

    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    tokens, _ = table.encode(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    assert tokens.tolist() == [token for word in words for token in apply_merges(word)]


def test_merge_runs_only_for_words_that_fail_validation(tokenizer, monkeypatch):
    table = tokenizer[0].merges
    merged_word_counts = []
    original_merge = table.merge

    def merge_spy(symbols, word_ids):
        merged_word_counts.append(len(set(word_ids)))
        return original_merge(symbols, word_ids)

    monkeypatch.setattr(table, "merge", merge_spy)
    assert_matches_reference(tokenizer, ["the cat sat on a mat"])
    assert_matches_reference(tokenizer, [text := generate_text(random.Random(4), 300)])
    assert merged_word_counts[0] == 0 < merged_word_counts[1] < len(set(text.split()))


def test_edge_case_rows_match_reference_on_spark(spark, tokenizer):
    codec, reference = tokenizer
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twin"), (None, "twin")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, "mine", ids, reference.decode(ids, skip_special_tokens=False))
        )
    for result_df in (
        bpe.decode(bpe.encode(docs, codec), codec),
        bpe.encode_and_decode(docs, codec),
    ):
        assert to_multiset(result_df, "doc_id", "id", "ids", "decoded") == to_multiset(
            expected
        )


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    codec, reference = tokenizer
    df = make_df(spark, [(None,), ([-1, 64, None, 10**9, 158],)], "ids array<int>")
    assert to_multiset(bpe.decode(df, codec), "decoded") == to_multiset(
        [("",), (reference.decode([64, 158]),)]
    )


def test_rejects_tokenizer_with_dropout(tmp_path):
    spec = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(tmp_path / "random.json")
