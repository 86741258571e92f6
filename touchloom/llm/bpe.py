"""Encode text to token ids and decode it back using a byte-level BPE tokenizer file.

Output matches the ``tokenizers`` library. Each batch is split at whitespace, each distinct chunk is
pre-tokenized once, and :mod:`touchloom.llm.merges` encodes the distinct words together.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchloom.llm.arrays import (
    bounded_spans,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    to_blobs,
    to_list_array,
)
from touchloom.llm.merges import MergeTable
from touchloom.llm.pretokenizer import CHAR_TO_BYTE, Pretokenizer, bytes_spelled
from touchloom.llm.texts import (
    SLICE_BYTES,
    Texts,
    make_batch_udf,
    to_struct_array,
    with_struct_fields,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Prefix that distinguishes special tokens from words. This byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"
_SPLIT_PROBE = "It's 12  o'clock.\n\n Two words,\t(é) \r\nend "
_BATCH_BYTES = 16 << 20
_DISTINCT_BYTES = 1 << 17


class BytePairCodec:
    """A BPE tokenizer that is loaded from a file once and shipped to every task.

    Special tokens found in the text are mapped to their ids. None are added, and no truncation or
    padding is applied. Raises ``ValueError`` if the file uses an unsupported feature.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self.pretokenizer = Pretokenizer(spec)
        _require_supported(spec, self.pretokenizer)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            id_: token for token, id_ in (vocabulary | self._special_ids).items()
        }
        tokens = [id_to_token.get(id_, "") for id_ in range(max(id_to_token) + 1)]
        self._is_known = np.array([bool(token) for token in tokens])
        self._joins_bytes = spec["decoder"] is not None
        pieces = map(bytes_spelled if self._joins_bytes else str.encode, tokens)
        self._pieces = pa.array(pieces, pa.binary())

        # Map each byte to its token id, both inside a word and at the end of a word.
        byte_chars = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner = np.array([vocabulary[char] for char in byte_chars])
        self._final = np.array([vocabulary[char + suffix] for char in byte_chars])
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        alphabet = self._inner.tolist() + self._final.tolist()
        self.merges = MergeTable(len(tokens), alphabet, merges)

    def encode(self, column: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in consecutive batches of bounded size."""
        for texts in Texts.of(column).slices(_BATCH_BYTES):
            chunks, offsets = zip(*map(_split_at_whitespace, texts.slices()))
            dict_array = _dictionary_encode(chunks)
            encoded_chunks = self._encode_chunks(dict_array.dictionary)
            start = 0
            for text_offsets in offsets:
                indices = dict_array.indices.slice(start, text_offsets[-1])
                yield _concat_lists(encoded_chunks.take(indices), text_offsets)
                start += len(indices)

    def decode(self, column: pa.ListArray) -> Iterator[pa.StringArray]:
        """Yield the text for each list of token ids, in consecutive batches of bounded size."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        for start, stop in bounded_spans(lengths_to_offsets(lengths), SLICE_BYTES):
            ids = column[start:stop].flatten().fill_null(-1).to_numpy()
            known = (
                (ids >= 0)
                & (ids < len(self._pieces))
                & self._is_known.take(ids, mode="clip")
            )
            offsets = lengths_to_offsets(known)[lengths_to_offsets(lengths[start:stop])]
            pieces = to_list_array(self._pieces.take(ids[known]), offsets)
            if self._joins_bytes:
                texts = pc.binary_join(pieces, b"").to_pylist()
                yield pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                )
            else:
                yield pc.binary_join(pieces, b" ").view(pa.string())

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        word_lists = [pa.array([], pa.list_(pa.binary()))]
        for start, stop in bounded_spans(from_binary_array(chunks)[1], _DISTINCT_BYTES):
            batch = chunks[start:stop].to_numpy(zero_copy_only=False)
            word_lists.append(
                pa.array([self._words(chunk) for chunk in batch], word_lists[0].type)
            )
        word_lists = pa.concat_arrays(word_lists)
        words = _dictionary_encode([word_lists.values])
        encoded = map(
            self._encode_words, Texts.of(words.dictionary).slices(_DISTINCT_BYTES)
        )

        marked_tokens = [
            _SPECIAL_TOKEN_MARKER + token.encode() for token in self._special_ids
        ]
        special_ids = pa.array(
            [[id_] for id_ in self._special_ids.values()], pa.list_(pa.int32())
        )
        positions = pc.coalesce(
            pc.index_in(words.dictionary, pa.array(marked_tokens, pa.binary())),
            np.arange(len(words.dictionary)) + len(special_ids),
        )
        id_lists = pa.concat_arrays([special_ids, *encoded]).take(
            positions.take(words.indices)
        )
        return _concat_lists(id_lists, word_lists.offsets.to_numpy())

    def _words(self, chunk: bytes) -> list[str | bytes]:
        text, *rest = self._special.split(chunk.decode(errors="replace"))
        words = self.pretokenizer.words(text)
        for position in range(0, len(rest), 2):
            words.append(_SPECIAL_TOKEN_MARKER + rest[position].encode())
            words += self.pretokenizer.words(rest[position + 1])
        return words

    def _encode_words(self, words: Texts) -> pa.ListArray:
        symbols = self._inner[words.data]
        last_byte_idx = words.offsets[1:] - 1
        symbols[last_byte_idx] = self._final[words.data[last_byte_idx]]
        tokens, offsets = self.merges.encode(symbols, words.offsets)
        return to_list_array(tokens.astype(np.int32), offsets)


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize the full ``text`` of each row into an ``ids`` column, without a shuffle.

    Null or empty text produces no ids. All rows are kept, including duplicates. An existing ``ids``
    column is replaced, and other columns pass through.
    """
    return docs.withColumn("ids", make_batch_udf(codec.encode, "array<int>")("text"))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8 is replaced
    with U+FFFD. If the tokenizer file has no decoder, the token strings are joined with spaces. All
    rows are kept. An existing ``decoded`` column is replaced, and other columns pass through.
    """
    return df.withColumn("decoded", make_batch_udf(codec.decode, "string")("ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one step to inspect the text a model will see."""

    def round_trip(column: pa.Array) -> Iterator[pa.Array]:
        for ids in codec.encode(column):
            yield to_struct_array(
                ids=ids, decoded=pa.concat_arrays(list(codec.decode(ids)))
            )

    return with_struct_fields(
        docs, make_batch_udf(round_trip, "ids array<int>, decoded string")("text")
    )


def _split_at_whitespace(texts: Texts) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split where whitespace starts, always a word boundary. Return chunks and per-text offsets."""
    data = texts.data
    is_space = (data == ord(" ")) | (data - ord("\t") <= 4)
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    may_follow_space = (data[splits - 1] >= 128) & np.isin(
        data[splits - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[splits[~may_follow_space]] = is_split[texts.offsets] = True
    splits = np.flatnonzero(is_split)
    return to_blobs(data, splits), np.searchsorted(splits, texts.offsets)


def _dictionary_encode(arrays: list[pa.BinaryArray]) -> pa.DictionaryArray:
    """Dictionary-encode the arrays into a single array with a shared dictionary."""
    return pa.chunked_array(arrays).dictionary_encode().combine_chunks()


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    values, offsets = from_list_array(lists)
    return to_list_array(values, offsets[group_offsets])


def _require_supported(spec: dict, pretokenizer: Pretokenizer) -> None:
    chunks = _split_at_whitespace(Texts.of(pa.array([_SPLIT_PROBE])))[0].to_pylist()
    words = [word for chunk in chunks for word in pretokenizer.words(chunk.decode())]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "a model other than BPE": spec["model"].get("type") != "BPE",
        "words that run on into spaces": words
        != pretokenizer.words_by_library(_SPLIT_PROBE),
        "this decoder": spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
        **{option: spec["model"].get(option) for option in options},
        **{flag: any(token[flag] for token in spec["added_tokens"]) for flag in flags},
    }
    if unsupported := [feature for feature, is_used in checks.items() if is_used]:
        raise ValueError(f"Not supported: {', '.join(unsupported)}")
