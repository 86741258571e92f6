"""Normalization and pre-tokenization: the steps in a tokenizer file that run before BPE merges."""

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import partial
from itertools import groupby

import regex
import tokenizers

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(256 + i): byte for i, byte in enumerate(_HIDDEN_BYTES)
}

# Default ByteLevel split pattern, used when the tokenizer file does not specify one.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CLASS_OR_ESCAPE = re.compile(
    r"(?P<class>\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\[sSdDwW])|\\."
)


def bytes_spelled(token: str) -> bytes:
    """Decode a byte-level token to raw bytes. Any other token is encoded as UTF-8."""
    if CHAR_TO_BYTE.keys() >= set(token):
        return bytes(map(CHAR_TO_BYTE.get, token))
    return token.encode()


class Pretokenizer:
    """Splits text into the same words as the ``tokenizers`` library, but several times faster.

    Python and ``tokenizers`` use different Unicode versions, so text with recently added or
    recategorized characters falls back to the library's implementation.
    """

    def __init__(self, spec: dict):
        alphabet = "".join(
            filter(_has_stable_unicode_category, map(chr, range(0xD800)))
        )
        normalizers = _get_steps(spec["normalizer"], "normalizers")
        self._normalizers = [_build_normalizer(step, alphabet) for step in normalizers]
        pretokenizers = _get_steps(spec["pre_tokenizer"], "pretokenizers")
        self._word = _compile_pattern(_word_pattern(pretokenizers), alphabet)
        self._recent = re.compile(f"[^{_as_ranges(alphabet)}]")
        empty_model_spec = {**spec, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self._library = tokenizers.Tokenizer.from_str(json.dumps(empty_model_spec))

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it into words. It must not contain special tokens."""
        normalized = text
        for normalize in self._normalizers:
            normalized = normalize(normalized)
        if self._recent.search(text + normalized):
            return self.words_by_library(text)
        return self._word.findall(normalized)

    def words_by_library(self, text: str) -> list[str]:
        """Normalize and split the text using the slower ``tokenizers`` implementation."""
        if (normalizer := self._library.normalizer) is not None:
            text = normalizer.normalize_str(text)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [bytes_spelled(piece).decode() for piece, _ in pieces]


def _has_stable_unicode_category(character: str) -> bool:
    return (
        unicodedata.ucd_3_2_0.category(character)
        == unicodedata.category(character)
        != "Cn"
    )


def _get_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _as_ranges(characters: Iterable[str]) -> str:
    runs = groupby(enumerate(characters), lambda pair: ord(pair[1]) - pair[0])
    runs = ([character for _, character in run] for _, run in runs)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)


def _compile_pattern(pattern: str, alphabet: str) -> re.Pattern:
    """Expand Unicode classes and compile with ``re``, which is much faster on short texts."""

    def expand_class(match: re.Match) -> str:
        ranges = (
            _as_ranges(regex.findall(match[0], alphabet)) if match["class"] else None
        )
        return match[0] if ranges is None else f"[{ranges}]" if ranges else "(?!)"

    compiled = re.compile(_CLASS_OR_ESCAPE.sub(expand_class, pattern))
    if compiled.groups or compiled.fullmatch(""):
        raise ValueError(
            "Not supported: a pattern that captures groups or matches nothing"
        )
    return compiled


def _build_normalizer(step: dict, alphabet: str) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so the final sigma rule never applies.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": pattern, "content": content}:
            compiled = _compile_pattern(
                pattern.get("Regex") or re.escape(pattern["String"]), alphabet
            )
            return partial(compiled.sub, content.replace("\\", r"\\"))
    raise ValueError(f"Not supported: the normalizer {step['type']}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "Not supported: words other than a pattern's matches, spelled in bytes"
    )
