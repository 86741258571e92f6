"""A document quality classifier using boosted trees over byte, word and line statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import from_binary_array, reduce_lists, sort_lists, to_blobs
from touchloom.llm.boosting import BoostingParams, Forest, train_forest
from touchloom.llm.distribute import bounded_sample, materialize_with_metrics
from touchloom.llm.texts import (
    Texts,
    make_batch_udf,
    hash_spans,
    to_struct_array,
    with_struct_fields,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes": b"'\"()-",
    "markup": b"<>[]{}|/\\=_",
    "symbols": b"#$%&*+@^`~",
    "beyond_ascii": bytes(range(128, 256)),
}


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute features over each full text, keyed by name. Ratios with a zero denominator are 0."""
    sizes = np.diff(texts.offsets)
    words = texts.words()
    line_starts, line_lengths, line_offsets = texts.runs(texts.data != ord("\n"))
    flat_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + texts.data
    byte_freqs = _safe_ratio(
        np.bincount(flat_indices, minlength=len(texts) * 256).reshape(-1, 256).T, sizes
    )
    first_bytes = texts.data[words.starts]
    last_bytes = texts.data[words.starts + words.lengths - 1]
    line_end_bytes = texts.data[line_starts + line_lengths - 1]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _mean_per_list(values, words.offsets)

    return {
        "bytes": sizes,
        "words": np.diff(words.offsets),
        "lines": np.diff(line_offsets),
        **{
            name: byte_freqs[list(members)].sum(axis=0)
            for name, members in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-300))).sum(
            axis=0
        ),
        "mean_word_length": mean_over_words(words.lengths),
        "longest_word": reduce_lists(np.maximum, words.lengths, words.offsets),
        "one_byte_words": mean_over_words(words.lengths == 1),
        "short_words": mean_over_words((words.lengths > 1) & (words.lengths <= 4)),
        "words_starting_with_letter": mean_over_words(_is_letter(first_bytes)),
        "words_ending_with_letter": mean_over_words(_is_letter(last_bytes)),
        "mean_line_length": _mean_per_list(line_lengths, line_offsets),
        "short_lines": _mean_per_list(line_lengths < 30, line_offsets),
        "finished_lines": _mean_per_list(
            np.isin(line_end_bytes, list(b'.!?"')), line_offsets
        ),
        **_repetition_features("word", words.hashes.copy(), words.offsets),
        **_repetition_features("phrase", *words.shingles(3)),
        **_repetition_features(
            "line", hash_spans(texts.data, line_starts, line_lengths), line_offsets
        ),
    }


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier to predict ``labels(doc_id, quality)`` from document text statistics.

    Training uses up to ``max_examples`` labels with the lowest id hashes. A label is ignored if it
    is not 0 or 1, has a null id, or has no matching document. Examples are deduplicated by id,
    keeping the lowest label. With no examples, the model scores every text 0.5.
    """
    valid_labels, metrics = materialize_with_metrics(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi"),
        labels=F.count("*"),
    )
    sample = bounded_sample(valid_labels, "doc_id", max_examples, metrics["labels"])
    features_udf = make_batch_udf(
        lambda column: map(to_blobs, _feature_rows(column)), "binary"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features_udf("text").alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = len(text_statistics(Texts.of(pa.array([""]))))
    features = from_binary_array(examples["features"].combine_chunks(), np.float64)[
        0
    ].reshape(-1, num_features)
    return train_forest(features, examples["quality"].to_numpy(), params)


def score_quality(docs: DataFrame, forest: Forest, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted``, without a shuffle.

    ``predicted`` is 1 if the score is at least ``threshold``. Scoring reads only ``text``, without
    truncation, and treats null as empty. No rows are dropped or deduplicated. Existing columns with
    the output names are overwritten; others pass through.
    """

    def predict(column: pa.Array) -> Iterator[pa.Array]:
        for score in map(forest.probabilities, _feature_rows(column)):
            yield to_struct_array(
                score=score, predicted=(score >= threshold).astype(np.int32)
            )

    return with_struct_fields(
        docs, make_batch_udf(predict, "score double, predicted int")("text")
    )


def _feature_rows(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in Texts.of(column).slices():
        yield np.column_stack(list(text_statistics(texts).values()))


def _is_letter(data: np.ndarray) -> np.ndarray:
    return ((data | 32) - ord("a") < 26) | (data >= 128)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(reduce_lists(np.add, values, offsets), np.diff(offsets))


def _repetition_features(
    unit: str, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's duplicate fraction and the relative frequency of its most common unit."""
    is_first = sort_lists(hashes, offsets)
    run_bounds = np.append(np.flatnonzero(is_first), len(hashes))
    max_counts = reduce_lists(
        np.maximum, np.diff(run_bounds), np.searchsorted(run_bounds, offsets)
    )
    return {
        f"repeated_{unit}s": _mean_per_list(~is_first, offsets),
        f"commonest_{unit}": _safe_ratio(max_counts, np.diff(offsets)),
    }
