"""Compression-based language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer context. The counts are frozen
after training, and a text is assigned to the language that encodes it in the fewest bits.

An n-gram (*gram*) is a context plus the next byte, packed into an integer with that byte lowest.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    run_offsets,
    softmax,
)
from touchloom.llm.distribute import hash_uniform, most_frequent, materialize
from touchloom.llm.texts import (
    Texts,
    make_batch_udf,
    to_struct_array,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# An n-gram of up to five bytes is packed into 64 bits with its text or language index (the tag).
_TAG_BITS = 24
_MAX_ORDER = 4
_WINDOW_BYTES = 1 << 20
_PASSAGE_BYTES = 128

# Tolerances above a language's baseline bits per byte, for training and for final filtering. Each
# holds a fraction of the baseline compression savings, and a margin in bits that is scaled by
# 1 / sqrt(text length) to allow for sampling noise.
_ROOM_TO_TEACH = (1 / 32, 4)
_ROOM_TO_STAY = (1 / 4, 8)


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one order. ``escape_bits`` has a trailing zero for unseen contexts."""

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


class ContextTree:
    """PPM model for one language, using escape method C and full exclusion.

    A context's escape count is its number of distinct next bytes. Those bytes are excluded after an
    escape, which scales the remaining probabilities in the next shorter context by a common factor.
    That factor is included in the escape cost, so encoding needs no exclusion lists.

    ``totals`` holds the total count of each n-gram's context, including the escape count. Retained
    n-grams therefore keep their probability after pruning, and the pruned mass goes to the escape.
    """

    def __init__(
        self,
        orders: np.ndarray,
        grams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
    ):
        self.levels: list[_ContextLevel] = []
        for order in range(orders.max(initial=-1) + 1):
            level_grams = grams[orders == order]
            probs = (counts / totals)[orders == order]
            contexts, context_ids = np.unique(level_grams >> 8, return_inverse=True)
            escape_probs = 1 - np.bincount(context_ids, probs)
            excluded_mass = np.bincount(context_ids, np.exp2(-self.bits(level_grams)))
            escape_bits = np.append(-np.log2(escape_probs / (1 - excluded_mass)), 0)
            gram_bits = -np.log2(probs)
            self.levels.append(
                _ContextLevel(
                    pd.Index(level_grams), gram_bits, pd.Index(contexts), escape_bits
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for order, level in reversed(list(enumerate(self.levels))):
            grams = grams & _low_bytes_mask(order + 1)
            indices = level.grams.get_indexer(grams)
            found = indices >= 0
            bits[pending[found]] += level.gram_bits[indices[found]]
            pending, grams = pending[~found], grams[~found]
            bits[pending] += level.escape_bits[level.contexts.get_indexer(grams >> 8)]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length, in bits, of each text (row) in each language (column)."""
        bits = np.zeros((len(self.trees), len(texts)))
        for grams, text_ids, counts in _count_ngrams(
            texts, np.arange(len(texts)), self.order
        ):
            runs = run_offsets(grams)
            unique_grams = grams[runs[:-1]]
            run_lengths = np.diff(runs)
            for language_bits, tree in zip(bits, self.trees.values()):
                costs = np.repeat(tree.bits(unique_grams), run_lengths) * counts
                language_bits += np.bincount(text_ids, costs, len(texts))
        return bits.T

    def mixed_bits(self, column: pa.Array) -> Iterator[pa.Array]:
        """Yield each text's bits per byte using the best language per passage; null if empty."""
        for texts in Texts.of(column).slices():
            lengths = np.diff(texts.offsets)
            n_passages = -(-lengths // _PASSAGE_BYTES)
            starts = np.repeat(
                texts.offsets[:-1], n_passages
            ) + _PASSAGE_BYTES * concat_ranges(0, n_passages)
            bits = self.code_lengths(
                Texts(texts.data, np.append(starts, len(texts.data)))
            )
            totals = reduce_lists(
                np.add, bits.min(axis=1, initial=np.inf), lengths_to_offsets(n_passages)
            )
            yield pa.array(totals / np.maximum(lengths, 1), mask=lengths == 0)


def train_languages(
    docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModels:
    """Train a PPM model per ``lang`` on the full ``text``, with contexts of up to ``order`` bytes.

    Every task holds the models in memory, so ``max_grams`` caps their total size. The budget is
    split evenly among up to ``MAX_LANGUAGES`` languages, each keeping its most frequent n-grams.
    Rows with a null language or a null or empty text add no counts. Rows are not deduplicated.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    labelled = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    languages = hash_uniform(labelled, "lang", MAX_LANGUAGES)

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            windows = _count_ngrams(
                Texts.of(batch["text"]), lang_ids.astype(np.int64), order
            )
            if tables := [
                pa.table(list(window), ["gram", "language", "n"]) for window in windows
            ]:
                groups = pa.concat_tables(tables).group_by(
                    ["gram", "language"], use_threads=False
                )
                yield from groups.aggregate([("n", "sum")]).to_batches()

    suffixes = [
        F.col("gram").bitwiseAND(_low_bytes_mask(length + 1))
        for length in range(order + 1)
    ]
    counts = (
        labelled.mapInArrow(count_grams, "gram long, language long, n_sum long")
        .select(
            "language", "n_sum", F.posexplode(F.array(*suffixes)).alias("order", "gram")
        )
        .groupBy("language", "order", "gram")
        .agg(F.sum("n_sum").alias("n"))
    )
    # Each window partition (one context) has at most 256 rows; each adds one to the escape count.
    context_window = Window.partitionBy("language", "order", F.shiftright("gram", 8))
    counts = materialize(
        counts.withColumn("total", F.sum(F.col("n") + 1).over(context_window))
    )
    # An n-gram is never more frequent than its suffix, so pruning by count orphans no nodes.
    top_grams = most_frequent(
        counts, max_grams // max(len(languages), 1), "language"
    ).toArrow()
    trees = {
        languages[lang_id]: ContextTree(
            *group[["order", "gram", "n", "total"]].to_numpy().T
        )
        for lang_id, group in top_grams.sort_by("gram").to_pandas().groupby("language")
    }
    return LanguageModels(order, trees)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and its ``bits_per_byte``, without a shuffle.

    Only ``text`` is read, without truncation. The prior over languages is uniform, and ties go to
    the first language by name. Texts that are null or contain no letters get 'und', a score of 0
    and null bits, as do all texts if ``models`` has no languages. All rows are kept, including
    duplicates. Existing output columns are overwritten, and other columns pass through.
    """
    labels = np.array([*models.trees, UNDETERMINED])

    def predict(column: pa.Array) -> Iterator[pa.Array]:
        texts = Texts.of(column)
        lengths = np.diff(texts.offsets)
        bits = models.code_lengths(texts) if models.trees else np.zeros((len(texts), 1))
        is_unknown = (lengths == 0) | (not models.trees)
        yield to_struct_array(
            lang_pred=pa.array(labels[np.where(is_unknown, -1, bits.argmin(axis=1))]),
            score=np.where(is_unknown, 0.0, softmax(-np.log(2) * bits).max(axis=1)),
            bits_per_byte=pa.array(
                bits.min(axis=1) / np.maximum(lengths, 1), mask=is_unknown
            ),
        )

    predict_udf = make_batch_udf(
        predict, "lang_pred string, score double, bits_per_byte double"
    )
    return with_struct_fields(
        docs, predict_udf(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    )


def filter_recognized_languages(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Keep rows, unchanged, whose ``text`` compresses about as well as is typical for a ``lang``.

    ``score`` only compares the trained languages with each other, so each language also gets a
    ``bits_per_byte`` threshold from the held-out code lengths of its own texts. Mislabelled texts
    in an unknown language would make each other look valid, so all rows are scored twice. The
    second pass uses models trained only on texts that fit their label in the first. An unknown
    language that makes up much of a label is learned as part of it, and texts of a few words may be
    too short to classify reliably.

    Texts that mix trained languages are kept. Texts that are null or contain no letters are
    dropped. A null ``lang`` only excludes the row from training, and identical texts are kept or
    dropped together.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.pmod(F.xxhash64("text"), 2).alias("half")
    )
    first_pass = _identify_out_of_fold(rows, _train_out_of_fold_models(rows))
    is_inlier = _prediction_matches_label() & (
        F.col("bits_per_byte") < _bits_per_byte_threshold(first_pass, *_ROOM_TO_TEACH)
    )
    models = _train_out_of_fold_models(first_pass.where(is_inlier))
    second_pass = _identify_out_of_fold(first_pass, models)
    second_pass = second_pass.withColumn(
        "limit", _bits_per_byte_threshold(second_pass, *_ROOM_TO_STAY)
    )
    is_recognized = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") < F.col("limit")
    )
    needs_rescoring = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") >= F.col("limit")
    )

    def filter_fold(fold: DataFrame, fold_models: LanguageModels) -> DataFrame:
        mixed_bits = make_batch_udf(fold_models.mixed_bits, "double")(
            F.when(needs_rescoring, F.col("row.text"))
        )
        return fold.where(is_recognized | (mixed_bits < F.col("limit")))

    return _apply_per_fold(second_pass, models, filter_fold).select("row.*")


def _train_out_of_fold_models(rows: DataFrame) -> list[LanguageModels]:
    """Train the models for each fold (``half``) on the other fold, which shares no texts with it.

    A language falls back to its in-fold tree only if it is missing from the other fold entirely.
    """
    first, second = (
        train_languages(rows.where(f"half = {n}").select("row.*")) for n in range(2)
    )
    trees_by_fold = first.trees | second.trees, second.trees | first.trees
    return [
        LanguageModels(first.order, dict(sorted(trees.items())))
        for trees in trees_by_fold
    ]


def _apply_per_fold(
    rows: DataFrame,
    models: list[LanguageModels],
    transform: Callable[[DataFrame, LanguageModels], DataFrame],
) -> DataFrame:
    """Transform each fold (``half``) in separate tasks, so a task needs only one set of models.

    A task covering both folds would need two Python workers, and executors keep every worker they
    start.
    """
    first, second = (
        transform(rows.where(f"half = {n}"), fold_models)
        for n, fold_models in enumerate(models)
    )
    return first.unionByName(second)


def _identify_out_of_fold(rows: DataFrame, models: list[LanguageModels]) -> DataFrame:
    docs = rows.select(
        "row", "half", "row.text", F.octet_length("row.text").alias("bytes")
    )
    return materialize(_apply_per_fold(docs, models, identify_language).drop("text"))


def _prediction_matches_label() -> Column:
    return F.col("lang_pred") == F.col("row.lang").cast("string")


def _bits_per_byte_threshold(
    predictions: DataFrame, savings_fraction: float, margin_bits: float
) -> Column:
    """Return the predicted language's baseline bits per byte plus a tolerance, capped at 8.

    The baseline is the upper quartile, which is robust both to a few mislabelled texts and to many
    highly compressible near-duplicates.
    """
    correct = (
        predictions.where(_prediction_matches_label())
        .select("lang_pred", "bytes", "bits_per_byte")
        .distinct()
    )
    # Rounding bounds the percentile's memory usage regardless of the number of texts.
    quartile = F.percentile(F.round("bits_per_byte", 2), 0.75)
    pairs = correct.groupBy("lang_pred").agg(quartile).collect()
    baseline_by_language = F.create_map(
        *(F.lit(value) for pair in pairs for value in pair)
    )
    baseline = baseline_by_language.cast("map<string, double>")[F.col("lang_pred")]
    threshold = (
        baseline
        + savings_fraction * (8 - baseline)
        + margin_bits * F.pow("bytes", -0.5)
    )
    return F.when(threshold > 8, 8.0).otherwise(threshold)


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _count_ngrams(
    texts: Texts, tags: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Count occurrences by n-gram and text tag, one window of bytes at a time.

    Yields ``(grams, tags, counts)``, sorted by n-gram. Each text is left-padded with 0xFF, a byte
    that never occurs in UTF-8.
    """
    for start in range(0, len(texts.data), _WINDOW_BYTES):
        size = min(_WINDOW_BYTES, len(texts.data) - start)
        chunk = texts.data[max(start - 7, 0) : start + size]
        padded = np.concatenate([np.zeros(size + 7 - len(chunk), np.uint8), chunk])
        keys = np.ndarray(size, ">i8", padded, strides=(1,)) & _low_bytes_mask(
            order + 1
        )
        for depth in range(order):
            positions = texts.offsets - start + depth
            keys[positions[(positions >= 0) & (positions < size)]] |= (
                _low_bytes_mask(order - depth) << 8 * depth + 8
            )
        keys <<= _TAG_BITS
        keys |= np.repeat(tags, np.diff(np.clip(texts.offsets, start, start + size)))
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        grams = (keys >> _TAG_BITS) & _low_bytes_mask(order + 1)
        yield grams, keys & ((1 << _TAG_BITS) - 1), np.diff(runs)
