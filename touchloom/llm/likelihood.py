"""Text scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
Tokens are identified by 64-bit hashes. Every token is counted, but no task holds the full
vocabulary: frequent words have their own emission probabilities, while the rest share one *rare*
symbol and are weighted within it by counts looked up through a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import (
    bounded_spans,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    to_blobs,
    to_list_array,
)
from touchloom.llm.distribute import materialize, sum_over_batches
from touchloom.llm.markov import HiddenMarkovModel
from touchloom.llm.texts import Texts, make_batch_udf, to_struct_array

RARE, END, _FIRST_WORD = 0, 1, 2

_TRAINING_TOKENS_PER_BATCH = 1 << 17
_SCORING_BYTES_PER_BATCH = 8 << 20
_INITIAL_SELF_TRANSITION_PROB = 0.98
_INITIAL_SPREAD = 1.0
_PRIOR_TOKENS = 0.5


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words by descending count. The first ``emitted`` have their own symbols."""

    words: pd.Index
    counts: np.ndarray
    emitted: int

    def ranks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word ranks (-1 if not in the lexicon), text offsets, and unlisted word hashes."""
        ranks, lengths, unlisted_hashes = [], [], []
        for words in map(Texts.words, texts.slices()):
            hashes = words.hashes.view(np.int64)
            ranks.append(self.words.get_indexer(hashes).astype(np.int32))
            lengths.append(np.diff(words.offsets))
            unlisted_hashes.append(hashes[ranks[-1] < 0])
        return (
            np.concatenate(ranks),
            lengths_to_offsets(np.concatenate(lengths)),
            np.concatenate(unlisted_hashes),
        )

    def symbols(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map ranks to symbols, append ``END`` to each text, and return the symbols and offsets."""
        symbols = np.where(
            (ranks < 0) | (ranks >= self.emitted), RARE, ranks + _FIRST_WORD
        )
        return np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only ``word_counts(word, n)``, the full vocabulary, is unbounded in size.

    ``tokens`` and ``distinct_tokens`` include the end token, which occurs ``texts`` times.
    """

    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    chain: HiddenMarkovModel
    rare_weight: float


def train_language_model(
    docs: DataFrame,
    n_states: int = 8,
    iterations: int = 4,
    emitted_words: int = 65_000,
    listed_words: int = 1_000_000,
    span: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in ``text`` and run ``iterations`` of Baum-Welch over the full corpus.

    Tasks hold the counts of up to ``listed_words`` words, purely to avoid joining on those words,
    and the emission probabilities of up to ``emitted_words``. Training splits each text into chunks
    of ``span`` tokens, so memory usage is independent of text length. Null texts are treated as
    empty, rows are not deduplicated, and empty input gives a model with an empty vocabulary.
    """
    texts = docs.select("text")
    batch_counts = texts.mapInArrow(_count_words, "word long, n long")
    word_counts = materialize(batch_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Select lexicon words by narrow log-frequency bands, of which there are only a few hundred.
    band = F.when(F.col("word").isNotNull(), F.floor(8 * F.log2("n"))).alias("band")
    histogram = word_counts.groupBy(band).agg(F.count("*"), F.sum("n")).collect()
    n_texts = sum(n_tokens for band_id, _, n_tokens in histogram if band_id is None)
    n_distinct, n_tokens = (sum(row[column] for row in histogram) for column in (1, 2))
    sizes = {
        band_id: n_words for band_id, n_words, _ in histogram if band_id is not None
    }
    top_bands = [
        cutoff
        for cutoff in sizes
        if sum(sizes[b] for b in sizes if b >= cutoff) <= listed_words
    ]
    top_words = word_counts.where(band.isin(top_bands)).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    n_emitted = min(emitted_words, len(top_words))
    lexicon = Lexicon(
        pd.Index(top_words["word"].to_numpy()), top_words["n"].to_numpy(), n_emitted
    )

    # Add-one smoothing; the rare symbol gets one extra pseudocount for all unseen words.
    weights = np.concatenate([[0.0, n_texts + 1], lexicon.counts[:n_emitted] + 1])
    weights[RARE] = max(n_tokens + n_distinct + 1 - weights.sum(), 1)

    def encode_texts(column: pa.Array) -> Iterator[pa.Array]:
        for chunk in Texts.of(column).slices():
            yield to_blobs(*lexicon.symbols(*lexicon.ranks(chunk)[:2]))

    sequences = materialize(
        texts.select(make_batch_udf(encode_texts, "binary")("text").alias("symbols"))
    )
    hmm = _init_hmm(weights, n_states, seed)
    for _ in range(iterations):
        hmm = _maximization_step(_expectation_step(sequences, hmm, span), weights)
    return LanguageModel(
        word_counts, n_texts, n_tokens, n_distinct, lexicon, hmm, weights[RARE]
    )


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text, returning ``doc_id, n_tokens, n_known, base_score, score, perplexity``.

    ``score`` is the exact log10 probability of the text, marginalized over all state paths.
    ``base_score`` is its log10 probability under an add-one unigram model, and ``n_known`` counts
    the tokens seen in training. A null text is treated as empty, so it has only the end token. Each
    input row produces one output row, even with null or duplicate ids. Other columns are ignored.
    """
    lexicon, hmm = model.lexicon, model.chain

    def score_batch(column: pa.Array) -> Iterator[pa.Array]:
        log_counts = np.append(np.log10(lexicon.counts + 1), 0)
        for texts in Texts.of(column).slices(_SCORING_BYTES_PER_BATCH):
            ranks, offsets, unlisted_hashes = lexicon.ranks(texts)
            is_rare = (ranks < 0) | (ranks >= lexicon.emitted)
            token_log_counts = log_counts[ranks]
            yield to_struct_array(
                words=np.diff(offsets),
                rare_words=reduce_lists(np.add, is_rare, offsets),
                logs=reduce_lists(np.add, token_log_counts, offsets),
                rare_logs=reduce_lists(np.add, token_log_counts * is_rare, offsets),
                chain=hmm.log10_likelihoods(*lexicon.symbols(ranks, offsets)),
                unlisted=to_list_array(
                    unlisted_hashes,
                    lengths_to_offsets(reduce_lists(np.add, ranks < 0, offsets)),
                ),
            )

    score_udf = make_batch_udf(
        score_batch,
        "words long, rare_words long, logs double, rare_logs double, chain double,"
        " unlisted array<long>",
    )
    scored = docs.select("doc_id", score_udf("text").alias("parts"))
    scored = materialize(
        scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "parts.*")
    )
    unlisted_stats = (
        scored.select("row", F.explode("unlisted").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("joined_words"),
            F.expr("sum(log10(n + 1))").alias("joined_logs"),
        )
    )
    n_tokens = F.col("words") + 1
    joined_logs = F.zeroifnull("joined_logs")
    n_known = F.col("words") - F.size("unlisted") + F.zeroifnull("joined_words")
    log_normalizer = float(np.log10(model.tokens + model.distinct_tokens + 1))
    log_end = float(np.log10(model.texts + 1))
    log_rare = float(np.log10(model.rare_weight))
    log_prob = (
        F.col("chain")
        + F.col("rare_logs")
        + joined_logs
        - F.col("rare_words") * log_rare
    )
    return scored.join(unlisted_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_known + int(model.texts > 0)).alias("n_known"),
        (F.col("logs") + joined_logs + log_end - n_tokens * log_normalizer).alias(
            "base_score"
        ),
        log_prob.alias("score"),
        F.pow(10, -log_prob / n_tokens).alias("perplexity"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each batch. The end token is represented by a null word."""
    for batch in batches:
        hashes = np.concatenate(
            [chunk.words().hashes for chunk in Texts.of(batch["text"]).slices()]
        )
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(batch)]})


def _init_hmm(weights: np.ndarray, n_states: int, seed: int) -> HiddenMarkovModel:
    """Initialize a sticky HMM with randomized emissions, so topics separate in a few iterations."""
    noise = np.random.default_rng(seed).lognormal(
        0, _INITIAL_SPREAD, (len(weights), n_states)
    )
    emissions = weights[:, None] * noise / noise.sum(axis=1, keepdims=True)
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    return HiddenMarkovModel(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(0)
    )


def _expectation_step(
    sequences: DataFrame, hmm: HiddenMarkovModel, span: int
) -> HiddenMarkovModel:
    """Compute the expected counts for all parameters, summed across partitions."""
    n_states = len(hmm.start)

    def view_as_counts(flat: np.ndarray) -> HiddenMarkovModel:
        rows = flat.reshape(n_states, -1).T
        return HiddenMarkovModel(rows[0], rows[1 : n_states + 1], rows[n_states + 1 :])

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        symbols, offsets = from_binary_array(batch["symbols"], np.int32)
        n_chunks = -(-np.diff(offsets) // span)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], n_chunks) + span * concat_ranges(0, n_chunks),
            len(symbols),
        )
        for first, stop in bounded_spans(chunk_offsets, _TRAINING_TOKENS_PER_BATCH):
            bounds = chunk_offsets[first : stop + 1]
            hmm.add_expected_counts(
                symbols[bounds[0] : bounds[-1]], bounds - bounds[0], view_as_counts(acc)
            )

    n_params = n_states * (1 + n_states + len(hmm.emissions))
    return view_as_counts(
        sum_over_batches(sequences, n_params, accumulate, sent_as=np.float32)
    )


def _maximization_step(
    counts: HiddenMarkovModel, weights: np.ndarray
) -> HiddenMarkovModel:
    """Re-estimate probabilities from expected counts, smoothed so no text has zero probability.

    Each symbol's add-one weight is split across states in proportion to its expected counts, with
    slight shrinkage towards the overall state distribution.
    """
    start = counts.start + 1
    transitions = counts.transitions + 1 / len(counts.start)
    state_totals = counts.emissions.sum(axis=0) + 1
    smoothed = counts.emissions + _PRIOR_TOKENS * state_totals / state_totals.sum()
    emissions = np.ascontiguousarray(
        weights[:, None] * smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return HiddenMarkovModel(
        start / start.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )
