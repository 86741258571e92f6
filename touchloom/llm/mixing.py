"""Resample a corpus to target domain weights using soft domain membership.

A classifier gives each document a probability for every domain. A document sampled at rate ``r``
adds ``r * tokens * probability`` to each domain's expected token count, and the rates are fitted
so that these totals meet the targets. Tokens are words delimited by ASCII whitespace.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import reduce_lists, softmax, to_list_array
from touchloom.llm.distribute import (
    hash_uniform,
    materialize,
    sum_over_batches,
    uniform_draw,
)
from touchloom.llm.texts import (
    Texts,
    Words,
    make_batch_udf,
    to_struct_array,
    with_struct_fields,
)

MAX_DOMAINS = 128

_MEMBERSHIP_SCHEMA = "n_tokens long, membership array<double>"
_RIDGE = 1e-6


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words.

    Naive Bayes is overconfident because it assumes words are independent, so each text is weighted
    as at most ``evidence`` words. This keeps memberships soft for mixed or ambiguous texts.
    """

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    evidence: float

    def memberships(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and its row of domain probabilities."""
        words = texts.words()
        token_counts = np.diff(words.offsets)
        buckets = _hash_buckets(words, self.log_likelihoods.shape[1])
        scores = np.zeros((len(texts), len(self.domains)))
        for domain_idx, weights in enumerate(self.log_likelihoods):
            scores[:, domain_idx] = reduce_lists(
                np.add, weights[buckets], words.offsets
            )
        discount = self.evidence / np.maximum(token_counts, self.evidence)
        return token_counts, softmax(self.log_priors + scores * discount[:, None])


@dataclass(frozen=True)
class RatePath:
    """Projected gradient descent steps, each a momentum coefficient and a per-domain update.

    A document's gradient step is its membership times the update, so any task can replay the steps
    for its own documents. This avoids rewriting a rate table between steps or recovering it after
    a failure.
    """

    initial: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, memberships: np.ndarray) -> np.ndarray:
        """Replay all steps and return each document's final sampling rate."""
        rates = prev_rates = np.full(len(memberships), min(self.initial, self.max_rate))
        for momentum, update in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) + memberships @ update
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain."""

    classifier: DomainClassifier
    path: RatePath
    available: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]


def train_domains(
    labelled: DataFrame, num_buckets: int = 1 << 16, evidence: float = 16
) -> DomainClassifier:
    """Train a domain classifier on every row of a DataFrame with ``text`` and ``domain`` columns.

    Rows with a null domain are ignored, null text is treated as empty, and rows are not
    deduplicated. The model has ``num_buckets`` weights for each of up to ``MAX_DOMAINS`` domains.
    """
    labelled = labelled.select("text", F.col("domain").cast("string")).filter(
        "domain IS NOT NULL"
    )
    domains = hash_uniform(labelled, "domain", MAX_DOMAINS)
    width = num_buckets + 1

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        domain_indices = pc.index_in(batch["domain"], pa.array(domains, pa.string()))
        row_offsets = domain_indices.to_numpy().astype(np.int64) * width
        np.add.at(acc, row_offsets + num_buckets, 1.0)
        for texts in Texts.of(batch["text"]).slices():
            words = texts.words()
            slice_offsets = row_offsets[: len(texts)]
            row_offsets = row_offsets[len(texts) :]
            flat_indices = np.repeat(
                slice_offsets, np.diff(words.offsets)
            ) + _hash_buckets(words, num_buckets)
            np.add.at(acc, flat_indices, 1.0)

    counts = sum_over_batches(labelled, len(domains) * width, accumulate).reshape(
        -1, width
    )
    doc_counts = counts[:, -1]
    word_counts = counts[:, :-1]
    # Smooth towards the corpus distribution so that unseen words favour no domain.
    corpus_probs = (word_counts.sum(axis=0) + 1) / (word_counts.sum() + num_buckets)
    word_probs = (
        0.9 * word_counts / np.maximum(word_counts.sum(axis=1, keepdims=True), 1)
        + 0.1 * corpus_probs
    )
    return DomainClassifier(domains, np.log(doc_counts), np.log(word_probs), evidence)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    temperature: float = 2.0,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` to meet per-domain token targets on average.

    The targets split ``total_tokens`` in proportion to ``weights``; unlisted domains get zero.
    ``weights`` defaults to the corpus proportions raised to the power ``1 / temperature``.
    ``total_tokens`` defaults to the corpus size, capped so that no domain needs an average rate
    above ``max_rate``.

    Gradient descent starts from uniform rates and minimizes the squared error against the targets,
    whitened by the domain overlap matrix. Each step is one pass over all document memberships and
    returns one total per domain. It stops when the error, or its change, is within ``tolerance``
    relative to ``total_tokens``. Infeasible targets yield the closest achievable totals: compare
    ``expected`` with ``wanted``. With no domains or tokens, every rate is ``min(1, max_rate)``.
    """
    domains = classifier.domains
    num_domains = len(classifier.domains)

    def classify(column: pa.Array) -> Iterator[pa.Array]:
        for token_counts, memberships in map(
            classifier.memberships, Texts.of(column).slices()
        ):
            yield to_struct_array(
                n_tokens=token_counts, membership=to_list_array(memberships)
            )

    classified = docs.select(
        make_batch_udf(classify, _MEMBERSHIP_SCHEMA)("text").alias("own")
    )
    membership_df = materialize(classified.select("own.*"))
    overlap = _domain_overlap(membership_df, num_domains)
    available = overlap.sum(axis=1)
    if not available.any():
        zero_counts = dict.fromkeys(domains, 0.0)
        return Mixture(
            classifier, RatePath(1.0, max_rate), zero_counts, zero_counts, zero_counts
        )

    proportions = (
        available ** (1 / temperature)
        if weights is None
        else _domain_proportions(weights, domains)
    )
    proportions = proportions / proportions.sum()
    if total_tokens is None:
        max_tokens = (
            max_rate * (available[proportions > 0] / proportions[proportions > 0]).min()
        )
        total_tokens = min(available.sum(), max_tokens)
    targets = proportions * total_tokens
    path = RatePath(total_tokens / available.sum(), max_rate)

    # Whitening makes the gradient's Lipschitz constant 1, so a step size of 1 is safe.
    whitening = np.linalg.inv(overlap + _RIDGE * np.diag(available + 1))
    totals = prev_totals = available * min(path.initial, max_rate)
    for step in range(max_steps):
        momentum = max(step - 1, 0) / (step + 2)
        update = whitening @ (targets - totals - momentum * (totals - prev_totals))
        path = replace(path, steps=(*path.steps, (momentum, update)))
        totals, prev_totals = _expected_tokens(membership_df, path, num_domains), totals
        max_error = abs(totals - targets).max()
        max_change = abs(totals - prev_totals).max()
        if min(max_error, 10 * max_change) <= tolerance * total_tokens:
            break
    domain_totals = (
        dict(zip(domains, counts.tolist())) for counts in (available, targets, totals)
    )
    return Mixture(classifier, path, *domain_totals)


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, per-domain ``membership``, ``rate`` and ``copies``, without a shuffle.

    ``copies`` is the rate after unbiased stochastic rounding. It is a deterministic function of
    ``doc_id``, ``text`` and ``seed``, even with nulls, so retries and duplicate rows get the same
    result. Null or empty text has zero tokens and the classifier's prior as its membership. No rows
    are dropped. Existing columns with the output names are overwritten; others pass through.
    """
    classifier = mixture.classifier
    path = mixture.path

    def compute_rates(column: pa.Array) -> Iterator[pa.Array]:
        for token_counts, memberships in map(
            classifier.memberships, Texts.of(column).slices()
        ):
            rates = path.rates(memberships).astype(np.float64)
            yield to_struct_array(
                n_tokens=token_counts, membership=to_list_array(memberships), rate=rates
            )

    rates_df = with_struct_fields(
        docs,
        make_batch_udf(compute_rates, f"{_MEMBERSHIP_SCHEMA}, rate double")("text"),
    )
    random_offset = uniform_draw("doc_id", "text", F.lit(seed))
    domain_names = F.lit(classifier.domains).cast("array<string>")
    membership = F.map_from_arrays(domain_names, "membership")
    return rates_df.withColumns(
        {"membership": membership, "copies": F.floor(F.col("rate") + random_offset)}
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged ``copies`` times (see :func:`assign_rates`)."""
    rates_df = assign_rates(
        docs.select("doc_id", "text", F.struct("*").alias("row")), mixture, seed
    )
    return rates_df.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _hash_buckets(words: Words, num_buckets: int) -> np.ndarray:
    return ((words.hashes >> 32) * num_buckets >> 32).view(np.int64)


def _domain_proportions(weights: Mapping[str, float], domains: list[str]) -> np.ndarray:
    if unknown := sorted(set(weights) - set(domains)):
        raise ValueError(f"The classifier does not know the domains {unknown}")
    proportions = np.array([weights.get(domain, 0) for domain in domains], np.float64)
    if (proportions < 0).any() or not 0 < proportions.sum() < np.inf:
        raise ValueError("Weights must be finite, not negative and not all zero")
    return proportions


def _unpack_memberships(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    memberships = batch["membership"].flatten().to_numpy().reshape(len(batch), -1)
    return batch["n_tokens"].to_numpy(), memberships


def _domain_overlap(membership_df: DataFrame, num_domains: int) -> np.ndarray:
    """Compute the pairwise token overlap of domains. Each row sums to its domain's token count."""

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        token_counts, memberships = _unpack_memberships(batch)
        acc += ((memberships.T * token_counts) @ memberships).ravel()

    return sum_over_batches(
        membership_df, num_domains * num_domains, accumulate
    ).reshape(num_domains, num_domains)


def _expected_tokens(
    membership_df: DataFrame, path: RatePath, num_domains: int
) -> np.ndarray:
    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        token_counts, memberships = _unpack_memberships(batch)
        acc += (token_counts * path.rates(memberships)) @ memberships

    return sum_over_batches(membership_df, num_domains, accumulate)
