"""Hidden Markov model algorithms, vectorized over batches of variable-length sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from touchloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


@dataclass(frozen=True)
class Lockstep:
    """Sequences packed in time-major order: all first elements, then all second ones, and so on.

    Each time step is sorted by descending sequence length, so the sequences that continue always
    form a prefix. ``sources`` holds each element's original index, and ``sequences`` holds the
    sequence indices in sorted order.
    """

    sources: np.ndarray
    steps: list[int]
    sequences: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> "Lockstep":
        """Build the packed layout for the sequences delimited by ``offsets``."""
        lengths = np.diff(offsets)
        sequences = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        steps = lengths_to_offsets(batch_sizes)
        sources = offsets[sequences][concat_ranges(0, batch_sizes)] + parent_indices(
            steps
        )
        return cls(sources, steps.tolist(), sequences)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``start[j]`` for initial state ``j``, ``transitions[i, j]`` for moving
    from state ``i`` to ``j``, and ``emissions[s, j]`` for emitting symbol ``s`` in state ``j``.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the exact log10 likelihood of each sequence with the scaled forward algorithm.

        Forward probabilities are normalized at every step to prevent underflow at any sequence
        length. The likelihood is the product of the scaling factors.
        """
        layout = Lockstep.of(offsets)
        symbols, scales = symbols[layout.sources], np.empty(len(symbols))
        ones = np.ones(len(self.start))
        forward = np.broadcast_to(self.start, (len(layout.sequences), len(ones)))
        for first, stop in pairwise(layout.steps):
            forward = forward[: stop - first] * self.emissions.take(
                symbols[first:stop], axis=0
            )
            scales[first:stop] = scale = forward @ ones
            forward = forward @ self.transitions / scale[:, None]
        return np.bincount(
            parent_indices(offsets)[layout.sources], np.log10(scales), len(offsets) - 1
        )

    def add_expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: "HiddenMarkovModel"
    ) -> None:
        """Run the Baum-Welch E-step, adding the expected counts to ``counts`` in place."""
        layout = Lockstep.of(offsets)
        symbols = symbols[layout.sources].astype(np.int64)
        steps = list(pairwise(layout.steps))
        ones = np.ones(len(self.start))
        evidence = self.emissions.take(symbols, axis=0)
        posterior = np.empty_like(evidence)
        forward = np.broadcast_to(self.start, (len(layout.sequences), len(ones)))
        for first, stop in steps:
            forward = forward[: stop - first]
            step_evidence = evidence[first:stop]
            step_evidence /= ((forward * step_evidence) @ ones)[:, None]
            forward = (
                np.multiply(forward, step_evidence, out=posterior[first:stop])
                @ self.transitions
            )

        # Backward pass: multiply the backward messages into ``evidence`` and smooth the posteriors.
        transition_weights = np.zeros_like(self.transitions)
        next_evidence = evidence[:0]
        for first, stop in reversed(steps):
            active = slice(first, first + len(next_evidence))
            transition_weights += posterior[active].T @ next_evidence
            backward = next_evidence @ self.transitions.T
            posterior[active] *= backward
            evidence[active] *= backward
            next_evidence = evidence[first:stop]

        counts.start[:] += posterior[: len(next_evidence)].sum(axis=0)
        counts.transitions[:] += transition_weights * self.transitions
        for state, weights in enumerate(posterior.T):
            counts.emissions[:, state] += np.bincount(
                symbols, weights, len(self.emissions)
            )


def viterbi(
    start: np.ndarray,
    transitions: np.ndarray,
    evidence: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Decode the most likely state path of each sequence; ties go to the lower state index.

    All probabilities are in log space. ``evidence`` holds the emission log probability of each
    element in each state.
    """
    layout = Lockstep.of(offsets)
    steps = list(pairwise(layout.steps))
    scores = evidence[layout.sources]
    incoming_scores = np.broadcast_to(start, (len(layout.sequences), len(start)))
    for first, stop in steps:
        scores[first:stop] += incoming_scores[: stop - first]
        incoming_scores = (scores[first:stop, :, None] + transitions).max(axis=1)

    states = np.empty(len(evidence), np.int64)
    next_states = np.empty(0, np.int64)
    for first, stop in reversed(steps):
        scores[first : first + len(next_states)] += transitions.T[next_states]
        states[layout.sources[first:stop]] = next_states = scores[first:stop].argmax(
            axis=1
        )
    return states


def best_path_scores(
    transitions: np.ndarray, evidence: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each sequence's best-path log probability for every pair of start and end states.

    An empty sequence has no path, so all of its scores are ``-inf``.
    """
    layout = Lockstep.of(offsets)
    evidence = evidence[layout.sources]
    scores = np.full((len(layout.sequences), *transitions.shape), -np.inf)
    incoming_scores = np.broadcast_to(
        np.where(np.eye(len(transitions)), 0, -np.inf), scores.shape
    )
    for first, stop in pairwise(layout.steps):
        step_scores = incoming_scores[: stop - first] + evidence[first:stop, None]
        scores[layout.sequences[: stop - first]] = step_scores
        incoming_scores = (step_scores[..., None] + transitions).max(axis=2)
    return scores
