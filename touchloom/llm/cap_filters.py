"""Spherical-cap filters from random product codes, after Becker, Ducas, Gama and Laarhoven (2016).

A filter is a direction, and a vector passes it if their inner product reaches a threshold. Similar
vectors tend to pass a common filter. Each direction concatenates one codeword per block of
coordinates, so the filters that a vector passes can be enumerated without testing the others.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from touchloom.llm.vectors import normalize_rows

SIGN_BITS = 128

# A vector may score poorly against all codewords of one code, but is unlikely to across many codes.
_NUM_CODES = 16
_MIN_WIDTH, _MAX_CODED_WIDTH = 32, 256
_MIN_CODEWORDS, _MAX_CODEWORDS = 16, 128
_TRIAL_PAIRS = 5000
_TRIALS_PER_BATCH = 500
_TRIAL_FILTERS = 16


@dataclass(frozen=True)
class CapFilters:
    """``codewords[code, block, word]`` are vectors in the input space. A filter sums one codeword
    per block of a code. A unit vector passes it if their inner product is at least ``height``.
    """

    codewords: np.ndarray
    height: float
    hyperplanes: np.ndarray
    max_flips: int

    @classmethod
    def design(
        cls, num_vectors: int, dim: int, cosine: float, recall: float, seed: int
    ) -> Self:
        """Build about as many filters as vectors, so that bucket sizes do not grow with the data.

        The cap height is calibrated so that a fraction ``recall`` of simulated pairs, all at
        exactly the given cosine, share a filter. The codes are random, so this holds for any data.
        """
        rng = np.random.default_rng(seed)
        dim = max(dim, _MIN_WIDTH)
        filters_per_code = max(num_vectors / _NUM_CODES, 1)
        num_blocks = max(2, math.ceil(math.log(filters_per_code, _MAX_CODEWORDS)))
        num_words = max(_MIN_CODEWORDS, math.ceil(filters_per_code ** (1 / num_blocks)))
        block_dim = min(dim, _MAX_CODED_WIDTH) // num_blocks
        axes = np.linalg.qr(rng.normal(size=(_NUM_CODES, dim, num_blocks * block_dim)))[
            0
        ].mT
        codewords = normalize_rows(
            rng.normal(size=(_NUM_CODES, num_blocks, num_words, block_dim))
        )
        p_flip = math.acos(cosine) / math.pi
        filters = cls(
            codewords=codewords
            @ axes.reshape(_NUM_CODES, num_blocks, -1, dim)
            / math.sqrt(num_blocks),
            height=math.nan,
            hyperplanes=rng.normal(size=(dim, SIGN_BITS)),
            max_flips=math.ceil(
                SIGN_BITS * p_flip + 4 * math.sqrt(SIGN_BITS * p_flip * (1 - p_flip))
            ),
        )
        trial_batches = range(0, _TRIAL_PAIRS, _TRIALS_PER_BATCH)
        heights = [filters._best_common_heights(rng, cosine) for _ in trial_batches]
        return replace(filters, height=np.quantile(heights, 1 - recall, method="lower"))

    @property
    def width(self) -> int:
        """The dimension of the input vectors."""
        return self.codewords.shape[-1]

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all filters that each unit vector passes, with per-vector offsets.

        Uses list decoding: a partial filter is extended by a codeword only if the best codewords of
        the remaining blocks can still bring its score up to ``height``, so no branch is a dead end.
        """
        scores = self._scores(unit_vectors)
        num_blocks, num_words = scores.shape[2:]
        max_scores = scores.max(axis=3)
        row, code = np.nonzero(max_scores.sum(axis=2) >= self.height)
        filter_ids = code
        prefix_scores = np.zeros(len(code))
        for block in range(num_blocks):
            totals = prefix_scores[:, None] + scores[row, code, block]
            min_total = self.height - max_scores[row, code, block + 1 :].sum(
                axis=1, keepdims=True
            )
            parent, word = np.nonzero(totals >= min_total)
            row, code = row[parent], code[parent]
            filter_ids = filter_ids[parent] * num_words + word
            prefix_scores = totals[parent, word]
        return filter_ids, np.searchsorted(row, np.arange(len(unit_vectors) + 1))

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return SimHash signatures, one bit per hyperplane. Similar vectors differ in few bits."""
        return np.packbits(unit_vectors @ self.hyperplanes > 0, axis=1).view(np.int64)

    def _scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        flat = unit_vectors @ self.codewords.reshape(-1, self.width).T
        return flat.reshape(len(unit_vectors), *self.codewords.shape[:-1])

    def _best_common_heights(
        self, rng: np.random.Generator, cosine: float
    ) -> np.ndarray:
        """Sample pairs at ``cosine`` and return a height at which each shares a top filter."""
        first, orthogonal = normalize_rows(
            rng.normal(size=(2, _TRIALS_PER_BATCH, self.width))
        )
        orthogonal = normalize_rows(
            orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        block_scores = np.moveaxis(
            np.stack([self._scores(first), self._scores(second)]), 3, 0
        )
        top_k = max(2, round(_TRIAL_FILTERS ** (1 / len(block_scores))))
        totals = np.zeros((*block_scores.shape[1:-1], 1))
        for scores in block_scores:
            top_idx = np.argpartition(-scores.sum(axis=0), top_k)[None, ..., :top_k]
            totals = (
                totals[..., None]
                + np.take_along_axis(scores, top_idx, axis=-1)[..., None, :]
            )
            totals = totals.reshape(*totals.shape[:-2], -1)
        return totals.min(axis=0).max(axis=(1, 2))
