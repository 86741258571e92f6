"""Task-level kernels for MinHash deduplication: sketching, candidate generation and verification.

Standard LSH banding needs independent minhashes for every hash table. Tensored banding computes
``m`` half-bands (*halves*) and uses each pair of them as a table key, so ``m (m - 1) / 2`` tables
need only about the square root of the usual number of hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from touchloom.llm.arrays import (
    bounded_spans,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    splitmix64,
    sort_lists,
    to_blobs,
    to_list_array,
)
from touchloom.llm.texts import Texts, to_struct_array

SKETCH_SCHEMA = "size long, fingerprint binary, halves array<long>, parity binary"
SHINGLE_SET_SCHEMA = "size long, fingerprint binary, shingles array<long>"
CANDIDATE_SCHEMA = (
    "bucket long, tile long, id long, component long, partners array<long>"
)
EDGE_SCHEMA = "a long, b long"

_PARITY_BITS = 10
_SKETCH_BYTES_PER_BATCH = 1 << 19
_ROWS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class TensoredBanding:
    """LSH for sets of ``width``-word shingles with a Jaccard similarity of at least ``threshold``.

    The number of half-bands is chosen so that the false negative rate at the threshold is at most
    ``max_miss``. The rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    hashes_per_half: int = 4
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.max_miss > 0):
            raise ValueError("threshold must lie in (0, 1], and max_miss above 0")

    @property
    def halves(self) -> int:
        """The number of half-bands. A pair is missed if fewer than two of them match."""
        p_match = self.threshold**self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - p_match + m * p_match) * (1 - p_match) ** (m - 1) <= self.max_miss
        )

    def reaches(self, intersection, union):
        """Check whether ``intersection / union >= threshold``, for integer arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator

    def shingle_sets(self, column: pa.Array) -> Iterator[pa.Array]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        for texts in Texts.of(column).slices():
            shingles, offsets = self._sets(texts)
            yield to_struct_array(
                **_fingerprint_sets(shingles, offsets),
                shingles=to_list_array(shingles, offsets),
            )

    def sketches(self, column: pa.Array) -> Iterator[pa.Array]:
        """Yield each text's half-band hashes and the parity of its shingle count per hash range."""
        shape = (self.halves, self.hashes_per_half)
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**32, shape, np.uint32) | 1
        )
        for texts in Texts.of(column).slices(_SKETCH_BYTES_PER_BATCH):
            shingles, offsets = self._sets(texts)
            hashes32, halves = shingles.astype(np.uint32), []
            for half_idx, half_multipliers in enumerate(multipliers):
                half = np.full(len(texts), half_idx << 32, np.uint64)
                for multiplier in half_multipliers:
                    half = splitmix64(
                        half + reduce_lists(np.minimum, hashes32 * multiplier, offsets)
                    )
                halves.append(half.view(np.int64))
            bins = (
                parent_indices(offsets) << _PARITY_BITS
                | shingles >> 32 & (1 << _PARITY_BITS) - 1
            )
            parity = (
                np.bincount(bins, minlength=len(texts) << _PARITY_BITS).astype(np.uint8)
                & 1
            )
            yield to_struct_array(
                **_fingerprint_sets(shingles, offsets),
                halves=to_list_array(np.column_stack(halves)),
                parity=to_blobs(np.packbits(parity).reshape(len(texts), -1)),
            )

    def propose(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the rows in candidate pairs. One row per pair lists the other in ``partners``."""
        for start, stop in bounded_spans(tile_offsets, _ROWS_PER_BATCH):
            rows = batch[tile_offsets[start] : tile_offsets[stop]]
            pairs = self._candidates(
                rows, parent_indices(tile_offsets[start : stop + 1])
            )
            left, right = np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1)
            order = np.argsort(left)
            candidate_idx = np.union1d(left, right)
            offsets = np.searchsorted(left[order], np.append(candidate_idx, len(rows)))
            partners = to_list_array(rows["id"].take(right[order]), offsets)
            candidates = rows.select(["bucket", "tile", "id", "component"]).take(
                candidate_idx
            )
            yield candidates.append_column("partners", partners)

    def confirm(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Verify pairs by exact Jaccard similarity, skipping those already connected in the tile.

        Each tile emits at most one edge per row, between the row's component and the smallest
        component it was merged with.
        """
        shingles, set_offsets = from_list_array(batch["shingles"])
        partners, partner_offsets = from_list_array(batch["partners"])
        ids = batch["id"].to_numpy()
        components = batch["component"].to_numpy()
        sizes = np.diff(set_offsets)
        labels = components.copy()
        for start, stop in pairwise(tile_offsets.tolist()):
            by_id = start + np.argsort(ids[start:stop])
            tile_labels = labels[start:stop]
            for row in start + np.flatnonzero(
                np.diff(partner_offsets[start : stop + 1])
            ):
                candidates = by_id[
                    np.searchsorted(
                        ids[by_id],
                        partners[partner_offsets[row] : partner_offsets[row + 1]],
                    )
                ]
                candidates = candidates[labels[candidates] != labels[row]]
                row_set = shingles[set_offsets[row] : set_offsets[row + 1]]
                candidate_sets = shingles[
                    concat_ranges(set_offsets[candidates], sizes[candidates])
                ]
                is_shared = (
                    row_set.take(np.searchsorted(row_set, candidate_sets), mode="clip")
                    == candidate_sets
                )
                overlap = reduce_lists(
                    np.add, is_shared, lengths_to_offsets(sizes[candidates])
                )
                matches = candidates[
                    self.reaches(overlap, len(row_set) + sizes[candidates] - overlap)
                ]
                merged_labels = labels[np.append(matches, row)]
                tile_labels[np.isin(tile_labels, merged_labels)] = merged_labels.min()
        changed = labels != components
        yield pa.record_batch({"a": labels[changed], "b": components[changed]})

    def _sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = texts.words().shingles(self.width)
        shingles = shingles.view(np.int64)
        is_first = sort_lists(shingles, offsets)
        return shingles[is_first], lengths_to_offsets(
            reduce_lists(np.add, is_first, offsets)
        )

    def _candidates(
        self, rows: pa.RecordBatch, tile_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield pairs that include a probe, span different components and share a table key.

        All rows of a tile match on one half-band, and each later half-band completes a key. A pair
        is emitted only for the first table it collides in. Pairs that cannot reach the threshold
        are pruned: the size difference and the Hamming distance between parity bitmaps are both
        lower bounds on the size of the symmetric difference.
        """
        component, size, slot, side, probe = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("component", "size", "slot", "side", "probe")
        )
        halves = from_list_array(rows["halves"])[0].reshape(len(rows), -1)
        parity = from_binary_array(rows["parity"], np.uint64)[0].reshape(len(rows), -1)
        for half_idx in range(1, halves.shape[1]):
            row_idx = np.flatnonzero(slot < half_idx)
            row_idx = row_idx[
                np.lexsort(
                    (~probe[row_idx], halves[row_idx, half_idx], tile_idx[row_idx])
                )
            ]
            key_offsets = run_offsets(tile_idx[row_idx], halves[row_idx, half_idx])
            next_pos = np.arange(1, len(row_idx) + 1)
            pair_counts = (
                np.repeat(key_offsets[1:], np.diff(key_offsets)) - next_pos
            ) * probe[row_idx]
            for start, stop in bounded_spans(
                lengths_to_offsets(pair_counts), _PAIRS_PER_BATCH
            ):
                a = np.repeat(row_idx[start:stop], pair_counts[start:stop])
                b = row_idx[
                    concat_ranges(next_pos[start:stop], pair_counts[start:stop])
                ]
                is_eligible = (side[a] == -side[b]) & (component[a] != component[b])
                a, b = a[is_eligible], b[is_eligible]
                is_first_collision = (halves[a, :half_idx] == halves[b, :half_idx]).sum(
                    axis=1
                ) == 1
                a = a[is_first_collision]
                b = b[is_first_collision]
                hamming = np.bitwise_count(parity[a] ^ parity[b]).sum(
                    axis=1, dtype=np.int64
                )
                min_diff = np.maximum(hamming, abs(size[a] - size[b]))
                size_sum = size[a] + size[b]
                yield np.stack([a, b])[
                    :, self.reaches(size_sum - min_diff, size_sum + min_diff)
                ]


def _fingerprint_sets(
    shingles: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return the size and 128-bit fingerprint of each shingle set."""
    hashes = shingles.view(np.uint64)
    sums = [
        reduce_lists(np.add, values, offsets) for values in (hashes, splitmix64(hashes))
    ]
    return {"size": np.diff(offsets), "fingerprint": to_blobs(np.column_stack(sums))}
