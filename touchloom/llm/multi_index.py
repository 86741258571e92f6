"""An inverted multi-index, based on Babenko and Lempitsky (2012).

The two halves of a vector are quantized separately, so two small codebooks give a fine grid of
*cells*. Entries are ordered by cell and partitioned into *shards* of bounded size.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import lengths_to_offsets, reduce_lists
from touchloom.llm.distribute import bounded_sample, materialize
from touchloom.llm.texts import make_batch_udf
from touchloom.llm.vectors import clean_vectors, materialize_vectors, to_matrix

_KMEANS_ITERATIONS = 12
_VECTORS_PER_BATCH = 4096


@dataclass(frozen=True)
class CentroidGrid:
    """Codebooks for both halves. Cell ``i * len(second) + j`` pairs centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending distance (negated inner product, summed over both halves).

        Each half's centroids are sorted, and a heap holds only the next cell of each active row,
        so the first ``n`` cells cost ``O(n log n)`` regardless of grid size.
        """
        first_half, second_half = np.hsplit(query, [self.first.shape[1]])
        rows = sorted(zip((-self.first @ first_half).tolist(), range(len(self.first))))
        columns = sorted(
            zip((-self.second @ second_half).tolist(), range(len(self.second)))
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i][1] * len(columns) + columns[j][1]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (rows[i][0] + columns[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (rows[i + 1][0] + columns[0][0], i + 1, 0))


@dataclass(frozen=True)
class ShardLayout:
    """Maps cells to shards. Cell ``c`` occupies positions ``starts[c]:starts[c + 1]``. A shard is
    a range of ``shard_rows`` positions, so a hot cell is split across several shards.
    """

    grid: CentroidGrid
    starts: np.ndarray
    shard_rows: int


@dataclass(frozen=True)
class MultiIndex:
    """A shard layout and its ``entries(shard, cell, id, vector)`` DataFrame."""

    layout: ShardLayout
    entries: DataFrame


def build_index(
    embeddings: DataFrame,
    cell_rows: int = 32,
    max_centroids: int = 1024,
    max_sample: int = 50_000,
    shard_rows: int = 8192,
) -> MultiIndex:
    """Index all valid vectors in a grid with about ``cell_rows`` vectors per cell.

    Each half has at most ``max_centroids`` centroids, which bounds the cell table each task holds.
    Centroids are fitted by k-means on up to ``max_sample`` vectors with the lowest id hashes.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, shorter vectors are zero-padded, and other
    columns are ignored. Input with no valid vectors produces an empty index.
    """
    vectors, num_vectors, width = materialize_vectors(
        clean_vectors(embeddings).filter("vector IS NOT NULL")
    )
    sample = bounded_sample(vectors, "id", max_sample, num_vectors).toArrow()["vector"]
    sample = (
        to_matrix(sample.combine_chunks(), max(width, 2))
        if num_vectors
        else np.zeros((1, 2))
    )
    num_centroids = min(max(math.isqrt(num_vectors // cell_rows), 1), max_centroids)
    grid = CentroidGrid(
        *(_k_means(half, num_centroids) for half in np.array_split(sample, 2, axis=1))
    )

    def quantize(column: pa.Array) -> Iterator[pa.Array]:
        yield pa.array(grid.cells_of(to_matrix(column, grid.width)))

    entries = materialize(
        vectors.withColumn("cell", make_batch_udf(quantize, "long")("vector"))
    )
    cell_stats = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(grid.first) * len(grid.second), np.int64)
    cell_sizes[cell_stats["cell"].to_numpy()] = cell_stats["count"].to_numpy()
    starts = lengths_to_offsets(cell_sizes)
    cell_stats = cell_stats.append_column(
        "start", pa.array(starts[cell_stats["cell"].to_numpy()])
    )
    entries = entries.join(
        F.broadcast(embeddings.sparkSession.createDataFrame(cell_stats)), "cell"
    )
    shard = F.expr(f"(start + pmod(xxhash64(id), count)) DIV {shard_rows}").alias(
        "shard"
    )
    entries = entries.select(shard, "cell", "id", "vector")
    return MultiIndex(ShardLayout(grid, starts, shard_rows), entries)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(
        points, range(_VECTORS_PER_BATCH, len(points), _VECTORS_PER_BATCH)
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first distinct points. Assumes shuffled input."""
    distinct_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[distinct_indices[:num_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = reduce_lists(
            np.add,
            points[np.argsort(assignments, kind="stable")],
            lengths_to_offsets(sizes),
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
