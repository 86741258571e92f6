"""Maximum inner product search over an inverted multi-index.

Each query probes cells in order until it reaches its candidate budget, and is routed to the shards
that hold those cells. Within a shard, each block of queries reranks its candidates using the
original vectors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from touchloom.llm.distribute import map_groups, materialize
from touchloom.llm.multi_index import ShardLayout, MultiIndex
from touchloom.llm.vectors import clean_vectors, to_matrix
from touchloom.operators.lookup import LookupTable

_PROBE_SCHEMA = "shard long, id long, vector array<double>, cells array<int>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell long"
_QUERIES_PER_BATCH = 128
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchBudget:
    """The number of ``entries`` to scan per query, and the ``recall`` measured on sample queries."""

    entries: int
    recall: float


def calibrate(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    max_queries: int = 256,
) -> SearchBudget:
    """Find the smallest search budget that achieves ``recall`` on the ``k`` nearest neighbours.

    Ground truth is computed by brute force over all entries, for up to ``max_queries`` queries with
    the lowest id hashes. Clustered data needs only a small fraction of the index scanned, while
    unstructured data needs much more.
    """
    grid = index.layout.grid
    sample = (
        _filter_valid_queries(queries)
        .orderBy(F.xxhash64("id", F.lit(1)), "id")
        .limit(max_queries)
        .toArrow()
    )
    query_ids = sample["id"].to_numpy()
    vectors = to_matrix(sample["vector"].combine_chunks(), grid.width)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _Shard(batch, grid.width)
            yield shard.best(query_ids, vectors, vectors @ shard.vectors.T, k)

    ground_truth = _top_k(index.entries.mapInArrow(scan, _MATCH_SCHEMA), k).toArrow()
    if not len(ground_truth):
        return SearchBudget(1, 1.0)
    match_query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    target_cells = (
        cells[match_query_ids == query_id].tolist() for query_id in query_ids
    )
    depths = np.concatenate(
        list(map(partial(_entries_before, index.layout), vectors, target_cells))
    )
    entries = int(np.quantile(depths, recall, method="higher")) + 1
    return SearchBudget(entries, float((depths < entries).mean()))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    entries: int,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, using a budget of ``entries`` candidates.

    The output columns are ``query_id, rank, vec_id, score``, where ``score`` is the
    double-precision inner product of the original vectors. Ties are broken by the smaller id, and
    self-matches are excluded by id. A query gets fewer than ``k`` rows only if the index is too
    small. Queries have the same schema and validation as the indexed embeddings. Each task handles
    one shard and about ``block_queries`` queries, regardless of how many are routed to that shard.
    """
    route = partial(_route_queries, index.layout, max(entries, k + 1))
    probes = materialize(
        _filter_valid_queries(queries).mapInArrow(route, _PROBE_SCHEMA)
    )
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    shard_lookup = LookupTable(block_counts, ["shard"])
    probes = shard_lookup.join(probes).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated_entries = shard_lookup.join(index.entries, "inner").withColumn(
        "block", block_ids
    )
    combined = replicated_entries.unionByName(probes, allowMissingColumns=True).drop(
        "blocks"
    )
    rerank = partial(_rerank, index.layout.grid.width, k)
    matches = map_groups(combined, ["shard", "block"], rerank, _MATCH_SCHEMA)
    return _top_k(matches, k).select("query_id", "rank", "vec_id", "score")


class _Shard:
    """In-memory index entries, sorted by cell."""

    def __init__(self, entries: pa.RecordBatch, width: int):
        entries = entries.sort_by("cell")
        self.ids = entries["id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = to_matrix(entries["vector"], width)

    def visited_scores(self, queries: np.ndarray, cells: pa.ListArray) -> np.ndarray:
        """Return each query's inner products with entries in its probed cells; -inf elsewhere."""
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        cells, offsets = from_list_array(cells)
        order = np.argsort(cells)
        cells = cells[order]
        query_idx = parent_indices(offsets)[order]
        for start, stop in pairwise(run_offsets(cells).tolist()):
            cell_slice = slice(
                *np.searchsorted(self.cells, [cells[start], cells[start] + 1])
            )
            scores[query_idx[start:stop], cell_slice] = (
                queries[query_idx[start:stop]] @ self.vectors[cell_slice].T
            )
        return scores

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` entries for each query.

        Matrix multiplication can round identical vectors differently, which would break ties
        nondeterministically. Scores in or within rounding error of the top ``k`` are therefore
        recomputed with a fixed left-to-right summation order.
        """
        scores[query_ids[:, None] == self.ids] = -np.inf
        kth = max(len(self.ids) - k, 0)
        tolerance = _ROUNDING_TOLERANCE * abs(queries) @ abs(self.vectors).max(axis=0)
        threshold = np.partition(scores, kth, axis=1)[:, kth] - tolerance
        query_idx, entry_idx = np.nonzero(
            (scores >= threshold[:, None]) & (scores > -np.inf)
        )
        exact_scores = np.zeros(len(query_idx))
        for query_component, entry_component in zip(queries.T, self.vectors.T):
            exact_scores += query_component[query_idx] * entry_component[entry_idx]
        order = np.lexsort((self.ids[entry_idx], -exact_scores, query_idx))
        top = order[concat_ranges(0, np.diff(run_offsets(query_idx))) < k]
        columns = (
            query_ids[query_idx[top]],
            self.ids[entry_idx[top]],
            exact_scores[top],
            self.cells[entry_idx[top]],
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score", "cell"])


def _filter_valid_queries(queries: DataFrame) -> DataFrame:
    return clean_vectors(queries).filter("vector IS NOT NULL")


def _entries_before(
    layout: ShardLayout, query: np.ndarray, cells: list[int]
) -> list[int]:
    """Count the entries a query scans before reaching each of the given cells."""
    remaining = set(cells)
    depth_by_cell = {}
    num_scanned = 0
    for cell in layout.grid.traverse(query):
        if not remaining:
            break
        remaining.discard(cell)
        depth_by_cell[cell], num_scanned = (
            num_scanned,
            num_scanned + layout.starts[cell + 1] - layout.starts[cell],
        )
    return [depth_by_cell[cell] for cell in cells]


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _route_queries(
    layout: ShardLayout, entries: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, shard) pair, listing the cells to probe in that shard."""
    cell_sizes = np.diff(layout.starts).tolist()

    def select_probe_cells(query: np.ndarray) -> list[int]:
        cells, num_scanned = [], 0
        for cell in filter(cell_sizes.__getitem__, layout.grid.traverse(query)):
            cells.append(cell)
            if (num_scanned := num_scanned + cell_sizes[cell]) >= entries:
                break
        return sorted(cells)

    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            query_batch = batch.slice(start, _QUERIES_PER_BATCH)
            vectors = to_matrix(query_batch["vector"], layout.grid.width)
            probe_cells = [select_probe_cells(query) for query in vectors]
            cells = np.concatenate(probe_cells).astype(np.int32)
            first_shard = layout.starts[cells] // layout.shard_rows
            shard_counts = (
                (layout.starts[cells + 1] - 1) // layout.shard_rows - first_shard + 1
            )
            query = np.repeat(
                parent_indices(lengths_to_offsets(list(map(len, probe_cells)))),
                shard_counts,
            )
            shard = concat_ranges(first_shard, shard_counts)
            offsets = run_offsets(query, shard)
            query, cells = query[offsets[:-1]], to_list_array(
                np.repeat(cells, shard_counts), offsets
            )
            columns = [
                shard[offsets[:-1]],
                query_batch["id"].take(query),
                to_list_array(vectors[query]),
                cells,
            ]
            yield pa.record_batch(columns, ["shard", "id", "vector", "cells"])


def _rerank(
    width: int, k: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for group_start, group_stop in pairwise(groups.tolist()):
        rows = batch[group_start:group_stop]
        entries = rows.filter(rows["cell"].is_valid())
        probes = rows.filter(rows["cell"].is_null())
        if not len(entries):
            continue
        shard = _Shard(entries, width)
        for start in range(0, len(probes), _QUERIES_PER_BATCH):
            probe_batch = probes.slice(start, _QUERIES_PER_BATCH)
            queries = to_matrix(probe_batch["vector"], width)
            scores = shard.visited_scores(queries, probe_batch["cells"])
            yield shard.best(probe_batch["id"].to_numpy(), queries, scores, k)
