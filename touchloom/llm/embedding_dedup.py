"""Cluster near-duplicate embeddings by cosine similarity.

1. Collapse exact duplicates to one representative.
2. Bucket each vector under every cap filter it passes, carrying sign bits instead of the vector.
3. Within each bucket, select candidates by the Hamming distance between their sign bits.
4. Fetch only the candidate vectors and verify them by matrix products over tiles of bounded size.

Pairs are never shuffled. For each vector, a tile emits its link count and one edge that preserves
connectivity. A pair is counted only under its first shared filter.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import (
    from_list_array,
    parent_indices,
    run_offsets,
    label_components,
    to_list_array,
)
from touchloom.llm.cap_filters import CapFilters
from touchloom.llm.distribute import (
    TILE,
    replicate_into_tiles,
    map_groups,
    find_connected_components,
    materialize,
    with_component,
    with_representatives,
)
from touchloom.llm.texts import make_batch_udf, to_struct_array
from touchloom.llm.vectors import (
    clean_vectors,
    rescale_rows,
    materialize_vectors,
    to_matrix,
    normalize_rows,
)
from touchloom.operators.lookup import LookupTable

_CODE_SCHEMA = "signs_low long, signs_high long, filters array<long>"
_CANDIDATE_SCHEMA = "bucket long, tile long, ids array<long>, sides array<byte>"
_MATCH_SCHEMA = "id long, links long, root long"
_VECTORS_PER_BATCH = 512
_FILTERS_PER_BATCH = 1024


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates and return one row per vector: ``vec_id, n_links, component_id, kept``.

    Pairs below ``min_cosine``, computed in double precision, are never linked. A pair exactly at
    the threshold is found with probability ``recall``, and more similar pairs almost surely.
    ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.

    Vectors that are null, empty or zero, or have a null or non-finite element, match nothing.
    Shorter vectors are zero-padded. Rows with a null id are dropped, rows that share an id count as
    one vector, and other columns are ignored. A task compares two blocks of about ``block_rows``
    vectors at a time; the block size does not affect the result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    hashes = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    fingerprint = F.when(F.col("vector").isNotNull(), hashes)
    vectors = clean_vectors(embeddings).withColumn("fingerprint", fingerprint)
    vectors, count, width = materialize_vectors(vectors)
    filters = CapFilters.design(count, width, min_cosine, recall, seed)

    vectors = with_representatives(vectors)
    code = make_batch_udf(partial(_encode, filters), _CODE_SCHEMA)("vector").alias(
        "code"
    )
    points = vectors.filter("id = representative AND vector IS NOT NULL")
    points = materialize(
        points.select("*", code).select("id", "copies", "vector", "code.*")
    )
    candidates = (
        _find_candidates(points, filters, block_rows)
        .join(points, "id")
        .drop("signs_low", "signs_high")
    )
    matches = materialize(
        map_groups(
            candidates,
            TILE,
            partial(_verify_candidates, filters.width, min_cosine),
            _MATCH_SCHEMA,
        )
    )

    components = find_connected_components(
        matches.select("root", "id").distinct().toDF("a", "b")
    )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    vectors = LookupTable(link_counts, ["id"]).join(vectors, on=["representative"])
    return with_component(vectors, "representative", components).select(
        F.col("id").alias("vec_id"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def _encode(filters: CapFilters, column: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(column), _VECTORS_PER_BATCH):
        unit_vectors = normalize_rows(
            to_matrix(column.slice(start, _VECTORS_PER_BATCH), filters.width)
        )
        low, high = filters.signs(unit_vectors).T
        yield to_struct_array(
            signs_low=low,
            signs_high=high,
            filters=to_list_array(*filters.passed(unit_vectors)),
        )


def _find_candidates(
    points: DataFrame, filters: CapFilters, block_rows: int
) -> DataFrame:
    """Return ``(bucket, tile, id, side)`` for rows with a close sign-bit match in their tile."""
    entries = points.select(
        "id", "signs_low", "signs_high", F.explode("filters").alias("bucket")
    )
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    entries = (
        LookupTable(block_counts.filter("blocks > 1"), ["bucket"])
        .join(entries)
        .fillna(1, "blocks")
    )
    tiles = replicate_into_tiles(entries, F.lit(True), F.col("blocks"), F.lit(0)).drop(
        "blocks", "probe"
    )
    # Deduplicate candidate sets: they recur under many filters, and only the first counts links.
    return (
        map_groups(
            tiles,
            TILE,
            partial(_screen_by_hamming_distance, filters.max_flips),
            _CANDIDATE_SCHEMA,
        )
        .groupBy("ids", "sides")
        .agg(F.min("bucket").alias("bucket"), F.min_by("tile", "bucket").alias("tile"))
        .select(*TILE, F.inline(F.arrays_zip("ids", "sides")).alias("id", "side"))
    )


def _screen_by_hamming_distance(
    max_flips: int, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    ids = batch["id"].to_numpy()
    sides = batch["side"].to_numpy()
    # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
    low, high = (
        batch[name].to_numpy().view(np.uint64) for name in ("signs_low", "signs_high")
    )
    is_candidate = np.zeros(len(batch), bool)
    for span in map(slice, tiles[:-1].tolist(), tiles[1:].tolist()):
        hamming = np.bitwise_count(low[span, None] ^ low[span])
        hamming += np.bitwise_count(high[span, None] ^ high[span])
        is_candidate[span] = _select_tile_pairs(hamming <= max_flips, sides[span]).any(
            axis=1
        )
    row_idx = np.flatnonzero(is_candidate)
    tile_idx = parent_indices(tiles)[is_candidate]
    row_idx = row_idx[np.lexsort((ids[row_idx], tile_idx))]
    offsets = run_offsets(tile_idx)
    candidates = batch.select(TILE).take(row_idx[offsets[:-1]])
    candidates = candidates.append_column("ids", to_list_array(ids[row_idx], offsets))
    yield candidates.append_column("sides", to_list_array(sides[row_idx], offsets))


def _verify_candidates(
    width: int, min_cosine: float, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    batch = batch.take(np.lexsort((batch["id"].to_numpy(), parent_indices(tiles))))
    ids, copies, buckets, sides = (
        batch[c].to_numpy() for c in ("id", "copies", "bucket", "side")
    )
    vectors = rescale_rows(to_matrix(batch["vector"], width))
    filter_ids, offsets = from_list_array(batch["filters"])
    norms = np.linalg.norm(vectors, axis=1)
    row_idx = parent_indices(offsets)
    link_counts = np.zeros(len(batch), np.int64)
    roots = ids.copy()
    for start, stop in pairwise(tiles.tolist()):
        span = slice(start, stop)
        cosines = vectors[span] @ vectors[span].T / np.outer(norms[span], norms[span])
        is_match = _select_tile_pairs(cosines >= min_cosine, sides[span])
        if not is_match.any():
            continue
        earlier = offsets[start] + np.flatnonzero(
            filter_ids[offsets[start] : offsets[stop]] < buckets[start]
        )
        is_match &= ~_shared_filter_mask(
            row_idx[earlier] - start, filter_ids[earlier], stop - start
        )
        left, right = np.nonzero(is_match)
        link_counts[span] = np.bincount(left, copies[span][right], stop - start)
        roots[span] = ids[span][label_components(stop - start, left, right)]
    yield pa.record_batch({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _select_tile_pairs(pair_mask: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Mask out self-pairs and, in a two-block tile, pairs within the same block."""
    np.fill_diagonal(pair_mask, False)
    return pair_mask & (sides[:, None] != sides) if sides[0] else pair_mask


def _shared_filter_mask(
    row_idx: np.ndarray, filters: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return a mask of the row pairs that share a filter, given parallel row and filter arrays."""
    col_idx = np.unique(filters, return_inverse=True)[1]
    width = col_idx.max(initial=-1) + 1
    mask = np.zeros((num_rows, num_rows), bool)
    for start in range(0, width, _FILTERS_PER_BATCH):
        in_batch = (col_idx >= start) & (col_idx < start + _FILTERS_PER_BATCH)
        incidence = np.zeros(
            (num_rows, min(width - start, _FILTERS_PER_BATCH)), np.float32
        )
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        mask |= incidence @ incidence.T > 0
    return mask
