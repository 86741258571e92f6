"""Near-duplicate document clustering using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are collapsed to one representative.
2. Sketches are bucketed by half-band, and the LSH table keys are built within each bucket. A
   document is therefore shuffled once per half-band rather than once per table, and only if at
   least two of its half-bands collide with other documents.
3. The first document in each bucket is compared with the rest, which connects most of a duplicate
   cluster in linear time.
4. Pairs in a bucket that remain unconnected are compared exhaustively, in tiles of bounded size.

Only candidate documents are shingled again, and every edge is verified on the full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.llm.banding import (
    EDGE_SCHEMA,
    CANDIDATE_SCHEMA,
    SHINGLE_SET_SCHEMA,
    SKETCH_SCHEMA,
    TensoredBanding,
)
from touchloom.llm.distribute import (
    TILE,
    replicate_into_tiles,
    map_groups,
    aggregate_for_skew_join,
    find_connected_components,
    materialize,
    materialize_with_metrics,
    with_component,
    with_representatives,
)
from touchloom.llm.texts import make_batch_udf
from touchloom.operators.lookup import LookupTable

_BLOCK_SHINGLES = 2_000_000


def near_duplicates(
    docs: DataFrame, banding: TensoredBanding = TensoredBanding(), block_rows: int = 512
) -> DataFrame:
    """Return one row per document: ``doc_id, n_shingles, component_id, kept, n_rows``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Texts that are null or have no words never match. Shingles are compared
    by 64-bit hash, and texts are never truncated. ``component_id`` is the smallest id in the
    connected component of near-duplicates, and that document is marked ``kept``.

    Rows with a null id are dropped. The ``n_rows`` rows that share an id count as one document,
    using their largest shingle set. Other columns are ignored. Each task compares two blocks of
    about ``block_rows`` documents at a time; the block size does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    sketches = materialize(
        _largest_set_per_id(
            texts, make_batch_udf(banding.sketches, SKETCH_SCHEMA)("text")
        )
    )
    fingerprint = F.when(F.col("size") > 0, F.col("fingerprint"))
    documents = with_representatives(sketches.withColumn("fingerprint", fingerprint))

    search = _BucketSearch(texts, sketches, banding, block_rows)
    entries = search.shared_halves(documents.filter("id = representative AND size > 0"))
    initial_components = search.connect(
        search.tiles_around_first(entries.withColumn("component", F.col("id")))
    )
    merged_components = search.connect(
        search.tiles_around_largest(with_component(entries, "id", initial_components))
    )

    clustered = with_component(documents, "representative", initial_components)
    return with_component(clustered, "component", merged_components).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, banding: TensoredBanding = TensoredBanding()
) -> DataFrame:
    """Keep one unchanged row per :func:`near_duplicates` cluster, plus all rows with a null id."""
    clusters = near_duplicates(docs, banding)
    duplicates = clusters.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    lookup = LookupTable(duplicates, ["doc_id"])
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = lookup.join(rows, "anti")
    repeated_ids = lookup.table.filter("kept")
    if repeated_ids.isEmpty():
        return unique_rows.select("row.*")
    longest_row = F.max_by(
        "row", F.struct(F.octet_length("row.text"), "row.text")
    ).alias("row")
    deduplicated = (
        LookupTable(repeated_ids, ["doc_id"])
        .join(rows, "semi")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


@dataclass(frozen=True)
class _BucketSearch:
    """Candidate search over LSH bucket entries ``(bucket, slot, id, size, component)``."""

    texts: DataFrame
    sketches: DataFrame
    banding: TensoredBanding
    block_rows: int

    def shared_halves(self, sketches: DataFrame) -> DataFrame:
        """Return an entry per colliding half-band, for sketches with at least two such half-bands.

        Each entry includes its bucket's smallest id (``first``) and size in ``blocks``.
        """
        exploded_halves = F.posexplode("halves").alias("slot", "bucket")
        halves = materialize(sketches.select("id", "size", exploded_halves))
        id_bounds = F.min("id").alias("first"), F.max("id").alias("last")
        buckets = aggregate_for_skew_join(
            halves, "bucket", *id_bounds, F.ceil(self._load()).alias("blocks")
        )
        entries = halves.join(buckets.filter("first < last").drop("last"), "bucket")
        with_counts = entries.withColumn(
            "shared", F.count("*").over(Window.partitionBy("id"))
        )
        return materialize(with_counts.filter("shared > 1").drop("shared"))

    def tiles_around_first(self, entries: DataFrame) -> DataFrame:
        """Build tiles that pair each bucket's smallest id with every other id in the bucket."""
        return replicate_into_tiles(
            entries, F.col("id") == F.col("first"), F.lit(1), F.col("blocks")
        )

    def tiles_around_largest(self, entries: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a bucket, except those within its largest component."""
        mixed_buckets, metrics = materialize_with_metrics(
            entries.groupBy("bucket", "component")
            .agg(self._load().alias("load"))
            .groupBy("bucket")
            .agg(
                F.max_by("component", "load").alias("largest"),
                F.ceil(F.max("load")).alias("inside"),
                F.ceil(F.sum("load") - F.max("load")).alias("outside"),
            )
            .filter("outside > 0"),
            crowds=F.count_if(F.col("outside") > 1),
        )
        entries = entries.join(mixed_buckets, "bucket")
        if metrics["crowds"]:
            unmatchable = self._loners(entries.filter("outside > 1"))
            entries = unmatchable.join(entries).filter(
                "own_shingles IS NULL OR outside = 1"
            )
        is_outside = F.col("component") != F.col("largest")
        return replicate_into_tiles(
            entries, is_outside, F.col("outside"), F.col("inside")
        )

    def connect(self, tiles: DataFrame) -> LookupTable:
        """Map each component with a verified edge in the tiles to the smallest reachable one."""
        rows = tiles.select(*TILE, "side", "probe", "slot", "id", "size", "component")
        rows = rows.join(self.sketches.select("id", "halves", "parity"), "id")
        candidates = materialize(
            map_groups(rows, TILE, self.banding.propose, CANDIDATE_SCHEMA)
        )
        rows = candidates.join(self._sets(candidates).select("id", "shingles"), "id")
        return find_connected_components(
            map_groups(rows, TILE, self.banding.confirm, EDGE_SCHEMA)
        )

    def _loners(self, hot_entries: DataFrame) -> LookupTable:
        """Find documents that land in hot buckets through shared boilerplate but cannot match.

        A document cannot match within the hot buckets if too many of its shingles occur in no other
        document there. Counting those shingles takes linear time, and the pruning loses no edges.
        """
        unmatchable = (
            self._sets(hot_entries)
            .select("id", "size", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.min("id").alias("id"),
                F.min("size").alias("size"),
                F.count("*").alias("sets"),
            )
            .filter("sets = 1")
            .groupBy("id", "size")
            .agg(F.count("*").alias("own_shingles"))
            .filter(
                ~self.banding.reaches(
                    F.col("size") - F.col("own_shingles"), F.col("size")
                )
            )
        )
        return LookupTable(unmatchable.drop("size"), ["id"])

    def _sets(self, candidates: DataFrame) -> DataFrame:
        texts = LookupTable(candidates.select("id").distinct(), ["id"]).join(
            self.texts, "semi"
        )
        return _largest_set_per_id(
            texts, make_batch_udf(self.banding.shingle_sets, SHINGLE_SET_SCHEMA)("text")
        )

    def _load(self) -> Column:
        """Estimate the blocks needed, using the larger of each entry's row and shingle cost."""
        return F.sum(
            F.greatest(F.lit(1 / self.block_rows), F.col("size") / _BLOCK_SHINGLES)
        )


def _largest_set_per_id(texts: DataFrame, set_struct: Column) -> DataFrame:
    """Keep the largest shingle set per id. The first id of a large bucket is a skewed join key."""
    rows = texts.select("id", set_struct.alias("own"))
    largest = F.max_by("own", F.struct("own.size", "own.fingerprint")).alias("own")
    rows = aggregate_for_skew_join(rows, "id", largest, F.count("*").alias("n_rows"))
    return rows.select("id", "n_rows", "own.*")
