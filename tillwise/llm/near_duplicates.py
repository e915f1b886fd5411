"""Group near-duplicate documents using MinHash LSH banding and connected components.

The result matches an all-pairs comparison within every band bucket, without ever materializing
all the pairs:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each bucket member with the bucket's pivot, first by signature and then by full shingle
   set. Alternating large-star and small-star steps turn the resulting edges into components.
3. Skip buckets whose non-pivot members are now in one component. In the rest, keep a document only
   if it shares enough shingles with other components for an edge to be possible. This prunes
   documents that only have boilerplate in common.
4. Compare the remaining candidates in bounded-size tiles, emitting only edges that merge components.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import to_list_array
from tillwise.llm.batches import map_text_chunks
from tillwise.llm.corpus import drop_duplicate_rows
from tillwise.llm.minhash import MinHash
from tillwise.operators.components import connected_components
from tillwise.sources.scratch import (
    Materializer,
    broadcast_if_small,
    write_scratch_table,
    working_tables,
)

# Approximate number of shingles per tile side. A fixed per-document overhead also bounds the document count.
BLOCK_SHINGLES = 1_000_000
_SHINGLES_PER_DOCUMENT = 500


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Shingles are word n-grams with A-Z lowercased; a text shorter than one n-gram is a single shingle.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.
    Null or blank texts never match. Nor do rows with a null id, which get a null component and are kept.
    Rows with the same id are treated as versions of one document, and their edges are combined.
    """
    with working_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, minhash))
        roots = _DuplicateSearch(docs, sketches, minhash, store).roots()
        groups = _with_component_ids(sketches, roots).select(
            "doc_id", "n_shingles", "component_id"
        )
        return write_scratch_table(
            groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate group, and deduplicate identical rows."""
    duplicates = find_near_duplicate_groups(docs, minhash).filter(~F.col("kept"))
    docs = drop_duplicate_rows(docs)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


class _DuplicateSearch:
    """Runs one near-duplicate search and holds the intermediate tables shared by its steps."""

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        minhash: MinHash,
        store: Materializer,
    ):
        self.minhash = minhash
        self.store = store
        self.sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        self.representatives = store(
            self.sketches.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "buckets", "signature")
                ),
            )
        )
        self.members = store(self._members_of_shared_buckets())
        # Full shingle sets are larger than the source text, so build them only for documents with a candidate match.
        candidate_ids = broadcast_if_small(self.members.select("doc_id").distinct())
        candidates = docs.select("doc_id", "text").join(
            candidate_ids, "doc_id", "left_semi"
        )
        self.sets = store(_compute_shingle_sets(candidates.distinct(), minhash))

    def roots(self) -> DataFrame:
        """Map each non-root document to its root, the smallest id in its connected component."""
        roots = connected_components(self._copy_links().union(self._pivot_links()))
        unresolved = self.store(self._unsettled_members(roots))
        if unresolved.isEmpty():
            return roots
        unresolved_ids = broadcast_if_small(
            unresolved.select("doc_id", "component_id").distinct()
        )
        unresolved_sets = self.store(self.sets.join(unresolved_ids, "doc_id"))
        candidate_groups = self.store(
            self._meetings(self._hopeful(unresolved, unresolved_sets))
        )
        if candidate_groups.isEmpty():
            return roots
        merges = connected_components(
            self._tile_links(candidate_groups, unresolved_sets)
        )
        remapped = roots.join(merges.toDF("root", "new_root"), "root", "left")
        return merges.union(remapped.select("node", F.coalesce("new_root", "root")))

    def _members_of_shared_buckets(self) -> DataFrame:
        """Return the members of multi-document buckets, each with its bucket's pivot.

        The pivot has the smallest shingle set: when members share a passage, it has the least other content.
        """
        entries = self.representatives.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
        pivot = F.min_by("doc_id", "n_shingles")
        buckets = entries.groupBy("bucket").agg(
            pivot.alias("pivot"), F.count("*").alias("n")
        )
        return entries.join(
            self.store(buckets.filter(F.col("n") > 1).drop("n")), "bucket"
        )

    def _copy_links(self) -> DataFrame:
        duplicated = self.representatives.filter(F.col("copies") > 1)
        representative_ids = duplicated.select(
            "fingerprint", F.col("doc_id").alias("other")
        )
        return self.sketches.join(representative_ids, "fingerprint").select(
            "doc_id", "other"
        )

    def _pivot_links(self) -> DataFrame:
        pairs = (
            self.members.filter(F.col("doc_id") != F.col("pivot"))
            .select("doc_id", "pivot")
            .distinct()
        )
        signatures = _join_pair_values(self.store(pairs), self.sets, "signature")
        agreement = F.size(
            F.filter(
                F.zip_with("own", "pivots", lambda x, y: x == y),
                lambda is_match: is_match,
            )
        )
        candidate_pairs = signatures.filter(
            agreement >= self.minhash.least_agreement()
        ).select("doc_id", "pivot")
        sets = _join_pair_values(self.store(candidate_pairs), self.sets, "shingles")
        sizes = (
            F.size(shingles).cast("bigint")
            for shingles in (F.array_intersect("own", "pivots"), "own", "pivots")
        )
        return sets.filter(self.minhash.is_similar(*sizes)).select("doc_id", "pivot")

    def _unsettled_members(self, roots: DataFrame) -> DataFrame:
        members = self.store(
            _with_component_ids(
                self.members.filter(F.col("doc_id") != F.col("pivot")), roots
            )
        )
        buckets = members.groupBy("bucket").agg(
            _has_multiple_components(), F.min("n_shingles").alias("smallest")
        )
        return members.join(
            self.store(buckets.filter("is_mixed").select("bucket", "smallest")),
            "bucket",
        )

    def _hopeful(self, unresolved: DataFrame, unresolved_sets: DataFrame) -> DataFrame:
        """Prune members that cannot reach the similarity threshold with a document in another component.

        ``shares`` counts a document's shingles that also occur in other components, which is an upper
        bound on its overlap with any document in them.
        """
        shingles = unresolved_sets.select(
            "doc_id", "component_id", F.explode("shingles").alias("shingle")
        )
        shared = self.store(
            shingles.groupBy("shingle")
            .agg(_has_multiple_components())
            .filter("is_mixed")
            .select("shingle")
        )
        overlaps = self.store(
            shingles.join(shared, "shingle")
            .groupBy("doc_id")
            .agg(F.count("*").alias("shares"))
        )
        can_match = self.minhash.is_similar(
            F.col("shares"), F.col("n_shingles"), F.greatest("shares", "smallest")
        )
        return self.store(unresolved.join(overlaps, "doc_id").filter(can_match))

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Merge buckets by their largest component (``host``) to avoid repeating comparisons for every band."""
        component_sizes = members.groupBy("bucket", "component_id").count()
        host_id = F.max(F.struct("count", "component_id"))["component_id"]
        buckets = (
            component_sizes.groupBy("bucket")
            .agg(_has_multiple_components(), host_id.alias("host"))
            .filter("is_mixed")
        )
        return (
            members.join(self.store(buckets), "bucket")
            .select("host", "doc_id", "component_id", "shares")
            .distinct()
        )

    def _tile_links(
        self, candidate_groups: DataFrame, unresolved_sets: DataFrame
    ) -> DataFrame:
        """Find edges between components by comparing each candidate group in tiles.

        A tile pairs a block of the members outside the ``host`` component with a block of all members.
        """
        is_probe = F.col("component_id") != F.col("host")
        weight = F.col("n_shingles") + _SHINGLES_PER_DOCUMENT
        members = candidate_groups.join(unresolved_sets, ["doc_id", "component_id"])
        grid_sizes = members.groupBy("host").agg(
            F.ceil(F.sum(F.when(is_probe, weight)) / BLOCK_SHINGLES).alias("rows"),
            F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("columns"),
        )
        members = members.join(self.store(grid_sizes), "host")

        def hash_to_block(count_col: str) -> Column:
            return F.pmod(F.xxhash64("doc_id", "signature"), count_col)

        def explode_blocks(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        probes = members.filter(is_probe).select(
            "*",
            hash_to_block("rows").alias("row"),
            explode_blocks("columns").alias("column"),
        )
        targets = members.select(
            "*",
            explode_blocks("rows").alias("row"),
            hash_to_block("columns").alias("column"),
        )
        tiles = probes.withColumn("probes", F.lit(True)).union(
            targets.withColumn("probes", F.lit(False))
        )
        minhash = self.minhash
        return tiles.groupBy("host", "row", "column").applyInArrow(
            lambda tile: _find_component_edges(tile, minhash),
            "component_id bigint, other bigint",
        )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        shingles, offsets = minhash.shingle_sets(texts)
        buckets, signatures = minhash.sketches(shingles, offsets)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "doc_id": ids,
                "n_shingles": np.diff(offsets),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "buckets": _matrix_to_list_array(buckets),
                "signature": _matrix_to_list_array(signatures),
            }
        )

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>, signature array<tinyint>"
    return map_text_chunks(docs, sketch_batch, schema)


def _compute_shingle_sets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def shingle_batch(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        shingles, offsets = minhash.shingle_sets(texts)
        _, signatures = minhash.sketches(shingles, offsets)
        columns = {
            "signature": _matrix_to_list_array(signatures),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }
        return pa.record_batch(
            {"doc_id": ids, "n_shingles": np.diff(offsets), **columns}
        )

    schema = "doc_id bigint, n_shingles bigint, signature array<tinyint>, shingles array<bigint>"
    return map_text_chunks(docs, shingle_batch, schema)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _join_pair_values(
    pairs: DataFrame, shingle_sets: DataFrame, column: str
) -> DataFrame:
    """Join ``column`` from ``shingle_sets`` onto both sides of each pair, as ``own`` and ``pivots``."""
    values = shingle_sets.select("doc_id", column)
    return pairs.join(values.toDF("doc_id", "own"), "doc_id").join(
        values.toDF("pivot", "pivots"), "pivot"
    )


def _with_component_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _has_multiple_components() -> Column:
    return (F.min("component_id") != F.max("component_id")).alias("is_mixed")


def _find_component_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Find edges between components by comparing a tile's probe and target rows, skipping connected pairs."""
    ids, sizes, overlaps, is_probe = (
        tile[name].to_numpy()
        for name in ("component_id", "n_shingles", "shares", "probes")
    )
    components = ids.copy()
    signatures = np.stack(tile["signature"].to_numpy())
    sets = [shingles.view(np.uint64) for shingles in tile["shingles"].to_numpy()]
    min_agreement = minhash.least_agreement()
    edges = []
    for probe in np.flatnonzero(is_probe):
        can_match = minhash.is_similar(
            np.minimum(overlaps, overlaps[probe]), sizes, sizes[probe]
        )
        targets = np.flatnonzero(
            ~is_probe & (components != components[probe]) & can_match
        )
        for target in targets[
            (signatures[targets] == signatures[probe]).sum(axis=1) >= min_agreement
        ]:
            if components[target] == components[probe]:
                continue
            is_shared = (
                sets[target].take(
                    np.searchsorted(sets[target], sets[probe]), mode="clip"
                )
                == sets[probe]
            )
            if minhash.is_similar(
                np.count_nonzero(is_shared), sizes[probe], sizes[target]
            ):
                edges.append((ids[probe], ids[target]))
                components[components == components[target]] = components[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["component_id", "other"]
    )
