"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

Rows are partitioned evenly into bounded-size shards, regardless of their values. Each task builds its
shard's tree once and streams the queries through it in blocks. The per-shard top-k results are then
merged for each query.
"""

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.llm.batches import Batches, map_batches, split_batches_by_key
from tillwise.llm.vantage_tree import VantagePointTree
from tillwise.operators.ranking import top_k
from tillwise.sources.scratch import write_scratch_table

RELAXATION = 2.0
SHARD_COMPONENTS = 1_000_000
QUERY_BLOCK_COMPONENTS = 65_536


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, relaxation: float = RELAXATION
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``distance``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The search is exact when ``relaxation`` is 1.
    Higher values are faster, and the distance at each rank is at most ``relaxation`` times the true one.
    Reported distances are always exact in double precision, and ties are broken by the smaller id.

    A query never matches vectors with its own id or a different dimension. Rows with a null id are
    ignored, as are vectors that are null, all zero, or contain a null or non-finite component.
    Duplicate vectors count as separate candidates, while queries are deduplicated.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("k and relaxation must be at least 1")
    valid = write_scratch_table(
        _filter_valid_vectors(vectors).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    n_shards = max(
        math.ceil(valid.agg(sum_or_zero("dimension")).first()[0] / SHARD_COMPONENTS), 1
    )
    sharded_vectors = valid.withColumn(
        "shard", F.pmod(F.xxhash64("row_no"), F.lit(n_shards)).cast("int")
    )
    replicated_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    )
    combined = (
        sharded_vectors.unionByName(replicated_queries, allowMissingColumns=True)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "dimension", F.asc_nulls_last("row_no"))
        .select(
            "shard",
            "dimension",
            F.isnull("row_no").alias("is_query"),
            "vec_id",
            "embedding",
        )
        .withColumn("vector_hash", F.xxhash64("embedding"))
    )
    schema = "query_id bigint, vector_hash bigint, vec_id bigint, distance double"
    candidates = map_batches(
        combined, lambda batches: _search_shards(batches, k, relaxation), schema
    )
    nearest = top_k(candidates, k, ["distance", "vec_id"], ["query_id", "vector_hash"])
    return nearest.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "distance"
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    n_exact = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left_semi").count() / n_exact
        if n_exact
        else 1.0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above infinity in Spark, and a null component makes the predicate null, so both are filtered out.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>"),
        F.size("embedding").alias("dimension"),
    )


def _search_shards(batches: Batches, k: int, relaxation: float) -> Batches:
    """Build and query one tree per shard and dimension. Within each, vectors must be sorted before queries."""
    tree, tree_key = None, None
    keyed_batches = split_batches_by_key(batches, "shard", "dimension", "is_query")
    for (*key, is_query), group in groupby(keyed_batches, lambda pair: pair[0]):
        group = (batch for _, batch in group)
        if not is_query:
            tree = VantagePointTree(*_to_ids_and_matrix(pa.concat_batches(list(group))))
            tree_key = key
        elif key == tree_key:
            size = max(QUERY_BLOCK_COMPONENTS // tree.vectors.shape[1], 1)
            for block in (
                batch[start : start + size]
                for batch in group
                for start in range(0, len(batch), size)
            ):
                result = tree.search(*_to_ids_and_matrix(block), k, relaxation)
                query_idx, _ = hits = np.nonzero(~result.is_vacant)
                query_cols = {
                    "query_id": block["vec_id"].take(query_idx),
                    "vector_hash": block["vector_hash"].take(query_idx),
                }
                yield pa.record_batch(
                    query_cols
                    | {"vec_id": result.ids[hits], "distance": result.distances[hits]}
                )


def _to_ids_and_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows["embedding"].flatten().to_numpy().reshape(
        len(rows), -1
    )
