"""Pack token pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into bounded-size groups, and each group is packed with best-fit decreasing.
Nearly full bins are finalized. Underfull bins from several groups become the items of one group at
the next level, until a single group remains.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import prepare_workers
from tillwise.llm.tokens import tokenize_into_pieces
from tillwise.sources.scratch import write_scratch_table, working_tables

SEQUENCE_CAPACITY = 2048
ITEMS_PER_GROUP = 50_000
FAN_IN = 8
FULL_BIN_THRESHOLD = 0.995


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split a corpus with ``tokenize_into_pieces`` and assign each piece a ``sequence_id`` and ``offset``."""
    return pack_pieces(tokenize_into_pieces(docs, capacity, tokenizer_path), capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_items: int = ITEMS_PER_GROUP,
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Sequences are filled contiguously from offset 0. Duplicate rows are placed separately, and other
    columns pass through without affecting the packing. A length outside 1 to ``capacity`` raises an error.
    """
    prepare_workers(pieces.sparkSession)
    indexed = write_scratch_table(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        )
    )
    items = indexed.select("item", F.col("row.length").cast("bigint").alias("length"))
    joined = indexed.join(_compute_placements(items, capacity, group_items), "item")
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return joined.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output per sequence into ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. A bin is identified by the index of its first item."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _compute_placements(items: DataFrame, capacity: int, group_items: int) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``."""

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, most_residues=max(group_items // FAN_IN, 1))

    n_groups = max(math.ceil(items.count() / group_items), 1)
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(n_groups)))
    schema = "group bigint, item bigint, bin bigint, offset bigint, residue bigint"
    with working_tables(items.sparkSession) as store:
        levels = []
        while True:
            partitioned = items.repartition(n_groups, "group")
            levels.append(
                store(partitioned.groupBy("group").applyInArrow(pack_group, schema))
            )
            if n_groups == 1:
                break
            n_groups = math.ceil(n_groups / FAN_IN)
            underfull = levels[-1].filter(F.col("residue") > 0)
            items = underfull.select(
                "item",
                F.col("residue").alias("length"),
                (F.col("group") % n_groups).alias("group"),
            )

        placements = levels.pop().select("item", "bin", "offset")
        for level in reversed(levels):
            parent_placements = placements.toDF("bin", "outer_bin", "shift")
            placements = level.join(parent_placements, "bin", "left").select(
                "item",
                F.coalesce("outer_bin", "bin").alias("bin"),
                (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
            )
        return write_scratch_table(placements)


def _pack_group(group: pa.Table, capacity: int, most_residues: int) -> pa.Table:
    """Pack one group and promote its emptiest underfull bins to the next level.

    At most ``most_residues`` bins are promoted, which bounds the next group's size; the rest are final.
    ``residue`` holds the bin's total length on the first item of a promoted bin, and 0 elsewhere.
    """
    group = group.sort_by("item")
    lengths = group["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = np.bincount(bins, lengths, len(lengths)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_loads > 0) & (bin_loads < FULL_BIN_THRESHOLD * capacity)
    )
    promoted = underfull[
        np.argsort(bin_loads[underfull], kind="stable")[:most_residues]
    ]
    residues = np.zeros_like(bin_loads)
    residues[promoted] = bin_loads[promoted]
    placements = {
        "bin": group["item"].take(bins),
        "offset": offsets,
        "residue": residues,
    }
    return pa.table({"group": group["group"], "item": group["item"], **placements})
