"""Build a distributed suffix array over integer sequences and use it to find repeated substrings.

Suffixes are ranked by prefix doubling: a prefix of 2w symbols is ranked by sorting the distinct rank
pairs of its two halves. Pairs are aggregated before sorting, so a frequent prefix takes a single row.
"""

import math
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import prepare_workers
from tillwise.operators.ordered import OrderedScan, running_count, running_max
from tillwise.sources.scratch import Materializer, create_empty_df

BLOCK_SUFFIXES = 500_000
# Number of adjacent block summaries combined into one at each level of the merge tree.
FAN_IN = 64

_PAST_THE_END = -1
# Open intervals of the forward and backward scans. Each interval is [depth, sequence_id, start].
_WALKS = "block bigint, forward array<array<bigint>>, backward array<array<bigint>>"
_ENDS = f"{_WALKS}, lowest bigint"

SuffixLocation = tuple[int, int]


def build_suffix_array(sequences: DataFrame, store: Materializer) -> DataFrame:
    """Sort all suffixes of rows that have a unique ``sequence_id`` and an array of non-negative ``symbols``.

    Returns each suffix's ``sequence_id`` and ``start``, its 1-based ``position`` in sort order, and
    ``lcp``, the length of its longest common prefix (LCP) with the preceding suffix.
    """
    suffixes, rank_tables = _rank_suffixes(sequences, store)
    previous = running_max(
        F.struct("ranks", "sequence_id", "start", "length")
    ).before_current_row()
    ordered = OrderedScan.of(suffixes, ["ranks", "sequence_id", "start"]).add(
        position=running_count(), before=previous
    )
    return store(_with_lcp(ordered.rows(), rank_tables, store))


def find_longest_previous_matches(
    suffixes: DataFrame, store: Materializer
) -> DataFrame:
    """Return, for each suffix, the ``length`` of its longest prefix that also occurs at an earlier location.

    Takes the output of ``build_suffix_array``. Locations are ordered by ``sequence_id`` and ``start``.
    The length is the depth of the deepest LCP interval containing both the suffix and an earlier location.
    Blocks of the array are scanned in both directions. The first pass finds the few intervals open at each
    block's boundaries, and the second pass starts from these, so an interval can span any number of blocks.
    """
    prepare_workers(suffixes.sparkSession)
    blocks = suffixes.withColumn(
        "block", F.floor(F.col("position") / BLOCK_SUFFIXES)
    ).groupBy("block")
    n_blocks = suffixes.count() // BLOCK_SUFFIXES + 1
    entry_intervals = _compute_entry_intervals(
        blocks.applyInArrow(_summarize_block, _ENDS), n_blocks, store
    )
    return blocks.cogroup(entry_intervals.groupBy("block")).applyInArrow(
        _compute_block_matches, "sequence_id bigint, start int, length int"
    )


def _compute_entry_intervals(
    ends: DataFrame, n_blocks: int, store: Materializer
) -> DataFrame:
    """Find the intervals open on entry to each block by merging summaries up a tree and propagating back down."""
    if n_blocks == 1:
        return create_empty_df(ends.sparkSession, _WALKS)
    groups = (
        store(ends)
        .withColumn("group", F.floor(F.col("block") / FAN_IN))
        .groupBy("group")
    )
    parent_intervals = _compute_entry_intervals(
        groups.applyInArrow(_summarize_group, _ENDS),
        math.ceil(n_blocks / FAN_IN),
        store,
    )
    return groups.cogroup(parent_intervals.groupBy("block")).applyInArrow(
        _propagate_entry_intervals, _WALKS
    )


def _rank_suffixes(
    sequences: DataFrame, store: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the ``ranks`` of each suffix's first 1, 2, 4... symbols.

    Returns the ranked suffixes and one table per level that maps each rank to the ranks of its halves.
    A sequence exits the loop once each of its suffixes is unique or fully ranked, so one long repeat
    does not keep other sequences iterating. The rank arrays sort in the same order as the suffixes.
    """
    suffixes = sequences.select(
        "sequence_id", F.size("symbols").alias("size"), F.posexplode("symbols")
    ).select(
        "sequence_id",
        F.col("pos").alias("start"),
        (F.col("size") - F.col("pos")).alias("length"),
        F.array(F.col("col").cast("bigint")).alias("ranks"),
        F.lit(True).alias("is_tied"),
    )
    sequence_window = Window.partitionBy("sequence_id")
    rank = F.element_at("ranks", -1)
    finished, rank_tables = [], []
    while True:
        width = 2 ** len(rank_tables)
        halves = {
            "first": rank,
            "second": F.lead(rank, width, _PAST_THE_END).over(
                sequence_window.orderBy("start")
            ),
        }
        is_unfinished = F.bool_or(F.col("is_tied") & (F.col("length") > width)).over(
            sequence_window
        )
        paired = store(suffixes.withColumns({**halves, "is_open": is_unfinished}))
        finished.append(
            paired.filter(~F.col("is_open")).select(
                "sequence_id", "start", "length", "ranks"
            )
        )
        unfinished = paired.filter("is_open").drop("is_open", "is_tied")
        if unfinished.isEmpty():
            return reduce(DataFrame.union, finished), rank_tables

        pairs = unfinished.groupBy(*halves).agg((F.count("*") > 1).alias("is_tied"))
        rank_tables.append(
            store(
                pairs.orderBy(*halves).withColumn(
                    "rank", F.monotonically_increasing_id()
                )
            )
        )
        ranked = unfinished.join(rank_tables[-1], list(halves))
        suffixes = ranked.withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        ).drop("rank")


def _with_lcp(
    ordered: DataFrame, rank_tables: list[DataFrame], store: Materializer
) -> DataFrame:
    """Add ``lcp``, the length of each suffix's longest common prefix with the preceding suffix.

    Finds the first level where their ranks differ, then bisects those ranks to locate the first mismatch.
    """
    differences = F.zip_with("ranks", "before.ranks", lambda x, y: x != y)
    level = F.coalesce(F.array_position(differences, True).cast("int") - 1, F.lit(0))
    adjacent_pairs = store(
        ordered.withColumn("level", level).select(
            "sequence_id",
            "start",
            "position",
            "level",
            # If no rank differs, the shorter suffix is a prefix of the other.
            F.when(F.col("level") < 0, F.least("length", "before.length"))
            .otherwise(0)
            .alias("lcp"),
            F.get("ranks", "level").alias("own"),
            F.get("before.ranks", "level").alias("other"),
        )
    )
    refined = adjacent_pairs.limit(0)
    for level in range(len(rank_tables), 0, -1):
        refined = refined.unionByName(adjacent_pairs.filter(F.col("level") == level))
        for side in ("own", "other"):
            halves = rank_tables[level - 1].select(
                F.col("rank").alias(side), F.struct("first", "second").alias(f"{side}s")
            )
            refined = refined.join(halves, side, "left")
        first_half_matches = F.col("owns.first") == F.col("others.first")
        refined = refined.withColumns(
            {
                "lcp": F.col("lcp")
                + F.when(first_half_matches, 2 ** (level - 1)).otherwise(0),
                "own": F.when(first_half_matches, F.col("owns.second")).otherwise(
                    F.col("owns.first")
                ),
                "other": F.when(first_half_matches, F.col("others.second")).otherwise(
                    F.col("others.first")
                ),
            }
        ).drop("owns", "others")
    already_resolved = adjacent_pairs.filter(F.col("level") <= 0)
    return refined.unionByName(already_resolved).select(
        "sequence_id", "start", "position", "lcp"
    )


class _IntervalStack:
    """Stack of nested LCP intervals around a scan's current suffix, as (depth, earliest location seen).

    Holds at most one interval per depth, regardless of how many suffixes each contains.
    """

    _ANY_DEPTH = 2**31

    def __init__(self, serialized: Iterable[list[int]] = ()):
        self.intervals: list[tuple[int, SuffixLocation]] = [
            (depth, tuple(location)) for depth, *location in serialized
        ]

    def listed(self) -> list[list[int]]:
        return [[depth, *location] for depth, location in self.intervals]

    def narrow(self, depth: int) -> None:
        """Cap the open intervals at ``depth``, the LCP of the current suffix and the next one scanned."""
        earliest = None
        while self.intervals and self.intervals[-1][0] >= depth:
            _, earliest = self.intervals.pop()
        if earliest and depth:
            self.intervals.append((depth, earliest))

    def visit(self, location: SuffixLocation) -> int:
        """Push a suffix and return its longest match length with any scanned suffix at an earlier location."""
        while self.intervals and self.intervals[-1][1] > location:
            self.intervals.pop()
        match_length = self.intervals[-1][0] if self.intervals else 0
        self.intervals.append((self._ANY_DEPTH, location))
        return match_length

    def cross(self, lowest: int, exit_intervals: list[list[int]]) -> None:
        """Advance past a whole block, given its minimum LCP and the intervals left open by scanning it alone."""
        self.narrow(lowest)
        for depth, *location in exit_intervals:
            self.visit(tuple(location))
            self.narrow(depth)


def _init_scan_stacks(entering: pa.Table | None = None) -> dict[str, _IntervalStack]:
    """Create one stack per scan direction, initialized from the row in ``entering`` if there is one."""
    return {
        direction: _IntervalStack(entering[direction][0].as_py() if entering else ())
        for direction in ("forward", "backward")
    }


def _scan_block(
    block: pa.Table, forward: _IntervalStack, backward: _IntervalStack
) -> list[int]:
    locations = list(
        zip(
            block["sequence_id"].to_numpy().tolist(), block["start"].to_numpy().tolist()
        )
    )
    lcps = block["lcp"].to_numpy().tolist()
    lengths = []
    for location, lcp in zip(locations, lcps):
        forward.narrow(lcp)
        lengths.append(forward.visit(location))
    for index in reversed(range(len(locations))):
        lengths[index] = max(lengths[index], backward.visit(locations[index]))
        backward.narrow(lcps[index])
    return lengths


def _scan_across_blocks(ends: pa.Table, stacks: dict[str, _IntervalStack]) -> pa.Table:
    """Advance the stacks across adjacent block summaries and return the intervals open on entry to each block."""
    ends = ends.sort_by("block")
    rows, entry_intervals = ends.to_pylist(), {}
    for direction, step in (("forward", 1), ("backward", -1)):
        states = []
        for row in rows[::step]:
            states.append(stacks[direction].listed())
            stacks[direction].cross(row["lowest"], row[direction])
        entry_intervals[direction] = _to_interval_array(states[::step])
    return pa.table({"block": ends["block"], **entry_intervals})


def _summarize_block(block: pa.Table) -> pa.Table:
    stacks = _init_scan_stacks()
    _scan_block(block.sort_by("position"), **stacks)
    return _ends(block["block"], stacks, block["lcp"])


def _summarize_group(ends: pa.Table) -> pa.Table:
    stacks = _init_scan_stacks()
    _scan_across_blocks(ends, stacks)
    return _ends(ends["group"], stacks, ends["lowest"])


def _propagate_entry_intervals(ends: pa.Table, entering: pa.Table) -> pa.Table:
    return _scan_across_blocks(ends, _init_scan_stacks(entering))


def _compute_block_matches(block: pa.Table, entering: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    lengths = pa.array(_scan_block(block, **_init_scan_stacks(entering)), pa.int32())
    return block.select(["sequence_id", "start"]).append_column("length", lengths)


def _ends(
    block: pa.ChunkedArray, stacks: dict[str, _IntervalStack], lcps: pa.ChunkedArray
) -> pa.Table:
    exit_intervals = {
        direction: _to_interval_array([stack.listed()])
        for direction, stack in stacks.items()
    }
    return pa.table(
        {"block": block[:1], **exit_intervals, "lowest": [int(lcps.to_numpy().min())]}
    )


def _to_interval_array(states: list[list[list[int]]]) -> pa.Array:
    return pa.array(states, pa.list_(pa.list_(pa.int64())))
