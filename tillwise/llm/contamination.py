"""Detect benchmark contamination in a corpus using approximate string matching.

If an item within k edits of a passage is split into k + 1 pieces, at least one piece occurs unchanged in
the passage. Texts are therefore searched only for exact pieces, and edit distance is computed only around
the hits, with the bit-parallel algorithm of Myers, "A Fast Bit-Vector Algorithm for Approximate String
Matching Based on Dynamic Programming" (1999).

An edit inserts, deletes or replaces one word. Comparisons ignore case and punctuation.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.llm.arrays import extend_ngram_hashes, hash_ngrams, lengths_to_offsets
from tillwise.llm.batches import apply_text_udf, sanitize_text
from tillwise.llm.words import Words
from tillwise.sources.scratch import materialize

# Approximate text size of each indexed and broadcast block of items. Each block takes one pass over the corpus.
BLOCK_BYTES = 16 * 1024 * 1024
# Maximum words in a lookup key. Longer pieces are indexed by their prefix, which is selective enough.
KEY_WORDS = 8

_FILTER_SHIFT = np.uint64(64 - 23)
_LEAKS = "array<struct<item_id bigint, edits int, item_words int, end_word int>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Allow edits to up to ``edit_percent`` of an item's words, provided at least ``min_words`` remain.

    Items shorter than ``min_words`` are skipped because they would match ordinary texts by chance.
    """

    edit_percent: int = 20
    min_words: int = 6

    def budget(self, n_words: int) -> int:
        return min(n_words * self.edit_percent // 100, n_words - max(self.min_words, 1))


def find_leaks(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items (``item_id``, ``text``) found in each document.

    Each leak has the ``item_id``, the minimum edit distance to a passage (``edits``), the item's word count
    (``item_words``), and the exclusive end offset in words of the first best match (``end_word``).
    Leaks are sorted. Null and blank texts match nothing on either side, and duplicate items count
    once. Document rows are searched independently, regardless of id, and are not shuffled.
    """
    items = materialize(
        items.select(
            F.col("item_id").cast("bigint"), sanitize_text().alias("text")
        ).distinct()
    )
    n_blocks = max(
        math.ceil(
            items.agg(sum_or_zero(F.octet_length("text") + 16)).first()[0] / BLOCK_BYTES
        ),
        1,
    )
    docs = docs.withColumn("leaks", F.array().cast(_LEAKS))
    for block_id in range(n_blocks):
        if block_id:
            docs = materialize(docs)
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        docs = docs.withColumn(
            "leaks",
            F.sort_array(
                F.concat("leaks", _build_leaks_column(block_items, tolerance))
            ),
        )
    return docs


def drop_contaminated(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a benchmark item, leaving the rest unchanged."""
    with_leaks = find_leaks(
        docs.select("text", F.struct("*").alias("row")), items, tolerance
    )
    return with_leaks.filter(F.size("leaks") == 0).select("row.*")


def expand_with_line_windows(items: DataFrame, min_words: int = 10) -> DataFrame:
    """Append each item's shortest windows of whole lines with at least ``min_words`` words, under the same id.

    Line deduplication can remove parts of a leaked item, and the remaining fragments are still leaks.
    """
    item_lines = items.select("item_id", F.split("text", "\n").alias("lines"))
    with_counts = item_lines.withColumn(
        "words", F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+")))
    )

    def build_window(_line: Column, start: Column) -> Column:
        def extend_window(acc: Column, n_words: Column) -> Column:
            return F.when(
                acc[1] < min_words, F.array(acc[0] + 1, acc[1] + n_words)
            ).otherwise(acc)

        def join_lines(acc: Column) -> Column:
            return F.when(
                acc[1] >= min_words,
                F.array_join(F.slice("lines", start + 1, acc[0]), "\n"),
            )

        # The accumulator is [line count, word count].
        return F.aggregate(
            F.slice("words", start + 1, F.size("words")),
            F.lit([0, 0]),
            extend_window,
            join_lines,
        )

    windows = with_counts.select(
        "item_id", F.explode(F.array_compact(F.transform("lines", build_window)))
    )
    return items.select("item_id", "text").union(windows)


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    # Each column of the edit-distance matrix is encoded as bit vectors of its +1 and -1 vertical deltas.
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class PieceIndex:
    """An index of the pieces in a block of benchmark items, keyed by n-gram hash."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, tolerance: MatchTolerance
    ):
        words = _normalize_words(texts)
        self._item_ids = item_ids
        self._words = words.hashes()
        self._offsets = lengths_to_offsets(words.counts)
        self._budgets = [tolerance.budget(n_words) for n_words in words.counts.tolist()]
        pieces = [
            (item, start, min(end - start, KEY_WORDS))
            for item, (n_words, max_edits) in enumerate(
                zip(words.counts.tolist(), self._budgets)
            )
            if max_edits >= 0
            for start, end in pairwise(
                n_words * i // (max_edits + 1) for i in range(max_edits + 2)
            )
        ]
        items, starts, lengths = np.array(pieces, np.int64).reshape(-1, 3).T
        self._lengths = set(lengths.tolist())
        keys = np.zeros(len(pieces), np.uint64)
        for length in self._lengths:
            mask = lengths == length
            keys[mask] = hash_ngrams(self._words, length)[
                self._offsets[items[mask]] + starts[mask]
            ]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order]
        self._starts = starts[order]
        self._may_be_key = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        self._may_be_key[keys >> _FILTER_SHIFT] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple[int | None, int, int, int]]]:
        words = _normalize_words(texts)
        hashes = words.hashes()
        offsets = lengths_to_offsets(words.counts)
        alignments: dict[tuple[int, int], set[int]] = defaultdict(set)
        for position, piece in self._hits(hashes):
            row = words.rows[position]
            alignments[row, self._items[piece]].add(
                int(position - offsets[row] - self._starts[piece])
            )

        leaks = [[] for _ in range(len(texts))]
        for (row, item), starts in alignments.items():
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            text = hashes[offsets[row] : offsets[row + 1]]
            max_edits = self._budgets[item]
            edits, end = min(
                _verify_candidates(pattern, text, sorted(starts), max_edits)
            )
            if edits <= max_edits:
                leaks[row].append((self._item_ids[item], edits, len(pattern), end))
        return leaks

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the starting word position and piece index of each index hit."""
        ngrams = hashes
        for length in range(1, max(self._lengths, default=0) + 1):
            if length > 1:
                ngrams = extend_ngram_hashes(ngrams[:-1], hashes[length - 1 :])
            if length in self._lengths:
                positions = np.flatnonzero(self._may_be_key[ngrams >> _FILTER_SHIFT])
                starts, ends = (
                    np.searchsorted(self._keys, ngrams[positions], side)
                    for side in ("left", "right")
                )
                for hit in np.flatnonzero(ends > starts):
                    yield from (
                        (positions[hit], piece)
                        for piece in range(starts[hit], ends[hit])
                    )


def _verify_candidates(
    pattern: list[int], text: np.ndarray, starts: list[int], max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the best match in each range around the sorted candidate ``starts``, merging overlapping ranges."""
    ranges: list[list[int]] = []
    for start in starts:
        begin = max(start - max_edits, 0)
        end = start + len(pattern) + max_edits
        if ranges and begin <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([begin, end])
    for begin, end in ranges:
        edits, match_end = find_best_match(pattern, text[begin:end].tolist())
        yield edits, begin + match_end


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
    )


def _build_leaks_column(items: DataFrame, tolerance: MatchTolerance) -> Column:
    block = items.toArrow()
    index = PieceIndex(
        block["item_id"].to_pylist(), block["text"].combine_chunks(), tolerance
    )
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)

    def search_texts(texts: pa.Array) -> pa.Array:
        fields = [
            ("item_id", pa.int64()),
            *((name, pa.int32()) for name in ("edits", "item_words", "end_word")),
        ]
        return pa.array(broadcast_index.value.leaks(texts), pa.list_(pa.struct(fields)))

    return apply_text_udf(items.sparkSession, search_texts, _LEAKS, sanitize_text())
