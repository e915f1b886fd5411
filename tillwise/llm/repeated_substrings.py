"""Exact substring deduplication using per-bucket suffix arrays.

A window is a substring of ``min_bytes`` bytes. Identical windows have the same minimizer (the q-gram
with the lowest hash), so minimizers partition the suffixes into buckets that can be sorted independently.
Adjacent windows usually share a minimizer and are shuffled together as a single segment.

Segments initially hold only metadata. Content is fetched only for recurring minimizers, and only once
per distinct segment. Each task then sorts its buckets' suffixes by bucket-pointer refinement. Buckets
too large for one task are first split across the cluster on progressively longer parts of their windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    get_string_buffers,
    extend_ngram_hashes,
    mix_hashes,
    lengths_to_offsets,
    positions_in_sequences,
    starts_run,
)
from tillwise.llm.batches import Batches, map_batches
from tillwise.llm.bucket_refinement import compute_bucket_pointers, encode_q_grams
from tillwise.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    merge_spans,
    extract_outside_spans,
    spans_or_empty,
    total_span_length,
    join_document_results,
)
from tillwise.sources.scratch import Materializer, write_scratch_table, working_tables

MIN_BYTES = 200
MINIMIZER_BYTES = 32
# Buckets with more distinct segments than this are treated as skewed and split across the cluster.
BUCKET_SEGMENTS = 2_000
# Approximate number of positions processed at once, chosen so the arrays fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

_SEGMENT = ["bucket", "fingerprint"]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Matching uses the UTF-8
    bytes of the input and never crosses documents. Adds ``n_bytes``, ``n_removed``, ``removed`` (the
    maximal spans, end exclusive) and ``kept`` (the remaining bytes). A span may split a multi-byte
    character, so ``kept`` is binary. Null text is treated as empty. Every row counts as an occurrence, so
    duplicate rows match each other and all lose their text. Ids may be null or duplicated.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(*document_key(), content.alias("content"))
    with working_tables(docs.sparkSession) as materialize:
        duplicate_spans = write_scratch_table(
            merge_spans(_find_repeated_spans(texts, min_bytes, materialize))
        )

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        spans = spans_or_empty(doc_result)
        n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
        remaining_parts = extract_outside_spans(content, n_bytes, spans, F.substring)
        return {
            "n_bytes": n_bytes.cast("bigint"),
            "n_removed": total_span_length(spans),
            "removed": spans,
            "kept": F.array_join(remaining_parts.cast("array<string>"), "").cast(
                "binary"
            ),
        }

    return join_document_results(docs, duplicate_spans, build_output_columns)


def _find_repeated_spans(
    texts: DataFrame, window_size: int, materialize: Materializer
) -> DataFrame:
    segments = materialize(_build_segments(texts, window_size))
    recurring_buckets = (
        segments.groupBy("bucket")
        .agg(F.sum("repeats").alias("n"))
        .filter(F.col("n") > 1)
        .select("bucket")
    )
    candidates = materialize(
        segments.join(materialize(recurring_buckets), "bucket", "left_semi")
    )
    repeated_windows = materialize(
        _find_repeated_windows(
            materialize(_deduplicate_segments(candidates, texts, window_size)),
            window_size,
            window_size,
            materialize,
        )
    )
    last_start = (
        F.col("start") + (F.col("repeats") - 1) * F.col("n_windows") + F.col("last")
    )
    span_columns = (
        (F.col("start") + F.col("first")).alias("start"),
        (last_start + window_size).alias("end"),
    )
    # Duplicate rows produce identical spans. Deduplicate them here to avoid skewing their document's task.
    return (
        candidates.join(repeated_windows, _SEGMENT)
        .select(*DOCUMENT_KEY, *span_columns)
        .distinct()
    )


def _build_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Split texts into runs of ``n_windows`` windows from ``start`` that share a minimizer, hashed as ``bucket``.

    A window's column is its offset relative to the minimizer, so identical windows have the same column.
    ``column`` refers to the first window. In periodic text, one row represents ``repeats`` identical runs.
    """

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = get_string_buffers(batch["content"])
            for chunk_start in range(0, len(data) - window_size + 1, CHUNK_BYTES):
                chunk = data[chunk_start : chunk_start + CHUNK_BYTES + window_size - 1]
                rows, segment_columns = _segment_chunk(
                    chunk, offsets - chunk_start, window_size
                )
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in DOCUMENT_KEY}
                    | segment_columns
                )

    schema = "doc_id bigint, text_hash bigint, bucket bigint, fingerprint bigint"
    return map_batches(
        texts,
        segment_batches,
        f"{schema}, start int, n_windows int, column int, repeats int",
    )


def _segment_chunk(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    gram_size = min(MINIMIZER_BYTES, (window_size + 1) // 2)
    hashes, minimizer_positions = _compute_minimizers(data, window_size, gram_size)
    is_start = starts_run(minimizer_positions)
    boundaries = np.concatenate([offsets, offsets - window_size + 1])
    is_start[
        boundaries[(boundaries >= 0) & (boundaries < len(minimizer_positions))]
    ] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(minimizer_positions))
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_within_text = starts + window_size <= offsets[rows + 1]
    starts, sizes, rows = (
        starts[is_within_text],
        sizes[is_within_text],
        rows[is_within_text],
    )

    view = memoryview(data)
    contents = (
        view[start : start + size + window_size - 1]
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    fingerprints = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(starts)
    )
    run_starts = np.flatnonzero(starts_run(fingerprints) | starts_run(rows))
    repeats = np.diff(run_starts, append=len(starts))
    starts, rows = starts[run_starts], rows[run_starts]
    return rows, {
        "bucket": hashes[minimizer_positions[starts]].view(np.int64),
        "fingerprint": fingerprints[run_starts].view(np.int64),
        "start": (starts - offsets[rows]).astype(np.int32),
        "n_windows": sizes[run_starts].astype(np.int32),
        "column": (
            starts + window_size - gram_size - minimizer_positions[starts]
        ).astype(np.int32),
        "repeats": repeats.astype(np.int32),
    }


def _compute_minimizers(
    data: np.ndarray, window_size: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all q-gram hashes and the position of each window's minimizer, taking the leftmost on ties."""
    hashes = encode_q_grams(data, min(gram_size, 8))
    for step in _doubling_steps(8, gram_size):
        hashes = extend_ngram_hashes(hashes[:-step], hashes[step:])
    hashes = mix_hashes(hashes[: len(data) - gram_size + 1])
    rolling_min = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window_size - gram_size + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    return hashes, rolling_min.astype(np.uint32)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a range from ``width`` to ``target_width`` by merging it with a shifted copy."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Return each distinct segment with its number of ``copies`` and the ``content`` of its first occurrence."""
    distinct_segments = segments.groupBy(*_SEGMENT, "column", "n_windows").agg(
        F.sum("repeats").alias("copies"),
        F.min(F.struct(*DOCUMENT_KEY, "start")).alias("place"),
    )
    segment_list = F.collect_list(
        F.struct(*_SEGMENT, "column", "copies", "n_windows", "place.start")
    )
    segments_by_doc = distinct_segments.groupBy(
        F.struct("place.doc_id", "place.text_hash").alias("key")
    ).agg(segment_list.alias("wanted"))

    def add_content(segment: Column) -> Column:
        content = F.substring(
            "content", segment["start"] + 1, segment["n_windows"] + window_size - 1
        )
        return segment.withField("content", content).dropFields("n_windows", "start")

    source_docs = texts.select(F.struct(*DOCUMENT_KEY).alias("key"), "content").join(
        segments_by_doc, "key"
    )
    return source_docs.select(F.inline(F.transform("wanted", add_content))).distinct()


def _find_repeated_windows(
    segments: DataFrame, window_size: int, band_width: int, materialize: Materializer
) -> DataFrame:
    """Find the ranges (``first`` to ``last``) of windows in each distinct segment that occur more than once.

    A bucket spans ``band_width`` columns. A single-column bucket holds one distinct window, ending the recursion.
    """
    skewed_buckets = materialize(
        segments.groupBy("bucket")
        .count()
        .filter(F.col("count") > BUCKET_SEGMENTS)
        .select("bucket")
    )
    if band_width == 1 or skewed_buckets.isEmpty():
        return _sort_buckets(segments, window_size)

    band_width = max(band_width // 8, 1)
    subsegments = materialize(
        _split_segments(
            segments.join(skewed_buckets, "bucket", "left_semi"),
            window_size,
            band_width,
        )
    )
    distinct_subsegments = materialize(
        subsegments.groupBy(*_SEGMENT, "column", "content").agg(
            F.sum("copies").alias("copies")
        )
    )
    subsegment_repeats = subsegments.join(
        materialize(
            _find_repeated_windows(
                distinct_subsegments, window_size, band_width, materialize
            )
        ),
        _SEGMENT,
    )
    skewed_repeats = subsegment_repeats.select(
        "whole.*", F.col("shift") + F.col("first"), F.col("shift") + F.col("last")
    )
    return _sort_buckets(
        segments.join(skewed_buckets, "bucket", "left_anti"), window_size
    ).union(skewed_repeats)


def _split_segments(
    segments: DataFrame, window_size: int, band_width: int
) -> DataFrame:
    """Split segments into bands of ``band_width`` columns, and rebucket each on the bytes all its windows share."""
    column, band = F.col("column"), F.col("band")
    end = column + F.length("content") - window_size + 1
    start = F.greatest(band, column)
    content = F.substring(
        "content",
        start - column + 1,
        F.least(band + band_width, end) - start + window_size - 1,
    )
    shared_bytes = F.substring(
        "content", band + band_width - column, F.lit(window_size - band_width + 1)
    )
    return segments.withColumn(
        "band",
        F.explode(F.sequence(column - column % band_width, end - 1, F.lit(band_width))),
    ).select(
        F.struct(*_SEGMENT).alias("whole"),
        (start - column).alias("shift"),
        F.xxhash64("bucket", band, shared_bytes).alias("bucket"),
        F.xxhash64(content).alias("fingerprint"),
        start.alias("column"),
        content.alias("content"),
        "copies",
    )


def _sort_buckets(segments: DataFrame, window_size: int) -> DataFrame:
    def find_partition_repeats(batches: Batches) -> Batches:
        for chunk in _rebatch_by_bucket(batches):
            yield _find_repeats_in_chunk(chunk, window_size)

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        partitioned,
        find_partition_repeats,
        "bucket bigint, fingerprint bigint, first int, last int",
    )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup batches sorted by bucket so that no bucket is split across chunks."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        bucket_starts = np.flatnonzero(starts_run(batch["bucket"].to_numpy()))
        chunk_starts = bucket_starts[
            starts_run(
                get_string_buffers(batch["content"])[1][bucket_starts] // CHUNK_BYTES
            )
        ]
        yield from (
            batch[start:end] for start, end in zip(chunk_starts, chunk_starts[1:])
        )
        remainder = batch[chunk_starts[-1] :]
    if remainder is not None:
        yield remainder


def _find_repeats_in_chunk(chunk: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data, offsets = get_string_buffers(chunk["content"])
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(chunk)), sizes)
    positions = positions_in_sequences(sizes)
    suffix_lengths = sizes[rows] - positions
    # Suffixes can only match within the same bucket and column. Columns are always below 2 * window_size.
    base_classes = (
        2 * window_size * lengths_to_offsets(starts_run(chunk["bucket"].to_numpy()))[1:]
        + chunk["column"].to_numpy()
    )
    pointers = compute_bucket_pointers(
        data, suffix_lengths, base_classes[rows] + positions, window_size
    )

    window_starts = np.flatnonzero(suffix_lengths >= window_size)
    occurrences = np.bincount(
        pointers[window_starts], chunk["copies"].to_numpy()[rows[window_starts]]
    )
    repeated_starts = window_starts[occurrences[pointers[window_starts]] > 1]
    is_range_start = starts_run(
        repeated_starts - np.arange(len(repeated_starts))
    ) | starts_run(rows[repeated_starts])
    first_indices = repeated_starts[is_range_start]
    last_indices = repeated_starts[np.roll(is_range_start, -1)]
    ranges = {
        "first": positions[first_indices].astype(np.int32),
        "last": positions[last_indices].astype(np.int32),
    }
    return pa.record_batch(
        {name: chunk[name].take(rows[first_indices]) for name in _SEGMENT} | ranges
    )
