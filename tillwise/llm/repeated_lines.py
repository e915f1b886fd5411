"""Line-level deduplication: remove repeated runs of lines, keeping the first occurrence.

A line that occurs only once cannot be part of a repeated run, so documents are split into runs of
recurring lines. Identical runs are deduplicated to their first occurrence. A suffix array over the
remaining line ids gives the longest previous match at each position, and thus the maximal repeats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    merge_spans,
    extract_outside_spans,
    spans_or_empty,
    total_span_length,
    join_document_results,
)
from tillwise.llm.prefix_doubling import (
    find_longest_previous_matches,
    build_suffix_array,
)
from tillwise.sources.scratch import Materializer, write_scratch_table, working_tables

MIN_CHARS = 20


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts at an earlier position in the corpus.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, excluding line breaks, so a
    blank line or closing brace is only removed as part of a longer run. Lines are split on line feeds and
    compared exactly. Runs never cross documents, but may overlap their earlier occurrence. Positions are
    ordered by ``doc_id`` (nulls last), then by text hash, then by line number.

    Adds ``n_lines`` (the input line count), ``n_removed_lines`` and ``removed`` (zero-based line spans,
    end exclusive). Null text stays null and has no lines. Rows with the same id and text are treated as
    a single document and get the same result.
    """
    with working_tables(docs.sparkSession) as materialize:
        duplicate_runs = _find_duplicate_runs(
            materialize(_find_recurring_runs(docs, materialize)), materialize
        )
        meets_min_length = (F.col("chars") >= min_chars) & (
            F.col("end") - F.col("start") >= min_lines
        )
        duplicate_spans = write_scratch_table(
            merge_spans(duplicate_runs.filter(meets_min_length))
        )

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        lines = F.split("text", "\n")
        spans = spans_or_empty(doc_result)
        n_lines = F.coalesce(F.array_size(lines), F.lit(0))
        remaining_text = F.array_join(
            F.flatten(extract_outside_spans(lines, n_lines, spans, F.slice)), "\n"
        )
        return {
            "text": F.when(doc_result.isNull(), F.col("text")).otherwise(
                remaining_text
            ),
            "n_lines": n_lines.cast("bigint"),
            "n_removed_lines": total_span_length(spans),
            "removed": spans,
        }

    return join_document_results(docs, duplicate_spans, build_output_columns)


def _find_recurring_runs(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Find maximal runs of recurring lines, with their ``first_line``, ``symbols`` (line ids) and ``chars`` per line."""
    lines = materialize(
        docs.select(*document_key(), F.split("text", "\n").alias("lines"))
        .select(*DOCUMENT_KEY, F.posexplode("lines").alias("line_no", "line"))
        .select(
            *DOCUMENT_KEY,
            "line_no",
            F.length("line").alias("chars"),
            F.xxhash64("line").alias("hash"),
            F.hash("line").alias("second_hash"),
        )
    )
    line_key = ["hash", "second_hash", "chars"]
    recurring_lines = lines.groupBy(*line_key).count().filter(F.col("count") > 1)
    line_ids = materialize(
        recurring_lines.select(
            *line_key, F.monotonically_increasing_id().alias("line_id")
        )
    )
    sorted_lines = F.sort_array(F.collect_list("line"))
    return (
        lines.join(line_ids, line_key)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("line_no", "line_id", "chars"))).alias(
                "lines"
            )
        )
        .select(*DOCUMENT_KEY, F.posexplode("lines").alias("recurring_before", "line"))
        .groupBy(
            *DOCUMENT_KEY,
            (F.col("line.line_no") - F.col("recurring_before")).alias("unique_before"),
        )
        .agg(
            F.min("line.line_no").alias("first_line"),
            sorted_lines["line_id"].alias("symbols"),
            sorted_lines["chars"].alias("chars"),
        )
        .withColumn("content", F.unhex(F.md5(F.col("symbols").cast("string"))))
    )


def _find_duplicate_runs(
    recurring_runs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find maximal runs that also occur earlier, with their line range (``start`` to ``end``) and total ``chars``."""
    position = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY, "first_line"
    )
    first_occurrences = materialize(
        recurring_runs.groupBy("content")
        .agg(
            F.min(position).alias("place"),
            F.first("symbols").alias("symbols"),
            F.first("chars").alias("chars"),
        )
        .orderBy("place")
        .withColumn("sequence_id", F.monotonically_increasing_id())
    )
    duplicates = recurring_runs.join(
        first_occurrences.select("content", "place"), "content"
    ).filter(position != F.col("place"))
    full_matches = duplicates.select(
        *DOCUMENT_KEY, _make_line_span(F.lit(0), F.size("chars")).alias("run")
    )

    matches = find_longest_previous_matches(
        build_suffix_array(first_occurrences, materialize), materialize
    ).filter(F.col("length") > 0)
    maximal_matches = (
        matches.groupBy("sequence_id", (F.col("start") + F.col("length")).alias("end"))
        .agg(F.min("start").alias("start"))
        .groupBy("sequence_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    )
    line_spans = F.transform(
        "runs", lambda run: _make_line_span(run["start"], run["end"])
    )
    partial_matches = first_occurrences.select("sequence_id", "place.*", "chars").join(
        maximal_matches, "sequence_id"
    )
    return full_matches.union(
        partial_matches.select(*DOCUMENT_KEY, F.explode(line_spans))
    ).select(*DOCUMENT_KEY, "run.*")


def _make_line_span(start: Column, end: Column) -> Column:
    """Convert offsets within a run to a span of document line numbers with its character count."""
    n_chars = F.aggregate(
        F.slice("chars", start + 1, end - start),
        F.lit(0),
        lambda acc, length: acc + length,
    )
    first_line = F.col("first_line")
    return F.struct(
        (first_line + start).alias("start"),
        (first_line + end).alias("end"),
        n_chars.alias("chars"),
    )
