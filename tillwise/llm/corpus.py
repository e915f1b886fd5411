"""Helpers for joining operator results back to documents and working with spans."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.scratch import write_scratch_table

# The text hash distinguishes documents with duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` and add the columns ``build_columns`` derives from each result (null if unmatched)."""
    temp_col_name = f"finding_{uuid.uuid4().hex}"
    result = F.col(temp_col_name)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.xxhash64("text") == result["text_hash"]
    )
    joined = docs.join(
        results.select(F.struct("*").alias(temp_col_name)), join_condition, "left"
    )
    return joined.withColumns(build_columns(result)).drop(temp_col_name)


def drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. Texts are compared only for duplicate ids."""
    duplicate_ids = write_scratch_table(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    deduplicated = docs.join(duplicate_ids, join_condition, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("follows_gap").over(window))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def spans_or_empty(result: Column) -> Column:
    """Return the result's ``spans``, or an empty array if the document has no result."""
    return F.coalesce(result["spans"], F.array())


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def extract_outside_spans(
    sequence: Column, size: Column, spans: Column, slice_fn: Callable[..., Column]
) -> Column:
    """Return the segments of ``sequence`` outside the merged spans. ``slice_fn`` is ``slice`` or ``substring``."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], size)

    def extract_segments(value: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: slice_fn(value, start + 1, end - start)
        )

    # Bind ``sequence`` to a lambda argument so it is evaluated once rather than per span.
    return F.transform(F.array(sequence), extract_segments)[0]
