"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage takes
``(spark, docs, sf_dir)``, and all but the last preserve the input schema.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.contamination import drop_contaminated, expand_with_line_windows
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality import filter_by_quality, train_quality_model
from tillwise.llm.queries import read_corpus_table, read_training_labels
from tillwise.llm.repeated_lines import remove_repeated_lines
from tillwise.session import build_session
from tillwise.sources.parquet import write_table
from tillwise.sources.scratch import write_scratch_table, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop those it rejects. With no labels, keep all."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated lines and drop documents that become blank as a result.

    Documents that were already null or blank are kept. ``n_chars``, if present, is recomputed when the text changes.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_modified = F.col("n_removed_lines") > 0
    output_columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in output_columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = F.when(is_modified, n_chars).otherwise(
            output_columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        *(column.alias(name) for name, column in output_columns.items())
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group and drop duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a window of its lines. Null and blank texts are kept."""
    return drop_contaminated(
        docs, expand_with_line_windows(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs and sequence position. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in filter_stages:
            # Delete a stage's intermediate input as soon as its output is written.
            with cleanup_stack.pop_all():
                materialize = cleanup_stack.enter_context(working_tables(spark))
                docs = materialize(stage(spark, docs, sf_dir))
        return write_scratch_table(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    write_table(run(build_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
