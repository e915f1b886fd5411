"""Incrementally refresh monthly product totals from export files, reading each file once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cents_to_euros, gross_cents
from tillwise.operators.lines import ingest_transactions
from tillwise.sources.scratch import broadcast_if_small, materialize
from tillwise.sources.text import source_file_name
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.feed import watch
from tillwise.streaming.runner import SinkConfig, run_queries
from tillwise.streaming.sinks import (
    make_additive_merge,
    merge_batch,
    read_log,
    write_log,
)


def refresh_monthly_totals(spark: SparkSession, input_dir: str, to: SinkConfig) -> None:
    """Merge new export files into the per-product ``monthly_totals`` without rereading earlier files.

    Files are deduplicated by name, so a redelivered file counts once, even from another directory.
    The ``loaded_files`` log records how many transactions each file added, and in which batch.
    """
    run_queries(spark, lambda: [_start_refresh_query(spark, input_dir, to)])


def read_loaded_files(spark: SparkSession, output: str) -> DataFrame:
    return read_log(
        spark, f"{output}/loaded_files", "file_name string, transactions bigint"
    )


def read_monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    totals = VersionedTable(spark, f"{output}/monthly_totals").read()
    return totals.select(
        utc.format_month("month").alias("month"),
        "product",
        cents_to_euros("gross").alias("revenue"),
        "units",
        "transactions",
    )


def _start_refresh_query(
    spark: SparkSession, input_dir: str, to: SinkConfig
) -> StreamingQuery:
    lines = (
        watch(spark, input_dir)
        .load(format="text")
        .select("_metadata.file_path", "value")
        .toDF("uri", "line")
    )

    def aggregate_sales(new_lines: DataFrame) -> DataFrame:
        agg_exprs = (F.sum(gross_cents()), F.sum("quantity"), F.count("*"))
        totals_by_uri = (
            ingest_transactions(new_lines)
            .groupBy("uri", utc.month_start("date"), "product")
            .agg(*agg_exprs)
        )
        return totals_by_uri.toDF(
            "uri", "month", "product", "gross", "units", "transactions"
        )

    table = VersionedTable(
        spark, to.path("monthly_totals"), part=F.coalesce(F.year("month"), F.lit(0))
    )
    table.create_if_missing(aggregate_sales(lines).drop("uri").schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loaded_files = read_loaded_files(batch_df.sparkSession, to.output).filter(
            F.col("batch_id") < batch_id
        )
        new_files = broadcast_if_small(
            _deduplicate_files(batch_df).join(loaded_files, "file_name", "left_anti")
        )
        batch_totals = materialize(
            aggregate_sales(batch_df.join(new_files, "uri", "left_semi"))
        )
        merge_batch(
            table,
            batch_totals.drop("uri"),
            batch_id,
            make_additive_merge(["month", "product"]),
        )
        by_file = new_files.join(batch_totals, "uri", "left").groupBy("file_name")
        write_log(
            by_file.agg(sum_or_zero("transactions").alias("transactions")),
            to.path("loaded_files"),
            batch_id,
        )

    return to.start("monthly_totals", lines, process_batch)


def _deduplicate_files(lines: DataFrame) -> DataFrame:
    """Return ``uri`` and ``file_name`` for one copy of each file. Part files in a ``file_name=`` directory form one copy."""
    copy_uri = F.regexp_replace("uri", r"(/file_name=[^/]*)/[^/]*\z", "$1")
    files = (
        lines.select("uri")
        .distinct()
        .withColumn("file_name", source_file_name(F.col("uri")))
    )
    is_first = F.rank().over(Window.partitionBy("file_name").orderBy(copy_uri)) == 1
    return files.withColumn("is_first", is_first).filter("is_first").drop("is_first")
