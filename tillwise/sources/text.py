"""Read and write text files as DataFrames with one row per line.

A file too large for one task to write may be stored as a ``file_name=<name>`` directory of part files.
The readers treat such a directory as one logical file, with its parts concatenated in name order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sources.filesystem import Location, escape_glob
from tillwise.sources.scratch import broadcast_if_small

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def source_file_name(uri: Column) -> Column:
    """Extract the logical file name from ``uri``, a scan's ``_metadata.file_path``."""

    def percent_decode(text: Column) -> Column:
        return F.when(
            text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        ).otherwise(text)

    path_suffix = percent_decode(F.substring_index(uri, "/", -2))
    # Spark also escapes partition values in directory names, so decode a second time.
    partition_value = percent_decode(
        F.substring_index(F.substring_index(path_suffix, "/", 1), "=", -1)
    )
    return F.when(path_suffix.startswith("file_name="), partition_value).otherwise(
        F.substring_index(path_suffix, "/", -1)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, into a single ``line`` column."""
    return _scan_text(spark, path).toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``(file_name, line_no, line)``, numbered from 1 in each file.

    A first pass counts the lines in each input split to compute its line number offset,
    so large files are numbered in parallel without sorting their lines. File names must be
    unique under ``path``.
    """
    lines_df = read_lines_with_position(spark, path)
    preceding_splits_window = (
        Window.partitionBy("file_name")
        .orderBy(F.length("uri"), "uri", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = F.coalesce(
        F.sum("lines").over(preceding_splits_window), F.lit(0)
    )
    split_offsets_df = (
        lines_df.groupBy("uri", "split")
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .withColumn("file_name", source_file_name(F.col("uri")))
        .select(
            "uri",
            "split",
            "file_name",
            (preceding_line_count + 1 - F.col("first_serial")).alias("shift"),
        )
    )
    return lines_df.join(broadcast_if_small(split_offsets_df), ["uri", "split"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def read_first_lines(spark: SparkSession, path: str, limit: int) -> list[str]:
    """Return the first ``limit`` lines, reading files in name order and opening only as many as needed."""
    first_lines: list[str] = []
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        F.col("length") > 0
    )
    for (file_path,) in files_df.select("path").orderBy("path").take(limit):
        if len(first_lines) == limit:
            break
        lines_df = (
            read_lines_with_position(spark, escape_glob(file_path))
            .orderBy("split", "serial")
            .select("line")
        )
        first_lines += [row.line for row in lines_df.take(limit - len(first_lines))]
    return first_lines


def write_single_file(lines_df: DataFrame, path: str) -> None:
    """Write sorted lines to a single file, replacing any existing file only once the new one is complete.

    Tasks write part files in parallel, which are then concatenated in order.
    """
    target = Location(lines_df.sparkSession, path)
    staging_dir = target.parent.new_child("_draft")
    try:
        lines_df.write.text(str(staging_dir))
        part_names = sorted(
            staging_dir.names("part-"), key=lambda name: int(name.split("-")[1])
        )
        (staging_dir / "joined").write_joined(staging_dir / name for name in part_names)
        (staging_dir / "joined").move_over(target)
    finally:
        staging_dir.remove()


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file URI, input split and a sequence number that is consecutive within a split.

    A split is always read in the same order, so the numbering is stable across task retries.
    """
    # Pin the split size. By default it depends on the core count, so executor loss would renumber lines on a second pass.
    if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(_MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)
    return _scan_text(spark, path).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def take_first_line_per_partition(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each partition without scanning the rest."""
    # limit() is planned as a LocalLimit under a GlobalLimit. The DataFrame API does not expose LocalLimit alone.
    local_limit_plan = lines_df.limit(1)._jdf.queryExecution().analyzed().child()
    spark = lines_df.sparkSession
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def count_files(lines_df: DataFrame) -> int:
    """Count the input files without a JVM round trip per file name."""
    return len(lines_df._jdf.inputFiles())


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)
