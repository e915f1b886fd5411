"""Streaming sources for the live sales feed.

A *feed* is a streaming DataFrame with the seven core columns plus ingestion metadata:
``file_name``, ``file_no`` and ``arrived_at``. ``date`` is null when the raw value, preserved
in ``date_text``, is not a valid timestamp. Empty strings are converted to null.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillwise.functions.columns import empty_as_null
from tillwise.functions.parsing import (
    get_csv_field,
    split_csv_line,
    is_non_blank,
    to_int32,
    to_number,
    to_time,
)
from tillwise.schema import CORE_COLUMNS
from tillwise.sources.filesystem import Location
from tillwise.sources.tables import TABLE_SCHEMAS
from tillwise.sources.text import source_file_name

# In a bundle, a line with this prefix gives the source file name for the rows that follow.
FILE_MARKER_PREFIX = "# "

# Matches the last number in a file name. A hyphen is a minus sign only at the start or after an underscore.
# The pattern is evaluated for every row, so it avoids backtracking over digit sequences.
_FILE_NUMBER_PATTERN = r"([\d-](?<!\d\d|[^_]-)\d*+(?<=\d))\D*+\z"
_ARRIVAL_SECOND_PATTERN = r"\Aarrived(-?\d{1,11})_"


def watch(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a stream reader that watches ``input_dir`` recursively, creating the directory if needed."""
    Location(spark, input_dir).make_folder()
    # By default Spark silently skips a file that is a week older than the newest one.
    reader = spark.readStream.options(
        path=input_dir, recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader
        if max_files_per_trigger is None
        else reader.option("maxFilesPerTrigger", max_files_per_trigger)
    )


def read_transaction_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Read a directory of CSV files with headers as a feed. Malformed fields become null and never fail the stream.

    Each file's first line is skipped, as are lines containing only spaces. The first seven fields map to
    the core columns and extra fields are ignored. ``file_no`` is the last number in the file name.
    ``arrived_at`` is the file's modification time, unless the name starts with ``arrived<Unix seconds>_``,
    which survives copying. If ``max_files_per_trigger`` is None, each micro-batch reads all new files.

    Spark lists, opens and tracks every file, and for small files this overhead far exceeds the cost of the rows.
    Many files can therefore be delivered as one *bundle*: a gzipped CSV file with a header in a ``bundle=<any>``
    directory, with a ``# <name>`` marker line before each file's rows. A bundle yields the same feed as the
    individual files, but they are read together and count as one towards ``max_files_per_trigger``.
    """
    lines = _assign_source_files(
        watch(spark, input_dir, max_files_per_trigger).load(format="text")
    )
    arrival_from_name = F.timestamp_seconds(
        F.regexp_extract("file_name", _ARRIVAL_SECOND_PATTERN, 1).try_cast("bigint")
    )
    trim_chars = F.lit(" \t")
    return (
        lines.filter(is_non_blank("line"))
        .withColumn("cells", split_csv_line("line"))
        .select(
            *(
                get_csv_field("cells", index).alias(name)
                for index, name in enumerate(CORE_COLUMNS)
            ),
            "file_name",
            F.coalesce(arrival_from_name, "modified_at").alias("arrived_at"),
            extract_file_number("file_name").alias("file_no"),
        )
        .withColumn("date_text", F.btrim("date", trim_chars))
        .withColumn("date", to_time("date_text"))
        .withColumn("price", to_number(F.btrim("price", trim_chars)))
        .withColumn("quantity", to_int32("quantity"))
    )


def extract_file_number(file_name_col: str) -> Column:
    return F.regexp_extract(file_name_col, _FILE_NUMBER_PATTERN, 1).try_cast("bigint")


def read_recorded_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of Parquet recordings as a feed."""
    return recording_to_feed(
        watch(spark, input_dir).load(format="parquet", schema=TABLE_SCHEMAS["tx_live"])
    )


def recording_to_feed(recording: DataFrame) -> DataFrame:
    """Convert recorded rows to the feed schema, using the original file number as the file name."""
    return (
        recording.withColumn("file_name", F.col("file_no").cast("string"))
        .withColumns({name: empty_as_null(name) for name in ("product", "category")})
        .withColumn("date_text", empty_as_null("date"))
        .withColumn("date", to_time("date"))
    )


def filter_valid_event_time(feed: DataFrame) -> DataFrame:
    """Return the rows with a non-null event time."""
    return feed.filter(F.col("date").isNotNull())


def _assign_source_files(raw_lines: DataFrame) -> DataFrame:
    """Drop header lines by position and forward-fill file names from the markers in a bundle.

    Streaming DataFrames have no expression for either step, so this relies on a task reading each file
    in order, and a gzipped file from its start.
    """

    def forward_fill_markers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_split = last_marker = None
        for batch in batches:
            splits = batch["split"].to_numpy()
            is_split_start = np.append(
                splits[0] != last_split, splits[1:] != splits[:-1]
            )
            is_header = is_split_start & (batch["offset"].to_numpy() == 0)
            is_marker = batch["label"].is_valid().to_numpy(zero_copy_only=False)
            is_file_start = is_split_start | is_marker
            start_markers = batch["label"].filter(is_file_start)
            markers = pa.concat_arrays(
                [pa.array([last_marker], start_markers.type), start_markers]
            ).take(np.cumsum(is_file_start))
            last_split = splits[-1]
            last_marker = markers[-1].as_py()
            paths = pc.if_else(markers.is_null(), batch["path"], None)
            annotated = (
                batch.select(["line", "modified_at"])
                .append_column("label", markers)
                .append_column("path", paths)
            )
            yield annotated.filter(~(is_header | is_marker))

    line = F.col("value")
    uri = F.col("_metadata.file_path")
    path = F.substring_index(uri, "/", -2)
    in_bundle = uri.endswith(".gz") & path.startswith("bundle=")
    lines = raw_lines.select(
        line.alias("line"),
        path.alias("path"),
        F.when(
            line.startswith(FILE_MARKER_PREFIX) & in_bundle,
            F.substr(line, F.lit(len(FILE_MARKER_PREFIX) + 1)),
        ).alias("label"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.xxhash64(uri, "_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_block_start").alias("offset"),
    ).mapInArrow(
        forward_fill_markers,
        "line string, modified_at timestamp, label string, path string",
    )
    # Decoding a path is slow, and only lines without a file marker need it.
    return lines.select(
        "line",
        F.coalesce("label", source_file_name(F.col("path"))).alias("file_name"),
        "modified_at",
    )
