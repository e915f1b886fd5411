"""Replay recorded data through a streaming job, for a backfill or to test a change.

The recording is staged as files, partitioned into a few *loads*. Loads are moved into the input
directory one at a time and the job runs until it has caught up, so every load after the first also
restarts the job from its checkpoint. Rows are delivered exactly as they were recorded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.schema import CORE_COLUMNS
from tillwise.sources.csv import CSV_OPTIONS
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import broadcast_if_small, materialize, new_scratch_path
from tillwise.streaming.feed import FILE_MARKER_PREFIX
from tillwise.streaming.runner import SinkConfig

# Larger files are split into parts that are written in parallel. Also the approximate size of a bundle.
ROWS_PER_PART = 100_000


class Replay:
    """A single replay in a new directory on shared storage. Stage a recording, then ``run`` a job."""

    def __init__(self, spark: SparkSession, num_loads: int = 2):
        base_dir = Location(spark, new_scratch_path(spark, "replay"))
        self._spark = spark
        self._loads = num_loads
        self._staged = base_dir / "staged"
        self._inbox = (base_dir / "inbox").make_folder()
        self._destination = SinkConfig(
            f"{base_dir}/output", f"{base_dir}/checkpoint", available_now=True
        )

    def stage_recording(self, recording: DataFrame, order_col: Column) -> "Replay":
        """Stage the feed as Parquet, range-partitioned into loads by the numeric ``order_col``."""
        recording.withColumn("load", self._load(recording, order_col)).write.parquet(
            str(self._staged), partitionBy="load"
        )
        return self

    def stage_csv_loads(self, recording: DataFrame) -> "Replay":
        """Stage the feed as large CSV files, for jobs that do not depend on the original file boundaries."""
        df = recording.select(
            *CORE_COLUMNS, self._load(recording, F.col("file_no")).alias("load")
        )
        df.write.options(**CSV_OPTIONS).partitionBy("load").csv(str(self._staged))
        return self

    def stage_csv_files(self, recording: DataFrame) -> "Replay":
        """Stage the feed as its original CSV files, each named by earliest arrival time and file number.

        Files are packed into bundles (see ``read_transaction_stream``), so the cost of a replay
        scales with the row count rather than the file count.
        """
        recording = recording.filter(F.col("file_no").isNotNull())
        file_name = F.format_string(
            "arrived%d_%d.csv", F.unix_seconds(F.min("arrived_at")), "file_no"
        ).alias("file_name")
        files = materialize(
            recording.groupBy("file_no").agg(
                F.count("*").alias("rows"), _part_count(), file_name
            )
        )
        num_bundles = (files.agg(F.sum("rows")).first()[0] or 0) // ROWS_PER_PART + 1
        load_id = self._load(files, F.col("file_no")).alias("load")
        key_cols = (
            load_id,
            F.pmod(F.xxhash64("file_no", "part"), num_bundles).alias("bundle"),
            "file_no",
        )

        sales = (
            recording.withColumn("serial", F.monotonically_increasing_id())
            .join(
                broadcast_if_small(
                    files.filter(F.col("parts") > 1).select("file_no", "parts")
                ),
                "file_no",
                "left",
            )
            .withColumn("part", F.coalesce(F.col("serial") % F.col("parts"), F.lit(0)))
            .select(
                *key_cols,
                F.to_csv(F.struct(*CORE_COLUMNS), CSV_OPTIONS).alias("line"),
                F.lit(True).alias("is_sale"),
            )
        )
        file_parts = files.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        markers = file_parts.select(
            *key_cols, F.concat(F.lit(FILE_MARKER_PREFIX), "file_name").alias("line")
        )
        headers = (
            markers.select("load", "bundle")
            .distinct()
            .withColumn("line", F.lit(",".join(CORE_COLUMNS)))
        )
        (
            sales.unionByName(markers, allowMissingColumns=True)
            .unionByName(headers, allowMissingColumns=True)
            # One partition per bundle, so a larger recording adds tasks instead of growing each sort.
            .repartitionById(num_bundles, F.col("bundle").cast("int"))
            # Nulls sort first, which puts the header first and each file marker before its sales.
            .sortWithinPartitions("load", "bundle", "file_no", "is_sale")
            .select("load", "bundle", "line")
            .write.partitionBy("load", "bundle")
            .option("zlib.compress.level", "BEST_SPEED")
            .text(str(self._staged), compression="gzip")
        )
        return self

    def stage_text_files(self, lines: DataFrame, headed: bool) -> "Replay":
        """Stage numbered lines as their source files. If ``headed``, repeat the header in every part of a large file."""
        first_line = F.min(F.struct("line_no", "line")).alias("first")
        files = broadcast_if_small(
            lines.groupBy("file_name").agg(_part_count(), first_line)
        )
        df = lines.join(files, "file_name").select(
            *lines.columns, F.pmod(F.hash("line_no"), "parts").alias("part")
        )
        if headed:
            part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
            headers = files.select("file_name", "first.*", "parts", part_ids)
            df = df.unionByName(
                headers.filter(
                    F.col("part") != F.pmod(F.hash("line_no"), "parts")
                ).drop("parts")
            )
        # Parts written by the same task may share an output file only if they have no header.
        partition_cols = (
            ["load", "part", "file_name"] if headed else ["load", "file_name"]
        )
        (
            df.withColumn("load", self._load(files, F.hash("file_name")))
            .repartition("file_name", "part")
            .sortWithinPartitions(*partition_cols, "line_no")
            .select(*partition_cols, "line")
            .write.partitionBy(*partition_cols)
            .text(str(self._staged))
        )
        return self

    def run(self, run_job: Callable[[str, SinkConfig], None]) -> str:
        """Move each remaining load into the input directory, running the job after each. Return the output directory.

        If no loads remain, the job still runs once.
        """
        load_dirs = sorted(
            self._staged.names("load="),
            key=lambda name: int(name.removeprefix("load=")),
        )
        for load_dir in load_dirs:
            (self._staged / load_dir).move_to(self._inbox / load_dir)
            run_job(str(self._inbox), self._destination)
        if not load_dirs:
            run_job(str(self._inbox), self._destination)
        return self._destination.output

    def _load(self, df: DataFrame, order_col: Column) -> Column:
        """Assign load ids by bucketing ``order_col`` into equal-width ranges. Nulls go to the first load."""
        order_col = order_col.cast("double")
        min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
        if min_value == max_value:
            return F.lit(0)
        bucket = F.floor(
            (order_col - min_value) / (max_value - min_value) * self._loads
        )
        return F.least(F.coalesce(bucket, F.lit(0)), F.lit(self._loads - 1))


def _part_count() -> Column:
    return F.ceil(F.count("*") / ROWS_PER_PART).alias("parts")
