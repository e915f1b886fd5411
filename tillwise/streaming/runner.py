"""Start streaming jobs and await their termination."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import get_fixed_partition_count, temporary_settings
from tillwise.sources.filesystem import Location
from tillwise.streaming.feed import read_transaction_stream

BatchHandler = Callable[[DataFrame, int], None]

# Queries started by the current ``run_queries`` call, which must be stopped even if a later one fails to start.
_started_queries: ContextVar[list[StreamingQuery]] = ContextVar("started")


@dataclass(frozen=True)
class SinkConfig:
    """Output and checkpoint locations for a streaming job.

    With ``available_now``, the job stops after processing all available data; otherwise it runs indefinitely.
    """

    output: str
    checkpoint: str
    available_now: bool = False

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def start(
        self,
        name: str,
        stream: DataFrame,
        sink: BatchHandler | str,
        mode: str = "append",
        **options: str,
    ) -> StreamingQuery:
        """Start one of the job's queries with its own checkpoint.

        A different checkpoint would restart batch ids at 0, and those batches would be skipped as already
        committed. To prevent this, the output records its query id, which must match the checkpoint's.
        """
        checkpoint = Location(stream.sparkSession, self.checkpoint) / name
        metadata_file = checkpoint / "metadata"
        query_id_file = Location(stream.sparkSession, self.path(f"_{name}.query"))
        is_first_run = not query_id_file.exists()
        if not is_first_run and not (
            metadata_file.exists()
            and query_id_file.read_text() in metadata_file.read_text()
        ):
            raise ValueError(
                f"the output {self.output} and the checkpoint {self.checkpoint} do not match"
            )
        query = start_sink(
            stream, sink, mode, str(checkpoint), self.available_now, **options
        )
        if is_first_run:
            query_id_file.write_text(query.id)
        return query


# A callable that starts a job's queries on a feed.
FeedJob = Callable[[DataFrame, SinkConfig], Sequence[StreamingQuery]]


def start_sink(
    stream: DataFrame,
    sink: BatchHandler | str,
    mode: str,
    checkpoint: str,
    available_now: bool = False,
    **options: str,
) -> StreamingQuery:
    """Write a stream to a ``foreachBatch`` handler or to a sink format such as ``"console"``."""
    writer = stream.writeStream.outputMode(mode).options(
        checkpointLocation=checkpoint, **options
    )
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format(sink)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    _started_queries.get([]).append(query)
    return query


def run_csv_stream_job(
    spark: SparkSession,
    job: FeedJob,
    input_dir: str,
    to: SinkConfig,
    files_per_batch: int | None = 1,
) -> None:
    """Run a job on CSV files arriving in ``input_dir``. If ``files_per_batch`` is None, a batch reads all new files."""
    run_queries(
        spark,
        lambda: job(read_transaction_stream(spark, input_dir, files_per_batch), to),
    )


def run_queries(
    spark: SparkSession, start_queries: Callable[[], Sequence[StreamingQuery]]
) -> None:
    """Start queries tuned for many small files and await termination. If one fails, stop the others and raise."""
    settings = {
        # Spark would otherwise start one task per file just to list a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # The default open cost of 4 MB per file limits each task to 32 files.
        "spark.sql.files.openCostInBytes": 256 * 1024,
        # No sink here waits for a watermark, so expired windows can be evicted by the next batch with data.
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
        # Each state store partition writes files on every batch.
        "spark.sql.shuffle.partitions": get_fixed_partition_count(spark),
    }
    started: list[StreamingQuery] = []
    context_token = _started_queries.set(started)
    with temporary_settings(spark, settings):
        try:
            running = start_queries()
            started.extend(running)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            _started_queries.reset(context_token)
            for query in started:
                query.stop()
