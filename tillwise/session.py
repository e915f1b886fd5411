"""Spark session configuration. These settings affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs rerun the same plans every micro-batch; the default cache is too small for their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression takes longer than many of the queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for data that is scanned repeatedly and never coalesced (locally, at most one per core)."""
    shuffle_partitions = get_shuffle_partitions(spark)
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
