"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillwise.session import get_fixed_partition_count, is_local, temporary_settings
from tillwise.sources.filesystem import Location

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    scratch_dir = Location(spark, get_checkpoint_dir(spark)).new_child("tillwise")
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    return str(scratch_dir / label)


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted when the application exits.

    Unlike a checkpoint, it supports column pruning and gives the optimizer size statistics.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``write_scratch_table`` whose tables are deleted when the ``with`` block exits."""
    scratch_dir = Location(spark, get_checkpoint_dir(spark)).new_child("tillwise")
    try:
        yield lambda rows: _written(rows, str(scratch_dir.new_child("table")))
    finally:
        scratch_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each query's shuffle files are deleted as soon as it finishes."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def materialize_sorted(rows: DataFrame, unique_key: str) -> DataFrame:
    """Materialize in a deterministic order. MLlib samples by position, so a seed alone does not make a fit reproducible."""
    repartitioned_df = rows.repartition(
        get_fixed_partition_count(rows.sparkSession), unique_key
    )
    return materialize(repartitioned_df.sortWithinPartitions(unique_key))


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure a table, which should be materialized, against ``BROADCAST_LIMIT_BYTES``."""
    row_bytes = F.lit(16 * (len(rows.columns) + 2)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits. Larger inputs use a shuffle join."""
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )
