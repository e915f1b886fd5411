"""Exactly-once sinks for streaming micro-batches.

After a failure, Spark replays the last batch with the same ID. To keep writes idempotent, logs use
one directory per batch ID and tables record the ID of the last committed batch.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions import utc
from tillwise.sources.filesystem import Location, escape_glob, resolve_save_mode
from tillwise.sources.scratch import materialize, create_empty_df
from tillwise.sources.versioned import VersionedTable

PARTITION_SECONDS = 10 * utc.SECONDS_PER_MINUTE

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def write_log(
    rows: DataFrame, path: str, batch_id: int, source: DataFrame | None = None
) -> bool:
    """Append a batch's rows to a log.

    Returns False without writing if the batch is empty or already logged. If ``rows`` is expensive to
    recompute, pass a materialized ``source`` that is empty if and only if ``rows`` is empty.
    """
    batch_dir = _batch_folder(rows.sparkSession, path, batch_id)
    if (batch_dir / "_SUCCESS").exists() or (
        rows if source is None else source
    ).isEmpty():
        return False
    rows.write.parquet(
        str(batch_dir),
        resolve_save_mode(rows.sparkSession, str(batch_dir), replace=True),
    )
    return True


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows of a log, including the ``batch_id`` partition column."""
    schema = f"{schema}, batch_id bigint"
    return (
        spark.read.schema(schema).parquet(path)
        if Location(spark, path).exists()
        else create_empty_df(spark, schema)
    )


def read_logged_batch(
    spark: SparkSession, path: str, schema: StructType, batch_id: int
) -> DataFrame:
    """Read a single batch from a log without listing the other batch directories."""
    batch_dir = _batch_folder(spark, path, batch_id)
    return (
        spark.read.schema(schema).parquet(escape_glob(str(batch_dir)))
        if batch_dir.exists()
        else create_empty_df(spark, schema)
    )


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, as can happen on replay after a failure."""
    last_batch_id = table.latest().notes.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"the table holds batch {last_batch_id} but the checkpoint is at {batch_id}; they do not match"
        )
    return last_batch_id == batch_id


def open_time_partitioned_table(
    template_df: DataFrame,
    path: str,
    time_column: str,
    partition_seconds: int = PARTITION_SECONDS,
) -> VersionedTable:
    """Open or create a table with ``template_df``'s schema, in which a batch rewrites only the affected time partitions."""
    table = VersionedTable(
        template_df.sparkSession,
        path,
        part=utc.epoch_period(time_column, partition_seconds),
    )
    return table.create_if_missing(template_df.schema)


def merge_batch(
    table: VersionedTable, updates_df: DataFrame, batch_id: int, merge_fn: MergeFunction
) -> list[int]:
    """Idempotently merge a batch's updates into the table and return the affected partitions."""
    updates_df = materialize(updates_df)
    partitions = table.parts_of(updates_df)
    if partitions and not is_batch_committed(table, batch_id):
        table.commit(
            table.gathered(merge_fn(table.read(partitions), updates_df)),
            partitions,
            batch_id=batch_id,
        )
    return partitions


def overwrite_partitions(
    table: VersionedTable, rows: DataFrame, partitions: Collection[int], batch_id: int
) -> None:
    """Overwrite the given partitions with recomputed rows, unless the batch is already committed."""
    if partitions and not is_batch_committed(table, batch_id):
        table.commit(table.gathered(rows), partitions, batch_id=batch_id)


def make_additive_merge(
    keys: Sequence[str],
    agg_overrides: Mapping[str, Callable[[str], Column]] | None = None,
) -> MergeFunction:
    """Return a merge function that sums each non-key column by key, or applies its aggregate from ``agg_overrides``."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        agg_exprs = (
            (agg_overrides or {}).get(name, F.sum)(name).alias(name)
            for name in existing_df.columns
            if name not in keys
        )
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .select(*existing_df.columns)
        )

    return merge


def make_upsert_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``, using null-safe equality."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_conditions = [
            existing_df[name].eqNullSafe(updates_df[name]) for name in keys
        ]
        return existing_df.join(updates_df, join_conditions, "left_anti").unionByName(
            updates_df
        )

    return merge


def _batch_folder(spark: SparkSession, path: str, batch_id: int) -> Location:
    return Location(spark, path) / f"batch_id={batch_id}"
