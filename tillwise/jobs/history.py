"""Maintain the transaction history, partitioned by month for reporting or by id for upserts."""

import calendar
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cents_to_euros, net_cents
from tillwise.functions.parsing import to_int64
from tillwise.operators.conform import conform_transactions
from tillwise.operators.sieve import KeySieve
from tillwise.schema import EXTENDED_COLUMNS
from tillwise.session import temporary_settings
from tillwise.sources.scratch import materialize, write_scratch_table
from tillwise.sources.tables import TABLE_SCHEMAS
from tillwise.sources.versioned import VersionedTable

# Contiguous id ranges are assigned round-robin to a fixed number of partitions, so corrections to
# recent sales touch few partitions and sparse ids cannot create one partition each.
_ID_RANGE_SIZE = 2**22
_NUM_ID_BUCKETS = 1024
# Each task writes few partitions. Keeping a writer open for each avoids a sort by partition, which would spill.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def store_by_month(tx: DataFrame, output: str, month: str | None = None) -> None:
    """Deduplicate transactions and write them partitioned by month.

    Only the partitions being written are overwritten, so the load is idempotent. If ``month`` is given
    as yyyy-MM, only that month is read and written. Rows without a date go to the null partition.
    """
    if month is not None:
        start = datetime.strptime(month, "%Y-%m").replace(tzinfo=UTC)
        duration = timedelta(days=calendar.monthrange(start.year, start.month)[1])
        tx = tx.filter(
            (F.col("date") >= start)
            & (F.col("date") <= start + (duration - timedelta.resolution))
        )
    deduped_df = (
        tx.select(*EXTENDED_COLUMNS)
        .distinct()
        .withColumn("month", utc.format_month(utc.day("date")))
    )
    writer = deduped_df.hint("rebalance", "month").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(output, mode="overwrite", partitionBy="month")


def read_partitioned_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned history. Filtering on ``month`` enables partition pruning."""
    return spark.read.schema(f"{TABLE_SCHEMAS['tx_history']}, month string").parquet(
        path
    )


def get_latest_month(tx: DataFrame) -> str | None:
    return tx.agg(utc.format_month(utc.day(F.max("date")))).first()[0]


def reconcile_months(tx: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the source row count, stored row count and stored net sales for each month."""
    source_counts = tx.groupBy(utc.month_start("date").alias("month")).agg(
        F.count("*").alias("rows_read")
    )
    stored_measures = stored_df.select(
        "month", F.lit(1).alias("rows_stored"), net_cents().alias("net")
    )
    return (
        source_counts.withColumn("month", utc.format_month("month"))
        .unionByName(stored_measures, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            sum_or_zero("rows_read").alias("rows_read"),
            sum_or_zero("rows_stored").alias("rows_stored"),
            cents_to_euros(sum_or_zero("net")).alias("net_sales"),
        )
    )


def ledger(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ledger table, which holds one row per transaction id and supports upserts."""
    return VersionedTable(spark, path, part=_id_bucket())


def create_ledger(tx: DataFrame, path: str) -> None:
    """Initialize the ledger from the history, assuming rows with the same id are exact duplicates."""
    table = ledger(tx.sparkSession, path)
    if table.exists():
        raise FileExistsError(f"there is a ledger in {path} already")
    # Detect duplicates using only the id column, so full rows are shuffled only for the write.
    duplicate_ids = materialize(
        tx.groupBy("transaction_id").count().filter(F.col("count") > 1).drop("count")
    )
    candidates_df, unique_df = KeySieve.of(duplicate_ids).split(
        tx.select(*EXTENDED_COLUMNS)
    )
    with temporary_settings(tx.sparkSession, _CONCURRENT_WRITER_CONF):
        table.commit(table.gathered(unique_df.unionByName(candidates_df.distinct())))


def get_latest_valid_records(staged_df: DataFrame) -> DataFrame:
    """Parse staged rows and return the valid record with the highest ``row_no`` per numeric transaction id."""
    value_columns = EXTENDED_COLUMNS[1:]
    return (
        conform_transactions(staged_df)
        .withColumns({name: to_int64(name) for name in ("transaction_id", "client_id")})
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(F.struct(*value_columns), "row_no").alias("latest"))
        .select("transaction_id", "latest.*")
    )


def merge_into_ledger(staged_df: DataFrame, path: str) -> DataFrame:
    """Atomically upsert raw staged records into the ledger.

    Returns the merged ledger with the ``action`` taken on each row: inserted, replaced or kept.
    The action is not part of the ledger schema, so merging the same rows again changes no stored value.
    """
    table = ledger(staged_df.sparkSession, path)
    changes_df = write_scratch_table(get_latest_valid_records(staged_df))
    partitions = table.parts_of(changes_df)

    # Rows ruled out by the key filter are still grouped by partition and are rewritten without a shuffle.
    candidates_df, unmatched_df = KeySieve.of(
        changes_df.select("transaction_id")
    ).split(table.read(partitions))
    # Partition the output by action so it can be read back without a join.
    labels = ["action"]
    merged_df = table.gathered(_upsert_changes(candidates_df, changes_df), labels)
    with temporary_settings(staged_df.sparkSession, _CONCURRENT_WRITER_CONF):
        table.commit(
            unmatched_df.withColumn("action", F.lit("kept")).unionByName(merged_df),
            partitions,
            labels,
        )
    return table.read_labelled(labels).fillna({"action": "kept"})


def _upsert_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``, whose ids must be unique, into ``target`` and tag each row with its ``action``."""
    id_window = Window.partitionBy("transaction_id")
    is_change = F.col("is_change")
    action = (
        F.when(~F.bool_or(is_change).over(id_window), "kept")
        .when(F.count("*").over(id_window) > 1, "replaced")
        .otherwise("inserted")
    )
    versions = target.withColumn("is_change", F.lit(False)).unionByName(
        changes.withColumn("is_change", F.lit(True))
    )
    return (
        versions.withColumn("action", action)
        .filter(is_change | (F.col("action") == "kept"))
        .drop("is_change")
    )


def _id_bucket() -> Column:
    return F.pmod(F.floor(F.col("transaction_id") / _ID_RANGE_SIZE), _NUM_ID_BUCKETS)
