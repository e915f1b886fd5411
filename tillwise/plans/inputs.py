"""Stage tables as input files for file-based jobs. Rows are written unchanged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ordered import OrderedScan, running_count
from tillwise.sources.csv import write_transactions
from tillwise.sources.scratch import materialize, new_scratch_path
from tillwise.sources.text import read_numbered_lines

_BYTE_ORDER_MARK = "\ufeff"
# ``monotonically_increasing_id`` starts each partition's IDs at a multiple of this value.
_PARTITION_STRIDE = 2**33


def stage_csv_files(transactions: DataFrame) -> str:
    """Write transactions as CSV with headers to a new scratch directory and return its path."""
    staging_dir = new_scratch_path(transactions.sparkSession, "csv")
    write_transactions(transactions, staging_dir)
    return staging_dir


def stage_text_files(lines: DataFrame) -> str:
    """Write the ``line`` column as text to a new scratch directory, preserving row order, and return its path."""
    staging_dir = new_scratch_path(lines.sparkSession, "text")
    lines.select(
        _escape_leading_bom(F.monotonically_increasing_id() % _PARTITION_STRIDE == 0)
    ).write.text(staging_dir)
    return staging_dir


def move_head_lines_first(lines: DataFrame, num_lines: int) -> DataFrame:
    """Move the first ``num_lines`` lines to the front, ordered by file and line number, without sorting the rest."""
    sort_key = F.struct("file_name", "line_no")
    head = lines.orderBy(sort_key).limit(num_lines)
    return head.unionByName(lines.filter(sort_key > head.agg(F.max(sort_key)).scalar()))


def round_trip_named_files(lines: DataFrame) -> DataFrame:
    """Write a ``(file_name, line_no, line)`` table out as text files and read them back.

    The reader numbers each file's lines consecutively from 1. If the table's numbering differs, it is restored.
    """
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "text")
    has_gaps = (F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))
    file_flags = lines.groupBy("file_name").agg(
        has_gaps.alias("gaps"), F.bool_or(_starts_with_bom()).alias("marks")
    )
    any_gaps, any_bom = file_flags.agg(F.bool_or("gaps"), F.bool_or("marks")).first()

    partitioned = lines.repartitionByRange("file_name", "line_no")
    if any_bom:
        partitioned = materialize(
            partitioned.withColumn("part", F.spark_partition_id())
        )
        is_first_line = (
            F.row_number().over(
                Window.partitionBy("part", "file_name").orderBy("line_no")
            )
            == 1
        )
        partitioned = partitioned.repartitionById(
            partitioned.rdd.getNumPartitions(), "part"
        ).withColumn("line", _escape_leading_bom(is_first_line))
    sorted_lines = partitioned.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line"
    )
    sorted_lines.write.partitionBy("file_name").text(staging_dir)
    restored = read_numbered_lines(spark, staging_dir)
    if not any_gaps:
        return restored
    line_numbers = (
        OrderedScan.of(lines.drop("line"), ["line_no"], group_by=["file_name"])
        .add(nth=running_count())
        .rows()
    )
    return (
        restored.withColumnRenamed("line_no", "nth")
        .join(line_numbers, ["file_name", "nth"])
        .select(*lines.columns)
    )


def _starts_with_bom() -> Column:
    return F.col("line").startswith(_BYTE_ORDER_MARK)


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Double a leading byte order mark (BOM) on a file's first line, since readers strip the first one."""
    return F.when(
        is_first_line & _starts_with_bom(), F.concat(F.lit(_BYTE_ORDER_MARK), "line")
    ).otherwise(F.col("line"))
