"""Read and write reports as directories of headerless ``key<TAB>value`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwise.functions.columns import with_columns_no_pushdown
from tillwise.functions.parsing import to_int64, to_number, trim_padding
from tillwise.sources.filesystem import Location, resolve_save_mode
from tillwise.sources.scratch import create_empty_df

_VALUE_PARSERS = {"double": to_number, "bigint": to_int64}


def write_result_tsv(report_df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a two-column report in ascending key order, with counts as integers and amounts to two decimals.

    Fails if the directory exists, unless ``replace`` is set.
    """
    key, value = (F.col(name) for name in report_df.columns)
    formatted_value = value.cast("string")
    if not isinstance(report_df.schema[1].dataType, IntegralType):
        formatted_value = F.coalesce(
            value.try_cast("decimal(38,2)").cast("string"), formatted_value
        )
    lines_df = report_df.orderBy(key).select(
        F.concat_ws(
            "\t", F.coalesce(key, F.lit("")), F.coalesce(formatted_value, F.lit(""))
        )
    )
    lines_df.write.mode(resolve_save_mode(report_df.sparkSession, path, replace)).text(
        path
    )


def read_result_tsv(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Leniently parse a report from any source as ``(key, value)``; ``value_type`` is double or bigint.

    Each line is trimmed and split on its first tab. Lines without a parseable value are
    skipped, and a missing directory yields an empty DataFrame.
    """
    fields = F.split(trim_padding("line"), "\t", 2)
    parsed_df = with_columns_no_pushdown(
        _read_part_files(spark, path).select(fields.alias("cells")),
        value=_VALUE_PARSERS[value_type](trim_padding(F.get("cells", 1))),
    )
    return parsed_df.filter(F.col("value").isNotNull()).select(
        trim_padding(F.get("cells", 0)).alias("key"), "value"
    )


def read_result_verbatim(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read ``write_result_tsv`` output exactly as written, preserving keys that are empty or contain tabs."""
    value = F.substring_index("line", "\t", -1)
    key = F.left(F.col("line"), F.length("line") - F.length(value) - 1)
    return _read_part_files(spark, path).select(
        key.alias("key"), _VALUE_PARSERS[value_type](value).alias("value")
    )


def _read_part_files(spark: SparkSession, path: str) -> DataFrame:
    if not Location(spark, path).exists():
        return create_empty_df(spark, "line string")
    return spark.read.text(path, pathGlobFilter="part-*").toDF("line")
