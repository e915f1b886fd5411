"""Read and write transactions as CSV files with headers.

Files are read as text lines and parsed here, because Spark's built-in CSV reader would apply the
first file's header to every file and fail on lines with too many fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.functions.parsing import (
    TYPE_PARSERS,
    get_csv_field,
    split_csv_line,
    parse_header,
    is_non_blank,
    trim_padding,
)
from tillwise.schema import (
    MISSING_COLUMNS_FIELD,
    EXTENDED_COLUMNS,
    EXTENDED_SCHEMA,
    TIMESTAMP_FORMAT,
)
from tillwise.sources.filesystem import resolve_save_mode
from tillwise.sources.scratch import fits_broadcast, materialize
from tillwise.sources.text import (
    count_files,
    take_first_line_per_partition,
    read_lines_with_position,
)

# Escape quotes by doubling them, preserve surrounding whitespace, and use UTC timestamps.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def read_transactions(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read typed transactions using each file's own header. Missing, empty and unparseable values become null.

    Without a schema, column names come from the headers. Known transaction columns keep their declared
    types, so a malformed value cannot change them. Inferring any other types takes an extra scan.
    """
    if schema is None:
        raw_df = read_raw_csv(spark, path).drop(MISSING_COLUMNS_FIELD)
        schema = _infer_schema(raw_df)
    else:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        raw_df = read_raw_csv(spark, path, schema.names)
    return raw_df.select(*map(_parse_field, schema))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read ``column_names`` (by default, all header columns) as strings, using each file's own header.

    Empty values and missing columns are both null. If any file is missing a column, the
    ``MISSING_COLUMNS_FIELD`` column distinguishes the two. Raises ValueError if a file lacks a ``required`` column.
    """
    lines_df = (
        read_lines_with_position(spark, path)
        .withColumn("file", F.xxhash64("uri"))
        .filter(is_non_blank("line"))
    )
    headers_df, layouts = _read_headers(lines_df)
    if missing := [
        name for name in required if any(name not in layout for layout in layouts)
    ]:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
    column_names = list(
        column_names or dict.fromkeys(name for layout in layouts for name in layout)
    )

    requested_names = F.lit(column_names).cast("array<string>")
    positions = F.transform(
        requested_names, lambda name: F.array_position("names", name).cast("int")
    )
    files_df = headers_df.withColumns(
        {
            "places": positions,
            MISSING_COLUMNS_FIELD: F.array_except(requested_names, "names"),
        }
    ).drop("names")
    columns = [
        get_csv_field("cells", F.get("places", index) - 1).alias(name)
        for index, name in enumerate(column_names)
    ]
    if any(not set(column_names) <= set(layout) for layout in layouts):
        columns.append(F.col(MISSING_COLUMNS_FIELD))
    return (
        lines_df.join(
            F.broadcast(files_df) if fits_broadcast(files_df) else files_df, "file"
        )
        .filter(F.col("serial") != F.col("header_serial"))
        .withColumn("cells", split_csv_line("line"))
        .select(*columns)
    )


def write_transactions(transactions_df: DataFrame, path: str) -> None:
    """Write the available transaction columns as CSV in schema order, overwriting previous output."""
    columns = [name for name in EXTENDED_COLUMNS if name in transactions_df.columns]
    transactions_df.select(*columns).write.options(**CSV_OPTIONS).csv(
        path, resolve_save_mode(transactions_df.sparkSession, path, replace=True)
    )


def _read_headers(lines_df: DataFrame) -> tuple[DataFrame, list[list[str]]]:
    """Return each file's ``header_serial`` and ``names``, along with the distinct header layouts.

    When every file starts a partition, as large files do, reading one line per partition finds all
    headers. If a file is empty or shares a partition with a larger one, fall back to a full scan.
    """
    file_count = count_files(lines_df)
    candidate_dfs = (
        [take_first_line_per_partition(lines_df), lines_df]
        if file_count <= lines_df.rdd.getNumPartitions()
        else [lines_df]
    )
    for candidate_df in candidate_dfs:
        headers_df = materialize(
            candidate_df.filter(F.col("split") == 0)
            .groupBy("file")
            .agg(
                F.min("serial").alias("header_serial"),
                parse_header(F.min_by("line", "serial")).alias("names"),
            )
        )
        # Collects only one row per distinct layout, regardless of the number of files.
        layouts = headers_df.groupBy("names").agg(F.count("*").alias("files")).collect()
        if sum(layout.files for layout in layouts) == file_count:
            break
    return headers_df, sorted(layout.names for layout in layouts)


def _parse_field(field: StructField) -> Column:
    raw_col = _quoted_col(field.name)
    if field.dataType == StringType():
        return raw_col
    parse = TYPE_PARSERS.get(field.dataType, lambda text: text.try_cast(field.dataType))
    return parse(trim_padding(raw_col)).alias(field.name)


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the schema, giving each unknown column the first type that parses all its non-null values."""
    column_types = {field.name: field.dataType for field in EXTENDED_SCHEMA}
    if candidates := [
        StructField(name, data_type)
        for name in raw_df.columns
        if name not in column_types
        for data_type in TYPE_PARSERS
    ]:
        parse_checks = (
            F.bool_and(
                F.when(
                    _quoted_col(candidate.name).isNotNull(),
                    _parse_field(candidate).isNotNull(),
                )
            )
            for candidate in candidates
        )
        for candidate, is_parseable in zip(
            candidates, raw_df.agg(*parse_checks).first()
        ):
            if is_parseable:
                column_types.setdefault(candidate.name, candidate.dataType)
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in raw_df.columns
        ]
    )


def _quoted_col(header_name: str) -> Column:
    return F.col(f"`{header_name.replace('`', '``')}`")
