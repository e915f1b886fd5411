"""Validate raw string columns and convert them to the typed twelve-column transaction schema."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero, with_columns_no_pushdown
from tillwise.functions.parsing import (
    FIELD_PARSERS,
    split_csv_line,
    parse_header,
    to_time,
    trim_padding,
    unquoted,
)
from tillwise.schema import (
    MISSING_COLUMNS_FIELD,
    CORE_COLUMNS,
    DEFAULT_LOCATION,
    DEFAULT_SEGMENT,
    EXTENDED_COLUMNS,
    NUMERIC_COLUMNS,
)
from tillwise.sources.scratch import broadcast_if_small

_OPTIONAL_COLUMNS = EXTENDED_COLUMNS[len(CORE_COLUMNS) :]


def conform_transactions(raw_df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Trim and parse raw string columns into the transaction schema. Extra columns pass through.

    The seven core columns are required. The five optional columns get their defaults only if the
    *column* is missing; empty *values* are not filled. A row with an unparseable number is dropped,
    or fails the job if ``on_error`` is ``"fail"``.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    if missing_required := [
        name for name in CORE_COLUMNS if name not in raw_df.columns
    ]:
        raise ValueError(f"required columns are absent: {', '.join(missing_required)}")
    missing_optional = [name for name in EXTENDED_COLUMNS if name not in raw_df.columns]
    is_absent = dict.fromkeys(missing_optional, F.lit(True))
    if MISSING_COLUMNS_FIELD in raw_df.columns:
        is_absent = {
            name: F.array_contains(MISSING_COLUMNS_FIELD, name)
            for name in _OPTIONAL_COLUMNS
        } | is_absent
    extra_columns = [
        f"`{name}`"
        for name in raw_df.columns
        if name not in (*EXTENDED_COLUMNS, MISSING_COLUMNS_FIELD)
    ]
    return _conform(
        raw_df.withColumns(dict.fromkeys(missing_optional, F.lit(""))),
        extra_columns,
        is_absent,
        on_error,
    )


def parse_export_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, column ``names`` and ``missing`` core columns from numbered lines."""
    column_names = parse_header(F.min_by("line", "line_no"))
    return (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("header_line_no"), column_names.alias("names"))
        .withColumn("missing", F.array_except(F.lit(list(CORE_COLUMNS)), "names"))
    )


def conform_exports(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse CSV lines from multiple files into typed rows, mapping columns by each file's own header.

    ``headers`` comes from ``parse_export_headers``. Files missing a core column produce no rows. All
    layouts share one query plan because column positions are stored as data rather than schema.
    """
    positions = F.array(
        *(F.array_position("names", name).cast("int") for name in EXTENDED_COLUMNS)
    )
    layouts = broadcast_if_small(
        headers.filter(F.size("missing") == 0).select(
            "file_name", "header_line_no", positions.alias("places")
        )
    )

    def get_position(name: str) -> Column:
        return F.get("places", EXTENDED_COLUMNS.index(name))

    raw_df = (
        lines.join(layouts, "file_name")
        .filter(F.col("line_no") > F.col("header_line_no"))
        .withColumn("cells", split_csv_line("line"))
        .withColumns(
            {
                name: unquoted(F.get("cells", get_position(name) - 1))
                for name in EXTENDED_COLUMNS
            }
        )
    )
    is_absent = {name: get_position(name) == 0 for name in _OPTIONAL_COLUMNS}
    return _conform(
        raw_df, labels=["file_name", "line_no"], is_absent=is_absent, on_error="drop"
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the null, empty, padded, unparseable and distinct values in each string column.

    Cells are grouped by value first, so each distinct value is parsed only once.
    """
    name = F.col("column_name")
    raw_value = F.col("cell")
    value = F.col("value")
    is_invalid = F.coalesce(
        *(
            F.when(name == column, parse(value).isNull())
            for column, parse in FIELD_PARSERS.items()
        )
    )
    value_counts = (
        raw_df.unpivot([], raw_df.columns, "column_name", "cell")
        .withColumn("value", trim_padding(raw_value))
        .groupBy(name, value)
        .agg(
            F.count("*").alias("cells"), F.count_if(raw_value != value).alias("padded")
        )
    )
    all_columns = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(raw_df.columns)).alias("column_name")
    )

    def count_cells(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("cells")))

    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy(name)
        .agg(
            count_cells(value.isNull()).alias("null_cells"),
            count_cells(value == "").alias("empty_cells"),
            sum_or_zero("padded").alias("padded_cells"),
            F.count_if(value != "").alias("distinct_values"),
            count_cells((value != "") & is_invalid).alias("unreadable_cells"),
        )
    )


def _conform(
    raw_df: DataFrame, labels: list[str], is_absent: Mapping[str, Column], on_error: str
) -> DataFrame:
    """Parse the twelve transaction columns. ``is_absent`` specifies when each optional column uses its default."""
    defaults = {
        "client_segment": DEFAULT_SEGMENT,
        "discount_pct": 0.0,
        "total_amount": F.col("price") * F.col("quantity"),
        "city": DEFAULT_LOCATION,
        "country": DEFAULT_LOCATION,
    }
    trimmed_df = raw_df.fillna("", EXTENDED_COLUMNS).withColumns(
        {name: trim_padding(name) for name in EXTENDED_COLUMNS}
    )
    fill_exprs = {
        name: F.when(absent, defaults[name]).otherwise(F.col(name))
        for name, absent in is_absent.items()
    }
    typed_df = (
        with_columns_no_pushdown(
            trimmed_df, **{name: FIELD_PARSERS[name](name) for name in NUMERIC_COLUMNS}
        )
        .withColumn("date", to_time("date"))
        .withColumns(fill_exprs)
        .select(*labels, *EXTENDED_COLUMNS)
    )
    is_valid = reduce(
        operator.and_, (F.col(name).isNotNull() for name in NUMERIC_COLUMNS)
    )
    if on_error == "fail":
        invalid_column = F.coalesce(
            *(F.when(F.col(name).isNull(), name) for name in NUMERIC_COLUMNS)
        )
        message = F.format_string(
            "unreadable %s in transaction '%s'", invalid_column, "transaction_id"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    return typed_df.filter(is_valid)
