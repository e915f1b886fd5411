"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def empty_as_null(column: ColumnOrName) -> Column:
    return F.nullif(as_column(column), F.lit(""))


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, so a line would
    be split and parsed again for every predicate. Filters on a generator's output are not pushed down.
    """
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    new_columns_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    return rows.select(*passthrough_columns, F.inline(F.array(new_columns_struct)))
