"""Parsing and profiling of raw CSV lines. Lines are split on every comma, even inside quotes.

Each function takes a DataFrame with a ``line`` column. Row-level transformations pass through
any other columns, such as the file name and line number.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero, with_columns_no_pushdown
from tillwise.functions.money import cents_to_euros, gross_cents
from tillwise.functions.parsing import to_int32, to_number, to_time, trim_padding
from tillwise.operators.ranking import largest_first, top_k
from tillwise.schema import CORE_COLUMNS, NUMERIC_COLUMNS
from tillwise.sources.scratch import materialize

UNKNOWN_PRODUCT = "UNKNOWN"


def ingest_transactions(lines: DataFrame) -> DataFrame:
    """Parse lines into typed core columns in strict mode, dropping those reported by ``get_rejected_lines``.

    Fields are trimmed and extra fields are ignored. An invalid date becomes null but the row is
    kept, so revenue totals remain complete.
    """
    return (
        _with_parsed_fields(lines)
        .filter(_rejection_reason().isNull())
        .withColumns(
            {
                name: trim_padding(_field(name))
                for name in CORE_COLUMNS
                if name not in NUMERIC_COLUMNS
            }
        )
        .withColumn("date", to_time("date"))
        .select(*_passthrough_columns(lines), *CORE_COLUMNS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected in strict mode, each with the first ``reason`` that applies."""
    validated = _with_parsed_fields(lines).withColumn("reason", _rejection_reason())
    return validated.filter(F.col("reason").isNotNull()).select(
        *_passthrough_columns(lines), "reason", "line"
    )


def parse_product_revenue_lenient(lines: DataFrame) -> DataFrame:
    """Parse every line into ``(product, revenue)`` in lenient mode. Unparseable revenue defaults to 0."""
    revenue = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0.0))
    return _with_parsed_fields(lines).select(
        *_passthrough_columns(lines),
        _lenient_product().alias("product"),
        revenue.alias("revenue")
    )


def reconcile_parse_modes(lines: DataFrame) -> DataFrame:
    """Compare line counts and revenue per product between strict and lenient parsing, in a single pass."""
    lenient = F.struct(
        F.lit(False).alias("strict"), _lenient_product().alias("product")
    )
    strict = F.struct(
        F.lit(True).alias("strict"), trim_padding(_field("product")).alias("product")
    )
    parse_results = F.when(
        _rejection_reason().isNull(), F.array(lenient, strict)
    ).otherwise(F.array(lenient))
    is_strict = F.col("strict")
    return (
        _with_parsed_fields(lines.filter(~_is_header()))
        .select(gross_cents().alias("gross"), F.inline(parse_results))
        .groupBy("product")
        .agg(
            F.count_if(~is_strict).alias("lenient_lines"),
            cents_to_euros(sum_or_zero(F.when(~is_strict, F.col("gross")))).alias(
                "lenient_revenue"
            ),
            F.count_if(is_strict).alias("strict_lines"),
            cents_to_euros(sum_or_zero(F.when(is_strict, F.col("gross")))).alias(
                "strict_revenue"
            ),
        )
    )


def first_line(
    lines: DataFrame, order_by: Sequence[str] = ("file_name", "line_no")
) -> str | None:
    """Return the first line, which in a CSV export is the header."""
    first_row = lines.orderBy(*order_by).select("line").first()
    return first_row.line if first_row else None


def drop_header(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Remove every line equal to ``header``, which defaults to the first line of the first file."""
    return lines.filter(_differs_from(first_line(lines) if header is None else header))


def filter_contains(lines: DataFrame, substring: str) -> DataFrame:
    """Return the lines containing ``substring``, using a literal, case-sensitive match."""
    return lines.filter(F.col("line").contains(substring))


def explode_fields(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Explode each line into ``(pos, field)`` rows, keeping empty fields so the line can be reconstructed."""
    fields = F.split("line", re.escape(separator), -1)
    return lines.select(
        *_passthrough_columns(lines), F.posexplode(fields).alias("pos", "field")
    )


def profile_lines(lines: DataFrame, substring: str, header: str | None) -> DataFrame:
    """Return one row counting ``lines``, ``fields`` and ``matches`` (non-header lines containing ``substring``)."""
    return lines.agg(
        *(
            count.alias(name)
            for name, count in _line_count_aggregates(substring, header).items()
        )
    )


def explore_lines(
    lines: DataFrame, substring: str, header: str | None, k: int = 5
) -> DataFrame:
    """Compute the ``profile_lines`` counts and the top ``k`` products under lenient parsing, in a single pass."""
    counts = _line_count_aggregates(substring, header)
    # Group header lines under a null product, which never occurs for data lines.
    product_totals = materialize(
        _with_parsed_fields(lines)
        .groupBy(F.when(_differs_from(header), _lenient_product()).alias("product"))
        .agg(
            cents_to_euros(sum_or_zero(gross_cents())).alias("value"),
            *(count.alias(name) for name, count in counts.items())
        )
    )
    totals = (
        product_totals.agg(
            *(sum_or_zero(name).cast("double").alias(name) for name in counts)
        )
        .unpivot([], list(counts), "metric", "value")
        .select(
            "metric",
            F.lit(0).alias("position"),
            F.lit(None).cast("string").alias("product"),
            "value",
        )
    )
    top_products = top_k(
        product_totals.filter(F.col("product").isNotNull()),
        k,
        largest_first("value", "product"),
    )
    return totals.unionByName(
        top_products.select(
            F.lit("top_product").alias("metric"), "position", "product", "value"
        )
    )


def _line_count_aggregates(substring: str, header: str | None) -> dict[str, Column]:
    comma_count = F.octet_length("line") - F.octet_length(
        F.replace(F.col("line"), F.lit(","))
    )
    return {
        "lines": F.count("*"),
        "fields": sum_or_zero(comma_count + 1),
        "matches": F.count_if(
            _differs_from(header) & F.col("line").contains(substring)
        ),
    }


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array and the parsed ``price`` and ``quantity``, which are null if invalid."""
    split_lines = lines.withColumn(
        "fields", F.split("line", ",", len(CORE_COLUMNS) + 1)
    )
    trimmed = split_lines.withColumns(
        {name: trim_padding(_field(name)) for name in ("price", "quantity")}
    )
    return with_columns_no_pushdown(
        trimmed, price=to_number("price"), quantity=to_int32("quantity")
    )


def _field(name: str) -> Column:
    return F.get("fields", CORE_COLUMNS.index(name))


def _is_header() -> Column:
    return F.col("line").startswith(CORE_COLUMNS[0])


def _differs_from(header: str | None) -> Column:
    return ~F.col("line").eqNullSafe(header)


def _rejection_reason() -> Column:
    return (
        F.when(F.col("line") == "", "empty")
        .when(_is_header(), "header")
        .when(F.size("fields") < len(CORE_COLUMNS), "short")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("quantity").isNull(), "bad_quantity")
    )


def _lenient_product() -> Column:
    return F.when(_field("quantity").isNull(), UNKNOWN_PRODUCT).otherwise(
        _field("product")
    )
