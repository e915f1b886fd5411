"""Name standardization, so that reports group case and whitespace variants together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import empty_as_null
from tillwise.operators.skew import join_profiles
from tillwise.sources.scratch import materialize, write_scratch_table

NAME_COLUMNS = ("product", "category", "client_segment", "city", "country")

# Control characters, the space and the no-break space.
_TRIM_CHARS = "".join(map(chr, range(0x21))) + "\u00a0"


def standardize_names(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate transactions, replace names with their canonical spelling and flag ``changed`` rows.

    Values are trimmed, set to null if empty, and matched by their uppercase form. The canonical spelling
    is chosen by presence in the catalog, then highest transaction count, then code point order.
    Running it again changes no names.
    """
    df = write_scratch_table(tx.drop("changed").distinct())
    columns = df.columns
    spellings = materialize(_find_canonical_spellings(df, catalog))
    for name in NAME_COLUMNS:
        lookup = (
            spellings.filter(F.col("column") == name)
            .drop("column")
            .toDF(name, "uses", f"best_{name}")
        )
        df = join_profiles(df, lookup, [name], "uses", spread_by="transaction_id").drop(
            "uses"
        )
    canonical_columns = {name: F.col(f"best_{name}") for name in NAME_COLUMNS}
    changed = F.array(*canonical_columns.values()) != F.array(*NAME_COLUMNS)
    return df.withColumns({**canonical_columns, "changed": changed}).select(
        *columns, "changed"
    )


def _find_canonical_spellings(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the row count (``uses``) and canonical spelling (``best``) for each ``column`` and raw ``value``."""
    value_counts = materialize(
        df.unpivot([], list(NAME_COLUMNS), "column", "value")
        .groupBy("column", "value")
        .agg(F.count("*").alias("uses"))
        .withColumn("spelling", empty_as_null(F.btrim("value", F.lit(_TRIM_CHARS))))
        .withColumn("name", _upper_case("spelling"))
    )
    catalog_spellings = (
        catalog.select(F.lit("product"), "product", F.lit(True))
        .toDF("column", "spelling", "is_listed")
        .distinct()
    )
    sort_key = F.struct(F.col("is_listed").isNull(), -F.col("uses"), "spelling")
    canonical = (
        value_counts.groupBy("column", "name", "spelling")
        .agg(F.sum("uses").alias("uses"))
        .join(catalog_spellings, ["column", "spelling"], "left")
        .groupBy("column", "name")
        .agg(F.min_by("spelling", sort_key).alias("best"))
    )
    return value_counts.join(canonical, ["column", "name"], "left").select(
        "column", "value", "uses", "best"
    )


def _upper_case(column: str) -> Column:
    """Convert to uppercase using the Unicode root collation, so the result is independent of the system locale."""
    return F.collate(F.upper(F.collate(column, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )
