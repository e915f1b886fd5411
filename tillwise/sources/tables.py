"""The shop's Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.schema import EXTENDED_COLUMNS

_NUMBERED_LINES_SCHEMA = "file_name string, line_no bigint, line string"

TABLE_SCHEMAS = {
    # Booked transactions. Rows with the same transaction_id are duplicates.
    "tx_history": (
        "transaction_id bigint, date timestamp, product string, category string, price double, quantity int, "
        "client_id bigint, client_segment string, discount_pct double, total_amount double, city string, "
        "country string"
    ),
    # CSV exports from other branches, one row per line.
    "tx_export_lines": _NUMBERED_LINES_SCHEMA,
    # A later export, staged as unvalidated strings. row_no increases with load order.
    "tx_staging": "row_no bigint, "
    + ", ".join(f"{name} string" for name in EXTENDED_COLUMNS),
    # A capture of the live feed, with each row's source file.
    "tx_live": (
        "file_no bigint, arrived_at timestamp, transaction_id bigint, date string, product string, "
        "category string, price double, quantity int, client_id bigint"
    ),
    "client_profiles": "client_id bigint, client_segment string, city string, country string",
    "product_catalog": "product string, category string, base_price double, popularity int",
    # Shoppers' notes, one row per line.
    "text_lines": _NUMBERED_LINES_SCHEMA,
    "documents": "text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_history")
